"""Leaving out repeated deliveries of a row without moving the rows that came once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.session import stored


def without_copies(rows: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """One row per value of ``key`` (rows equal in it are copies), without the values that
    ``known`` has in its column of that name.  A null key counts as a value, and is never
    known.

    Only the keys are shuffled to find the repeated ones.  These are stored, so that Spark
    knows their size and, where they are few, compares them with the rows in place; then
    long texts are not moved or sorted for the sake of some copies.
    """
    keys = rows.select(F.col(key).alias("__key"), F.lit(1).alias("__new"))
    if known is not None:
        keys = keys.union(known.filter(F.col(key).isNotNull()).select(key, F.lit(0)))
    counts = keys.groupBy("__key").agg(F.sum("__new").alias("__rows"), (F.min("__new") == 0).alias("__known"))
    repeated = stored(counts.filter("__rows > 1 or (__rows > 0 and __known)").select("__key", "__known"), "copies")
    same = F.col(key).eqNullSafe(F.col("__key"))
    once = rows.join(repeated.filter("not __known"), same, "left_semi").dropDuplicates([key])
    return rows.join(repeated, same, "left_anti").union(once)
