"""A bounded, repeatable sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: str) -> Column:
    """True for the fifth of the keys that is never learned from; null keys are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label, weight)`` of at most ``rows`` labelled documents outside the
    held-out fifth, half of them with label 1 if there are so many.

    The weight is the number of labelled documents that a row stands for.  Rows without a
    key or label are left out; a key with several labels counts with the smallest.  The
    choice is by a hash of the key, so it is the same on every run, and its size is
    bounded by ``rows``, which makes it fit to broadcast and to learn from in one task.
    """
    usable = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & ~is_held_out(key))
    usable = usable.groupBy(F.col(key).alias("__key")).agg(F.min(label).cast("int").alias("__label"))
    totals = {r["__label"]: r["n"] for r in usable.groupBy("__label").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for value in (0, 1):
        kept = min(totals.get(value, 0), rows // 2)
        part = usable.filter(F.col("__label") == value).orderBy(F.xxhash64("__key"), "__key").limit(rows // 2)
        part = part.withColumn("__weight", F.lit(totals.get(value, 0) / max(kept, 1)))
        chosen = part if chosen is None else chosen.union(part)
    joined = docs.join(F.broadcast(chosen), docs[key] == F.col("__key"))
    return joined.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col("__label").alias("label"), F.col("__weight").alias("weight"))
