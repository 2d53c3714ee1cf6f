"""Shared preparation of vector tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared: the vector is not null or zero,
    has the usual number of components, and all of them are finite numbers.  Rows without
    a key are left out; of several rows with one key the smallest vector counts."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (
        rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    )
    size = kept.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    return kept.filter(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
