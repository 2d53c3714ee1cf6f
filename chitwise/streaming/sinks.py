"""Tables that micro-batches feed exactly once, however late a row is first delivered.

What has been delivered is read from tables, not from streaming state, so nothing has to be
forgotten after some days and the memory of a query does not grow with its history.  Every
step may run again after a failure: a batch leaves its own earlier traces out of account and
writes the same partitions anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.copies import without_copies
from chitwise.sources.named_tables import merge_rows, replace_partitions


def first_deliveries(rows: DataFrame, batch_id: int, noted: str) -> DataFrame:
    """The rows of a micro-batch whose ``id`` no earlier batch brought, each once.

    ``noted`` is a table with the ids delivered so far, in partitions by ``month`` and
    ``batch``.  Copies of a row share their month, so only the months of the batch are read.
    """
    months = [r[0] for r in rows.select("month").distinct().collect()]  # at most one row per month
    known = rows.sparkSession.table(noted).filter(F.col("month").isin(months) & (F.col("batch") != batch_id))
    return without_copies(rows, "id", known).withColumn("batch", F.lit(batch_id).cast("long"))


def note(rows: DataFrame, noted: str) -> None:
    """Remember the ids of ``rows`` as delivered by their batch."""
    replace_partitions(noted, rows.select("id", "month", "batch"))


def add_totals(name: str, totals: DataFrame, keys: list[str], batch_id: int, latest: tuple[str, ...] = ()) -> None:
    """Add a batch's totals per key to the table ``name``; of columns in ``latest`` the
    greatest value stays.  Its column ``batch`` holds the last batch added to a key, which is
    never added again."""
    values = [c for c in totals.columns if c not in (*keys, "part")]

    def combine(both: DataFrame) -> DataFrame:
        done = F.coalesce(F.max(F.when(F.col("stored"), F.col("batch"))) >= batch_id, F.lit(False))

        def total(column: str):
            add = F.max if column in latest else F.sum
            return F.when(done, add(F.when(F.col("stored"), F.col(column)))).otherwise(add(column)).alias(column)

        return both.groupBy(*keys, "part").agg(*map(total, values), F.max("batch").alias("batch"))

    merge_rows(name, totals.withColumn("batch", F.lit(batch_id).cast("long")), combine)
