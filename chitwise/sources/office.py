"""The office's tables under their names, such as ``tbl_receipts``, so that reports read
tables by name instead of by file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chitwise.sources.named_tables import create_table, drop_table, replace_rows
from chitwise.sources.tables import SCHEMAS, Tables, from_frames, read_table

# Where each table keeps the ticket key: group, number and suffix.
TICKET_COLUMNS = {
    "tickets": ["groupid", "tktno", "tkt_suffix"],
    "bids": ["groupid", "tktno", "tkt_suffix"],
    "payouts": ["groupid", "tktno", "tkt_suffix"],
    "receipts": ["groupid", "tktno", "tkt_suffix"],
    "ledger_entries": ["group_id", "ticket_no", "tkt_suffix"],
    "transfers": ["groupid", "old_tktno", "tkt_suffix"],
}


def load_named_tables(spark: SparkSession, root: str, folder: str, prefix: str = "tbl_", buckets: int = 0) -> DataFrame:
    """Load every export below ``root`` into the table named ``prefix`` and the export's name,
    replacing its rows; returns the number of columns and rows of each table.

    Tables with a ticket key are stored in ``buckets`` by it (as many as a shuffle has
    partitions by default), so joins by ticket need no shuffle.  Rows without a ticket number
    all belong to one bucket; they are written where they are read, not gathered in one task.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for name, schema in SCHEMAS.items():
        rows, key = read_table(spark, root, name), TICKET_COLUMNS.get(name)
        create_table(spark, prefix + name, schema, f"{folder}/{prefix}{name}", bucket_by=key, buckets=buckets)
        if key:
            ticketed = F.col(key[1]).isNotNull()
            replace_rows(prefix + name, rows.filter(ticketed).repartition(buckets, *key), rows.filter(~ticketed))
        else:
            replace_rows(prefix + name, rows)
        counts.append(
            spark.table(prefix + name).agg(F.count("*").alias("row_count")).select(
                F.lit(prefix + name).alias("table_name"), F.lit(len(schema)).alias("column_count"), "row_count"
            )
        )
    return reduce(DataFrame.union, counts)


def named_tables(spark: SparkSession, prefix: str = "tbl_") -> Tables:
    """The tables of a prefix, for the operators and reports that take a bundle of tables."""
    return from_frames(spark, **{name: spark.table(prefix + name) for name in SCHEMAS})


def drop_named_tables(spark: SparkSession, prefix: str = "tbl_") -> None:
    """Drop the tables of a prefix; no error for those that are absent."""
    for name in SCHEMAS:
        drop_table(spark, prefix + name)
