"""The current member table: batches of member versions are merged into it by member id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chitwise.operators.holdings import MEMBER_COLUMNS
from chitwise.sources.named_tables import create_table, key_part, merge_rows
from chitwise.sources.tables import SCHEMAS

VALUES = [c for c in MEMBER_COLUMNS if c != "id"]


def create_member_table(spark: SparkSession, table: str, folder: str) -> None:
    """Create the table if it is absent.  Besides the latest version of each member it has
    the times of all versions merged so far and their number."""
    fields = [SCHEMAS["members"][c] for c in MEMBER_COLUMNS]
    more = T.StructType.fromDDL("version_times array<timestamp_ntz>, versions bigint, part int").fields
    create_table(spark, table, T.StructType([*fields, *more]), folder, partition_by=["part"])


def merge_members(versions: DataFrame, table: str) -> None:
    """Insert new members and replace a row only by a version with a later ``updated_at``.

    Versions may come in any order and more than once; merging them again changes nothing.
    """
    def latest(rows: DataFrame, times) -> DataFrame:
        merged = rows.groupBy("id").agg(F.max_by(F.struct(*VALUES), "updated_at").alias("m"), times.alias("version_times"))
        return merged.select("id", "m.*", "version_times", F.size("version_times").cast("long").alias("versions")).withColumn(
            "part", key_part(["id"])
        )

    batch = latest(versions, F.collect_set("updated_at"))
    merge_rows(table, batch, lambda both: latest(both, F.array_distinct(F.flatten(F.collect_list("version_times")))))
