"""Streaming jobs: ledger balances, receipt ingest, member changes and daily area
collections, each kept current from a stream of exported rows.

A business date weeks in the past is normal, and so is a row that is delivered twice or
first delivered after a month: no job has a watermark, and none drops a row for its age.

Every job takes the streaming DataFrame, the name of its table, a folder for the table's
files and a checkpoint path; it starts the query and returns the ``StreamingQuery``.  The
table has one row per key at any time.  Restarting with the same checkpoint and table
resumes without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chitwise.functions.expressions import TICKET_KEY, flag, money
from chitwise.operators.member_table import create_member_table, merge_members
from chitwise.sources.ingest import clean_receipts
from chitwise.sources.named_tables import create_table, key_part, replace_partitions
from chitwise.streaming.sinks import add_totals, first_deliveries, note

BALANCE_KEY = ["group_id", "member_id", "ticket_no", "ticket_suffix"]
NOTED = "id bigint, month date, batch bigint"
BALANCES = (
    "group_id bigint, member_id bigint, ticket_no int, ticket_suffix string, credit_total decimal(38,2), debit_total decimal(38,2),"
    " entries bigint, last_entered_at timestamp_ntz, batch bigint, part int"
)
COLLECTIONS = "day date, area_id bigint, collected decimal(38,2), receipts bigint, batch bigint, part int"


def _start(rows: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None], interval: str | None) -> StreamingQuery:
    """Run ``apply`` on every micro-batch: on all that has arrived, or every ``interval``."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def _month(day: str) -> Column:
    return F.trunc(F.col(day).cast("date"), "month")


def _create(rows: DataFrame, name: str, columns: str, folder: str, partition_by: list[str]) -> None:
    create_table(rows.sparkSession, name, T.StructType.fromDDL(columns), f"{folder.rstrip('/')}/{name}", partition_by)


def ledger_balances(entries: DataFrame, table: str, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep ticket ledger balances current from a stream of ledger entries.

    Distinct active ticket entries (``group_id <> -1``) are summed per holding key.  The
    table ``<table>_noted`` remembers which entries have been counted.
    """
    noted = f"{table}_noted"
    _create(entries, table, BALANCES, folder, ["part"])
    _create(entries, noted, NOTED, folder, ["month", "batch"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(flag("is_active") & (F.col("group_id") != -1)).withColumn("month", _month("entered_at"))
        fresh = first_deliveries(rows, batch_id, noted)
        note(fresh, noted)
        totals = fresh.groupBy("group_id", "member_id", "ticket_no", F.col("tkt_suffix").alias("ticket_suffix")).agg(
            F.sum(F.coalesce("credit", F.lit(0))).cast(money(2)).alias("credit_total"),
            F.sum(F.coalesce("debit", F.lit(0))).cast(money(2)).alias("debit_total"),
            F.count("*").alias("entries"),
            F.max("entered_at").alias("last_entered_at"),
        )
        add_totals(table, totals.withColumn("part", key_part(BALANCE_KEY)), BALANCE_KEY, batch_id, latest=("last_entered_at",))

    return _start(entries, checkpoint, apply, interval)


def receipt_ingest(receipts: DataFrame, table: str, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append arriving receipts to the clean table exactly once, in partitions by receipt
    month and batch; invalid rows go to ``<table>_rejected`` with their reason."""
    rejected = f"{table}_rejected"
    clean, invalid = clean_receipts(receipts)

    def columns(rows: DataFrame) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)

    _create(receipts, table, f"{columns(clean)}, month date, batch bigint", folder, ["month", "batch"])
    _create(receipts, rejected, f"{columns(invalid)}, batch bigint", folder, ["batch"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        clean, invalid = clean_receipts(batch)
        replace_partitions(table, first_deliveries(clean.withColumn("month", _month("receipt_day")), batch_id, table))
        replace_partitions(rejected, invalid.withColumn("batch", F.lit(batch_id)))

    return _start(receipts, checkpoint, apply, interval)


def member_changes(members: DataFrame, table: str, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Apply a stream of member versions to the member table, in whatever order they come."""
    create_member_table(members.sparkSession, table, folder)
    return _start(members, checkpoint, lambda batch, _: merge_members(batch, table), interval)


def area_collections(
    receipts: DataFrame, key_areas: DataFrame, table: str, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Daily cash collected per area, maintained from the receipt stream.

    ``key_areas`` maps a ticket key (groupid, tktno, tkt_suffix) to its area.  Totals are
    kept per receipt day and area, so a receipt keyed in late updates its own day.
    """
    noted = f"{table}_noted"
    _create(receipts, table, COLLECTIONS, folder, ["part"])
    _create(receipts, noted, NOTED, folder, ["month", "batch"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch.filter(flag("is_active")).withColumn("month", _month("date")), batch_id, noted)
        note(fresh, noted)
        daily = fresh.join(key_areas, list(TICKET_KEY), "left").groupBy(F.to_date("date").alias("day"), "area_id").agg(
            F.sum("credit_value").cast(money(2)).alias("collected"), F.count("*").alias("receipts")
        )
        add_totals(table, daily.withColumn("part", key_part(["day", "area_id"])), ["day", "area_id"], batch_id)

    return _start(receipts, checkpoint, apply, interval)
