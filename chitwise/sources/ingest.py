"""Load raw exports into clean, typed tables; quarantine what fails validation.

Both loaders check the export's schema against the declared one before reading rows,
tag every invalid row with the first rule it breaks, drop exact repeats, and write a named
table partitioned by month.  Another load replaces its rows, so a rerun over the same input
yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chitwise.functions.copies import without_copies
from chitwise.sources.named_tables import save_table
from chitwise.sources.tables import SCHEMAS


class SchemaMismatch(ValueError):
    """The export's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Raise ``SchemaMismatch`` unless the file at ``path`` has ``table``'s declared
    columns with the declared types (names compared case-sensitively)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    want = {f.name: f.dataType for f in SCHEMAS[table].fields}
    if found != want:
        missing = sorted(set(want) - set(found))
        extra = sorted(set(found) - set(want))
        wrong = sorted(k for k in set(want) & set(found) if want[k] != found[k])
        raise SchemaMismatch(
            f"{table} at {path}: missing {missing}, unexpected {extra}, wrong types {wrong}"
        )


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


RECEIPT_COLUMNS = [f.name for f in SCHEMAS["receipts"].fields] + ["receipt_day"]
LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger_entries"].fields] + ["member_level"]


def clean_receipts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw receipts into (clean, quarantined-with-reason); copies are still in both."""
    required = ["id", "groupid", "tktno", "tkt_suffix", "installfrom", "installto", "credit_value", "date"]
    rules = [(f"null_{c}", F.col(c).isNull()) for c in required] + [
        ("installfrom_below_1", F.col("installfrom") < 1),
        ("range_reversed", F.col("installfrom") > F.col("installto")),
        ("credit_not_positive", F.col("credit_value") <= 0),
        ("bad_is_active", ~F.coalesce(F.col("is_active").isin(0, 1), F.lit(False))),
    ]
    tagged = raw.withColumn("reason", _first_failure(rules))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    clean = (
        tagged.filter(F.col("reason").isNull())
        .select(
            *[
                (F.col("is_active") == 1).alias("is_active")
                if c == "is_active"
                else F.upper(F.trim(F.col("pay_mode"))).alias("pay_mode")
                if c == "pay_mode"
                else F.to_date("date").alias("receipt_day")
                if c == "receipt_day"
                else F.col(c)
                for c in RECEIPT_COLUMNS
            ]
        )
    )
    return clean, quarantine


def clean_ledger_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ledger entries into (clean, quarantined-with-reason); copies are still in both."""
    filled = raw.withColumn("credit", F.coalesce(F.col("credit"), F.lit(0).cast("decimal(18,2)"))).withColumn(
        "debit", F.coalesce(F.col("debit"), F.lit(0).cast("decimal(18,2)"))
    )
    rules = [(f"null_{c}", F.col(c).isNull()) for c in ["id", "group_id", "member_id", "transaction_date"]] + [
        ("negative_amount", (F.col("credit") < 0) | (F.col("debit") < 0)),
        ("zero_amount", (F.col("credit") == 0) & (F.col("debit") == 0)),
        (
            "ticket_missing",
            (F.col("group_id") != -1) & (F.col("ticket_no").isNull() | F.col("tkt_suffix").isNull()),
        ),
    ]
    tagged = filled.withColumn("reason", _first_failure(rules))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    clean = (
        tagged.filter(F.col("reason").isNull())
        .select(
            *[
                (F.col("is_active") == 1).alias("is_active")
                if c == "is_active"
                else F.upper(F.trim(F.col("entry_type"))).alias("entry_type")
                if c == "entry_type"
                else (F.col("group_id") == -1).alias("member_level")
                if c == "member_level"
                else F.col(c)
                for c in LEDGER_COLUMNS
            ]
        )
    )
    return clean, quarantine


def _load(spark: SparkSession, source: str, export: str, table: str, folder: str, cleaner, month_of: str, columns: list[str]) -> DataFrame:
    check_schema(spark, source, export)
    clean, rejected = cleaner(spark.read.schema(SCHEMAS[export]).parquet(source))
    month = F.trunc(F.col(month_of).cast("date"), "month")
    save_table(rejected, f"{table}_rejected", f"{folder}/rejected")
    return save_table(without_copies(clean, "id").withColumn("month", month), table, f"{folder}/clean", ["month"]).select(*columns)


def ingest_receipts(spark: SparkSession, source: str, table: str, folder: str) -> DataFrame:
    """Validate a receipts export and load it into ``table``, with its files in ``folder``;
    returns the clean table.  Invalid rows and their reasons are in ``<table>_rejected``."""
    return _load(spark, source, "receipts", table, folder, clean_receipts, "date", RECEIPT_COLUMNS)


def ingest_ledger_entries(spark: SparkSession, source: str, table: str, folder: str) -> DataFrame:
    """Validate a running-account export and load it into ``table``, like receipts."""
    return _load(spark, source, "ledger_entries", table, folder, clean_ledger_entries, "transaction_date", LEDGER_COLUMNS)
