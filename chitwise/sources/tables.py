"""Declared schemas of the exported ledger tables and a lazy bundle that reads them.

Tables are read with their declared schema, so a file whose columns or types drifted
fails at read time instead of producing silently wrong sums.  Reading is lazy: a job
only scans the tables (and, after pruning, the columns) it uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)
FLAG = T.ByteType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(("id", T.LongType()), ("name", T.StringType())),
    "areas": _schema(
        ("id", T.LongType()),
        ("areaname", T.StringType()),
        ("branch_id", T.LongType()),
        ("is_active", FLAG),
    ),
    "chit_groups": _schema(
        ("id", T.LongType()),
        ("groupno", T.StringType()),
        ("branchid", T.LongType()),
        ("emdue", MONEY),
        ("amount", MONEY),
        ("duration", T.IntegerType()),
        ("first_auction_date", T.DateType()),
        ("last_auction_date", T.DateType()),
        ("is_active", FLAG),
        ("is_finished", FLAG),
        ("group_registered_or_not", FLAG),
        ("agreement_id", T.LongType()),
        ("agreement_active", FLAG),
        ("created_at", T.TimestampNTZType()),
    ),
    "members": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("area_id", T.LongType()),
        ("area_name", T.StringType()),
        ("fcno", T.LongType()),
        ("mapped_phone", T.StringType()),
        ("is_active", FLAG),
        ("joined_on", T.DateType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "tickets": _schema(
        ("id", T.LongType()),
        ("groupid", T.LongType()),
        ("memberid", T.LongType()),
        ("tktno", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("tkt_percentage", PERCENT),
        ("emdue", MONEY),
        ("active_tkt", FLAG),
        ("is_active", FLAG),
        ("late_interest_option", T.StringType()),
        ("pm_late_fee_perc", PERCENT),
        ("npm_late_fee_perc", PERCENT),
        ("joined_at", T.TimestampNTZType()),
    ),
    "estimates": _schema(
        ("groupid", T.LongType()),
        ("Instno", T.IntegerType()),
        ("auctiondate", T.DateType()),
        ("dueamount", MONEY),
    ),
    "auctions": _schema(
        ("id", T.LongType()),
        ("groupid", T.LongType()),
        ("installno", T.IntegerType()),
        ("auctiondate", T.DateType()),
        ("dividend", MONEY),
        ("dividend_for", T.IntegerType()),
        ("is_active", FLAG),
        ("created_at", T.TimestampNTZType()),
    ),
    "bids": _schema(
        ("auctionentryid", T.LongType()),
        ("groupid", T.LongType()),
        ("tktno", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("installno", T.IntegerType()),
        ("is_prizedmember", FLAG),
        ("maxaucdisc", MONEY),
        ("is_active", FLAG),
        ("bid_at", T.TimestampNTZType()),
    ),
    "payouts": _schema(
        ("groupid", T.LongType()),
        ("tktno", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("installment_no", T.IntegerType()),
        ("debit_value", MONEY),
        ("date", T.TimestampNTZType()),
        ("is_active", FLAG),
    ),
    "receipts": _schema(
        ("id", T.LongType()),
        ("groupid", T.LongType()),
        ("tktno", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("group_member_id", T.LongType()),
        ("installfrom", T.IntegerType()),
        ("installto", T.IntegerType()),
        ("credit_value", MONEY),
        ("date", T.TimestampNTZType()),
        ("is_active", FLAG),
        ("pay_mode", T.StringType()),
        ("remarks", T.StringType()),
        ("entered_at", T.TimestampNTZType()),
    ),
    "ledger_entries": _schema(
        ("id", T.LongType()),
        ("group_id", T.LongType()),
        ("member_id", T.LongType()),
        ("ticket_no", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("group_member_id", T.LongType()),
        ("entry_type", T.StringType()),
        ("inst_no", T.IntegerType()),
        ("credit", MONEY),
        ("debit", MONEY),
        ("transaction_date", T.TimestampNTZType()),
        ("is_active", FLAG),
        ("narration", T.StringType()),
        ("entered_at", T.TimestampNTZType()),
    ),
    "transfers": _schema(
        ("id", T.LongType()),
        ("group_member_id", T.LongType()),
        ("groupid", T.LongType()),
        ("old_tktno", T.IntegerType()),
        ("tkt_suffix", T.StringType()),
        ("newmember_id", T.LongType()),
        ("newmem_joiningdate", T.DateType()),
        ("is_active", FLAG),
        ("created_at", T.TimestampNTZType()),
    ),
}

# Tables of the web-shop jobs; their columns are used as stored.
SHOP_TABLES = ("part", "lineitem", "nation", "region", "customer", "events", "orders", "supplier")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table; ledger tables are read with their declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass
class Tables:
    """The ledger tables of one export folder, read on first use."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in SCHEMAS and name not in SHOP_TABLES):
            raise AttributeError(name)
        cache = self.__dict__.setdefault("_cache", {})
        if name not in cache:
            cache[name] = read_table(self.spark, self.root, name)
        return cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A bundle over DataFrames already in hand (tests, streams, other sources)."""
    bundle = Tables(spark, "")
    bundle._cache.update(frames)
    return bundle
