"""The monthly close of the running account: what was posted to every account in each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.functions.expressions import flag, money
from chitwise.operators.ledger import distinct_entries
from chitwise.sources.named_tables import create_table, replace_partitions

ACCOUNT = ["group_id", "member_id", "ticket_no", "ticket_suffix"]


def account_months(ledger: DataFrame) -> DataFrame:
    """One row per account and month with entries posted in it.

    An entry belongs to the month of its transaction.  One that is keyed in after that month
    is posted in the month of its entry instead, as an ``adjustment``, so a month that has
    been closed keeps its figures.  Entries are summed per month before the running balance
    is formed, so an account with very many entries has one row a month there.
    """
    own, keyed = (F.trunc(F.col(c).cast("date"), "month") for c in ("transaction_date", "entered_at"))
    amount = F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))
    rows = distinct_entries(ledger.filter(flag("is_active")), "member_id", "transaction_date", "entered_at")
    posted = rows.select(
        "group_id", "member_id", "ticket_no", F.col("tkt_suffix").alias("ticket_suffix"),
        F.greatest(own, keyed).alias("month"), (keyed > own).alias("late"), amount.alias("amount"),
    )
    months = posted.groupBy(*ACCOUNT, "month").agg(
        F.count("*").alias("entries"),
        F.sum(F.when(~F.col("late"), F.col("amount")).otherwise(0)).cast(money(2)).alias("regular"),
        F.sum(F.when(F.col("late"), F.col("amount")).otherwise(0)).cast(money(2)).alias("adjustment"),
    )
    so_far = Window.partitionBy(*ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closed = months.withColumn("closing", F.sum(F.col("regular") + F.col("adjustment")).over(so_far).cast(money(2)))
    opening = (F.col("closing") - F.col("regular") - F.col("adjustment")).cast(money(2))
    return closed.select(*ACCOUNT, "month", "entries", opening.alias("opening"), "regular", "adjustment", "closing")


def close_months(ledger: DataFrame, table: str, folder: str, months: list[str] | None = None) -> DataFrame:
    """Write the account months to ``table``, one partition per month, and return it.

    The table is created if it is absent.  With ``months`` (their first days) only these are
    closed again, and all others stay as they are.
    """
    rows = account_months(ledger)
    create_table(ledger.sparkSession, table, rows.schema, folder, partition_by=["month"])
    if months is not None:
        rows = rows.filter(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    replace_partitions(table, rows)
    return ledger.sparkSession.table(table).select(rows.columns)
