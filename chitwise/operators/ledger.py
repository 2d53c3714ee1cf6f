"""Running-account (ledger) balances per holding and per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import MEMBER_LEVEL_GROUP, date_lit, day_end, flag, money

LEDGER_KEY = ("group_id", "member_id", "ticket_no", "tkt_suffix")


def distinct_entries(ledger: DataFrame, *more: str) -> DataFrame:
    """The id, key, amounts and ``more`` columns of ledger rows, exact repeats removed.

    With only the columns that are needed, repeats are removed by hashing on the map side
    and after the shuffle; carrying all text columns along would take two sorts.
    """
    return ledger.select("id", *LEDGER_KEY, "credit", "debit", *more).distinct()


def active_entries(ledger: DataFrame, as_of=None) -> DataFrame:
    """Active ledger rows, dated on or before ``as_of`` (any time that day) when given."""
    cond = flag("is_active")
    if as_of is not None:
        cond = cond & (F.col("transaction_date") < day_end(as_of))
    return ledger.filter(cond)


def _net(df: DataFrame) -> list:
    credit = F.sum(F.coalesce(F.col("credit"), F.lit(0))).cast(money(2))
    debit = F.sum(F.coalesce(F.col("debit"), F.lit(0))).cast(money(2))
    return [credit.alias("credit_total"), debit.alias("debit_total")]


def ledger_balance(ledger: DataFrame, as_of=None) -> DataFrame:
    """Balance per holding key (group, member, ticket, suffix) at ``as_of``.

    Over distinct active entries of tickets (``group_id <> -1``); null parts of the key
    group together.  ``balance = credit_total - debit_total``.
    """
    rows = distinct_entries(
        active_entries(ledger, as_of).filter(F.col("group_id") != MEMBER_LEVEL_GROUP)
    )
    return (
        rows.groupBy(*LEDGER_KEY)
        .agg(*_net(rows))
        .select(
            "group_id",
            "member_id",
            "ticket_no",
            F.col("tkt_suffix").alias("ticket_suffix"),
            "credit_total",
            "debit_total",
            (F.col("credit_total") - F.col("debit_total")).cast(money(2)).alias("balance"),
        )
    )


def ledger_nets(ledger: DataFrame, as_of) -> DataFrame:
    """Net (credit - debit) per ledger key at ``as_of`` over distinct active entries,
    member-level entries included: one scan and one aggregate that serve both the
    holding balances (``group_id <> -1``) and the member-level ones (``-1``)."""
    rows = distinct_entries(active_entries(ledger, as_of))
    net = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    # ``member_level`` is computed by the aggregate, so a filter on it cannot be pushed
    # below the aggregate: both kinds of balance keep sharing one scan and shuffle.
    return rows.groupBy(*LEDGER_KEY).agg(
        F.sum(net).cast(money(2)).alias("balance"),
        F.max((F.col("group_id") == MEMBER_LEVEL_GROUP).cast("int")).alias("member_level"),
    )


def nets_between(ledger: DataFrame, dates: list) -> DataFrame:
    """Net (credit - debit) per ledger key of the distinct active entries up to the first of
    ``dates`` and between each and the next; ``counted_on`` is the date that ends the interval.
    ``nets_on`` adds them up to what ``ledger_nets`` gives at any of these dates."""
    counted_on = F.coalesce(*[F.when(F.col("transaction_date") < day_end(day), date_lit(day)) for day in sorted(dates)])
    entries = active_entries(ledger, max(dates)).groupBy("id", *LEDGER_KEY, "credit", "debit")
    rows = entries.agg(F.min("transaction_date").alias("transaction_date"))
    net = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    return rows.groupBy(*LEDGER_KEY, counted_on.alias("counted_on")).agg(F.sum(net).cast(money(2)).alias("net"))


def nets_on(between: DataFrame, day) -> DataFrame:
    """``ledger_nets`` at ``day``, one of the dates that ``nets_between`` was given."""
    return between.filter(F.col("counted_on") <= date_lit(day)).groupBy(*LEDGER_KEY).agg(
        F.sum("net").cast(money(2)).alias("balance"),
        F.max((F.col("group_id") == MEMBER_LEVEL_GROUP).cast("int")).alias("member_level"),
    )


def ledger_balance_both(ledger: DataFrame, end) -> DataFrame:
    """Holding-key balances over all dates and up to ``end``, from one scan and one
    aggregate: ``running_bal`` (any date) and ``running_bal_value`` (by ``end``)."""
    rows = distinct_entries(
        active_entries(ledger).filter(F.col("group_id") != MEMBER_LEVEL_GROUP), "transaction_date"
    )
    net = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    in_range = F.col("transaction_date") < day_end(end)
    return rows.groupBy(*LEDGER_KEY).agg(
        F.sum(net).cast(money(2)).alias("running_bal"),
        F.sum(F.when(in_range, net).otherwise(F.lit(0))).cast(money(2)).alias("running_bal_value"),
    )


def member_level_balance(ledger: DataFrame, as_of) -> DataFrame:
    """Per member, the balance of member-level entries (group -1) at ``as_of``."""
    rows = distinct_entries(
        active_entries(ledger, as_of).filter(F.col("group_id") == MEMBER_LEVEL_GROUP)
    )
    net = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    return rows.groupBy("member_id").agg(F.sum(net).cast(money(2)).alias("balance"))


def member_balance_timeseries(ledger: DataFrame) -> DataFrame:
    """Month-end running balance of each member over all its entries (group -1 too).

    One row per (member, month) with entries.  The monthly sums are a plain aggregate;
    the running balance is a window partitioned by member over those monthly rows,
    which number at most the months of activity per member.
    """
    from pyspark.sql.window import Window

    rows = distinct_entries(active_entries(ledger), "transaction_date")
    monthly = rows.groupBy("member_id", F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("credit"), F.lit(0))).cast(money(2)).alias("month_credit"),
        F.sum(F.coalesce(F.col("debit"), F.lit(0))).cast(money(2)).alias("month_debit"),
    )
    w = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "balance", F.sum(F.col("month_credit") - F.col("month_debit")).over(w).cast(money(2))
    )


def fees_and_advances(tickets: DataFrame, ledger: DataFrame, as_of=None, group_id: int = 0) -> DataFrame:
    """Per current holding, from one scan and one aggregate of the ledger:
    ``paid_interest`` (credits of ``LATE_FEE`` entries dated by ``as_of``; no cutoff
    when it is None), ``advance_inst`` (highest instalment of a credited ``ADVANCE``
    entry, 0 if none) and ``advance_count``.  ``group_id`` (when not 0) keeps one
    group's holdings."""
    from chitwise.operators.holdings import current_tickets

    holds = current_tickets(tickets)
    if group_id:
        holds = holds.filter(F.col("groupid") == F.lit(group_id))
    wanted = active_entries(ledger).filter(F.col("entry_type").isin("LATE_FEE", "ADVANCE"))
    rows = distinct_entries(wanted, "entry_type", "transaction_date", "inst_no")
    fee = F.col("entry_type") == "LATE_FEE"
    if as_of is not None:
        fee = fee & (F.col("transaction_date") < day_end(as_of))
    adv = (F.col("entry_type") == "ADVANCE") & (F.col("credit") > 0) & F.col("inst_no").isNotNull()
    facts = rows.groupBy(*LEDGER_KEY).agg(
        F.sum(F.when(fee, F.coalesce(F.col("credit"), F.lit(0)))).alias("paid_interest"),
        F.max(F.when(adv, F.col("inst_no"))).alias("advance_inst"),
        F.count(F.when(adv, F.lit(1))).alias("advance_count"),
    )
    cond = [
        holds.groupid == facts.group_id,
        holds.memberid == facts.member_id,
        holds.tktno == facts.ticket_no,
        holds.tkt_suffix == facts.tkt_suffix,
    ]
    return holds.join(facts, cond, "left").select(
        F.col("id").alias("holding_id"),
        F.coalesce(F.col("paid_interest"), F.lit(0)).cast(money(2)).alias("paid_interest"),
        F.coalesce(F.col("advance_inst"), F.lit(0)).cast("int").alias("advance_inst"),
        F.coalesce(F.col("advance_count"), F.lit(0)).cast("bigint").alias("advance_count"),
    )


def interest_paid(tickets: DataFrame, ledger: DataFrame, as_of=None, group_id: int = 0) -> DataFrame:
    """Late fees already collected per current holding, from ``LATE_FEE`` entries."""
    from chitwise.operators.holdings import current_tickets

    holds = current_tickets(tickets)
    if group_id:
        holds = holds.filter(F.col("groupid") == F.lit(group_id))
    rows = distinct_entries(active_entries(ledger, as_of).filter(F.col("entry_type") == "LATE_FEE"))
    fees = rows.groupBy(*LEDGER_KEY).agg(
        F.sum(F.coalesce(F.col("credit"), F.lit(0))).alias("paid_interest")
    )
    cond = [
        holds.groupid == fees.group_id,
        holds.memberid == fees.member_id,
        holds.tktno == fees.ticket_no,
        holds.tkt_suffix == fees.tkt_suffix,
    ]
    return holds.join(fees, cond, "left").select(
        F.col("id").alias("holding_id"),
        F.coalesce(F.col("paid_interest"), F.lit(0)).cast(money(2)).alias("paid_interest"),
    )


def advance_credits(tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Instalment up to which each current holding has an advance credited, 0 if none."""
    from chitwise.operators.holdings import current_tickets

    holds = current_tickets(tickets)
    rows = distinct_entries(
        active_entries(ledger).filter(
            (F.col("entry_type") == "ADVANCE") & (F.col("credit") > 0) & F.col("inst_no").isNotNull()
        ),
        "inst_no",
    )
    adv = rows.groupBy(*LEDGER_KEY).agg(
        F.max("inst_no").alias("advance_inst"), F.count(F.lit(1)).alias("advance_count")
    )
    cond = [
        holds.groupid == adv.group_id,
        holds.memberid == adv.member_id,
        holds.tktno == adv.ticket_no,
        holds.tkt_suffix == adv.tkt_suffix,
    ]
    return holds.join(adv, cond, "left").select(
        F.col("id").alias("holding_id"),
        F.coalesce(F.col("advance_inst"), F.lit(0)).cast("int").alias("advance_inst"),
        F.coalesce(F.col("advance_count"), F.lit(0)).cast("bigint").alias("advance_count"),
    )
