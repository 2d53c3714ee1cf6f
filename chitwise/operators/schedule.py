"""Instalment schedules and what receipts cover: due, unpaid and paid-through.

A receipt covers the instalments ``installfrom..installto`` of its ticket key.  The
"is this instalment covered?" test is done as an equi-join on (ticket key,
instalment): each receipt's range is expanded into the instalment numbers it covers,
clipped to the instalments the group's schedule actually has, and reduced to distinct
pairs.  Unlike a range join on the ticket key alone, the cost then follows the output,
not (instalments x receipts) of a ticket, so one ticket with a huge share of the
receipts cannot stall a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import TICKET_KEY, date_lit, day_end, flag, money, share, unset
from chitwise.operators.holdings import current_tickets


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with exact repeats removed (rows equal in id are copies)."""
    return receipts.dropDuplicates(["id"])


def active_receipts(receipts: DataFrame, before=None, inclusive: bool = True) -> DataFrame:
    """Active receipts; with ``before``, those dated on or before that day (any time),
    or strictly before the day when ``inclusive`` is false."""
    cond = flag("is_active")
    if before is not None:
        bound = day_end(before) if inclusive else date_lit(before).cast("timestamp_ntz")
        cond = cond & (F.col("date") < bound)
    return receipts.filter(cond)


def instalment_bounds(schedule: DataFrame, inst_col: str) -> DataFrame:
    """Per group, the lowest and highest instalment number a schedule has."""
    return schedule.groupBy("groupid").agg(
        F.min(inst_col).alias("lo"), F.max(inst_col).alias("hi")
    )


def covered_instalments(receipts: DataFrame, bounds: DataFrame, *carry: str) -> DataFrame:
    """Expand each receipt to the instalment numbers it covers within ``bounds``.

    Returns (ticket key, ``inst``, carried columns) with one row per receipt and
    covered instalment; the caller de-duplicates when only coverage matters.
    """
    lo = F.greatest(F.col("installfrom"), F.col("lo"))
    hi = F.least(F.col("installto"), F.col("hi"))
    return (
        receipts.select(*TICKET_KEY, "installfrom", "installto", *carry)
        .join(bounds, "groupid")
        .filter(lo <= hi)
        .select(*TICKET_KEY, *carry, F.explode(F.sequence(lo, hi)).alias("inst"))
    )


def coverage(receipts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Distinct (ticket key, instalment) pairs covered by the given receipts."""
    return covered_instalments(receipts, bounds).distinct()


def due_estimates(estimates: DataFrame, as_of) -> DataFrame:
    """Distinct schedule rows planned on or before ``as_of``.

    Estimates rows equal in (group, instalment) are copies, so de-duplicating on that
    pair is exact.
    """
    return estimates.filter(F.col("auctiondate") <= date_lit(as_of)).dropDuplicates(["groupid", "Instno"])


def report_holdings(tickets: DataFrame, groups: DataFrame, estimates: DataFrame, as_of) -> DataFrame:
    """Current active holdings of unfinished groups whose schedule has started by
    ``as_of`` (an estimates row dated on or before it), with the group's instalment."""
    started = estimates.filter(F.col("auctiondate") <= date_lit(as_of)).select("groupid").distinct()
    g = groups.filter(unset("is_finished")).select(
        F.col("id").alias("groupid"), F.col("emdue").alias("group_emdue")
    )
    return current_tickets(tickets).join(g, "groupid").join(started, "groupid", "left_semi")


UNPAID_COLUMNS = (
    "holding_id",
    "group_id",
    "ticket_no",
    "ticket_suffix",
    "member_id",
    "inst_no",
    "due_date",
    "gross_share",
    "net_share",
)


def unpaid_instalments(
    estimates: DataFrame, tickets: DataFrame, groups: DataFrame, receipts: DataFrame, as_of
) -> DataFrame:
    """Scheduled instalments due by ``as_of`` that no active receipt dated by then covers.

    Pairs every distinct estimates row dated on or before ``as_of`` with every current
    active holding of its (unfinished) group, and drops pairs whose (ticket key,
    instalment) a receipt covers, whatever the amount.
    """
    return unpaid_detail(estimates, tickets, groups, receipts, as_of).select(*UNPAID_COLUMNS)


def unpaid_detail(
    estimates: DataFrame, tickets: DataFrame, groups: DataFrame, receipts: DataFrame, as_of, finished: bool = False
) -> DataFrame:
    """``unpaid_instalments`` plus the holding's late-interest option and the net share before
    rounding; with ``finished``, those of finished groups instead."""
    due = due_estimates(estimates, as_of)
    holds = current_tickets(tickets).join(
        groups.filter(flag("is_finished") if finished else unset("is_finished")).select(F.col("id").alias("groupid"), F.col("emdue").alias("group_emdue")),
        "groupid",
    )
    pairs = holds.join(due.withColumnRenamed("Instno", "inst"), "groupid")
    covered = coverage(active_receipts(receipts, as_of), instalment_bounds(due, "Instno"))
    unpaid = pairs.join(covered, [*TICKET_KEY, "inst"], "left_anti")
    return unpaid.select(
        F.col("id").alias("holding_id"),
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        F.col("memberid").alias("member_id"),
        F.col("inst").alias("inst_no"),
        F.col("auctiondate").alias("due_date"),
        share(F.col("group_emdue"), F.col("tkt_percentage")).cast(money(4)).alias("gross_share"),
        share(F.col("dueamount"), F.col("tkt_percentage")).cast(money(4)).alias("net_share"),
        F.col("late_interest_option").alias("late_opt"),
        share(F.col("dueamount"), F.col("tkt_percentage")).alias("net_exact"),
    )


def instalment_split(unpaid: DataFrame) -> DataFrame:
    """Per holding: unpaid gross dues (amount), net dues (balance) and the dividend
    between them; ``amount = balance + dividend`` on every row."""
    return unpaid.groupBy("holding_id").agg(
        F.count(F.lit(1)).alias("unpaid_count"),
        F.sum("gross_share").cast(money(4)).alias("amount"),
        F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("balance"),
    ).withColumn("dividend", (F.col("amount") - F.col("balance")).cast(money(4)))


def receipt_totals(receipts: DataFrame, as_of) -> DataFrame:
    """Per ticket key: cash received, highest instalment covered and receipt count,
    over distinct active receipts dated on or before ``as_of``."""
    rows = active_receipts(receipts, as_of).select("id", *TICKET_KEY, "credit_value", "installto").distinct()
    return rows.groupBy(*TICKET_KEY).agg(
        F.sum("credit_value").cast(money(2)).alias("cash"),
        F.max("installto").alias("paid_through"),
        F.count(F.lit(1)).alias("receipt_count"),
    ).select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        "cash",
        "paid_through",
        "receipt_count",
    )


def payout_totals(payouts: DataFrame, as_of) -> DataFrame:
    """Prize money paid per ticket key up to ``as_of`` over distinct active payouts."""
    rows = payouts.filter(flag("is_active") & (F.col("date") < day_end(as_of))).distinct()
    return rows.groupBy(*TICKET_KEY).agg(
        F.sum("debit_value").cast(money(2)).alias("paid"),
        F.count(F.lit(1)).alias("payout_rows"),
        F.min("date").alias("first_paid_on"),
        F.min("installment_no").alias("won_inst"),
    ).select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        "paid",
        "payout_rows",
        "first_paid_on",
        "won_inst",
    )
