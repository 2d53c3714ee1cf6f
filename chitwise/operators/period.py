"""Dues billed, carried and paid over a period, and the closing balance per ticket.

Billing follows the auctions: every active auction A held in the period bills each
current holding row of the ticket its own instalment (``emdue``), less the dividends
of the active auctions B whose ``dividend_for`` is A's instalment; every (row, A, B)
combination counts, and an A without any B counts once.  Those multiplicities depend
only on the group, so they are counted per group (or per group and instalment) and
joined to ticket keys afterwards: the ticket x auction product is only formed where a
receipt-coverage test needs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import (
    TICKET_KEY,
    date_lit,
    day_end,
    day_start,
    flag,
    money,
)
from chitwise.operators.auctions import active_auctions
from chitwise.operators.schedule import active_receipts, coverage, distinct_receipts, instalment_bounds


def billing_keys(tickets: DataFrame) -> DataFrame:
    """Per ticket key over its current-holder rows (``active_tkt = 1``, any activity):
    row count, summed own instalment and the lowest-id row's percentage."""
    return (
        tickets.filter(flag("active_tkt"))
        .groupBy(*TICKET_KEY)
        .agg(
            F.count(F.lit(1)).alias("key_rows"),
            F.sum("emdue").alias("key_emdue"),
            F.min_by("tkt_percentage", "id").alias("key_pct"),
        )
    )


def billed_auctions(auctions: DataFrame, cond) -> DataFrame:
    """Per (group, instalment, auction date) of active auctions meeting ``cond``: the
    number of (A, B) combinations ``m`` and the dividends ``s`` they carry."""
    divs = (
        active_auctions(auctions)
        .groupBy("groupid", F.col("dividend_for").alias("installno"))
        .agg(F.count(F.lit(1)).alias("n_b"), F.sum(F.coalesce(F.col("dividend"), F.lit(0))).alias("s_b"))
    )
    a = active_auctions(auctions).filter(cond).select("groupid", "installno", "auctiondate")
    # Kept apart by date too: two active auctions of one instalment held on different
    # days each count in their own period.
    return (
        a.join(divs, ["groupid", "installno"], "left")
        .groupBy("groupid", F.col("installno").alias("inst"), "auctiondate")
        .agg(
            F.sum(F.coalesce(F.col("n_b"), F.lit(1))).alias("m"),
            F.sum(F.coalesce(F.col("s_b"), F.lit(0))).alias("s"),
        )
    )


def _amounts(gross: bool, m: str = "m", s: str = "s") -> tuple:
    e = F.col("key_emdue") * F.col(m)
    d = F.col("key_rows") * F.col(s)
    p = F.col("key_pct")
    dividend = (d * p / F.lit(100)).cast(money(4))
    billed = (e * p / F.lit(100)) if gross else ((e - d) * p / F.lit(100))
    return billed.cast(money(4)), dividend


def _key_out(*cols) -> list:
    return [
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        *cols,
    ]


def period_billing(tickets: DataFrame, auctions: DataFrame, start, end, gross: bool = False) -> DataFrame:
    """Dues billed per ticket key for auctions held from ``start`` to ``end``."""
    cond = (F.col("auctiondate") >= date_lit(start)) & (F.col("auctiondate") <= date_lit(end))
    per_group = billed_auctions(auctions, cond).groupBy("groupid").agg(
        F.sum("m").alias("m"), F.sum("s").alias("s")
    )
    billed, dividend = _amounts(gross)
    return billing_keys(tickets).join(per_group, "groupid").select(
        *_key_out(billed.alias("billed"), dividend.alias("dividend"))
    )


def _unpaid_billing(tickets: DataFrame, auctions: DataFrame, receipts: DataFrame, auction_cond, receipt_before, inclusive):
    """(key, instalment) pairs of auctions meeting ``auction_cond`` that no active
    receipt dated before the bound covers, with the key's billing figures."""
    billed = billed_auctions(auctions, auction_cond)
    covered = coverage(
        active_receipts(receipts, receipt_before, inclusive=inclusive), instalment_bounds(billed, "inst")
    )
    return (
        billing_keys(tickets)
        .join(billed, "groupid")
        .join(covered, [*TICKET_KEY, "inst"], "left_anti")
    )


def opening_arrears(tickets: DataFrame, auctions: DataFrame, receipts: DataFrame, start, gross: bool = False) -> DataFrame:
    """Dues auctioned before ``start`` and not covered by a receipt dated before it."""
    pairs = _unpaid_billing(
        tickets, auctions, receipts, F.col("auctiondate") < date_lit(start), start, inclusive=False
    )
    agg = pairs.groupBy(*TICKET_KEY, "key_rows", "key_emdue", "key_pct").agg(
        F.sum("m").alias("m"), F.sum("s").alias("s")
    )
    billed, dividend = _amounts(gross)
    return agg.select(*_key_out(billed.alias("arrears"), dividend.alias("dividend")))


def pending_summary(tickets: DataFrame, auctions: DataFrame, receipts: DataFrame, end, gross: bool = False) -> DataFrame:
    """Unpaid auctioned instalments at ``end`` per key: dues, dividend and range label."""
    pairs = _unpaid_billing(
        tickets, auctions, receipts, F.col("auctiondate") <= date_lit(end), end, inclusive=True
    )
    agg = pairs.groupBy(*TICKET_KEY, "key_rows", "key_emdue", "key_pct").agg(
        F.sum("m").alias("m"),
        F.sum("s").alias("s"),
        F.min("inst").alias("min_inst"),
        F.max("inst").alias("max_inst"),
    )
    billed, dividend = _amounts(gross)
    label = F.when(
        F.col("min_inst") == F.col("max_inst"), F.col("min_inst").cast("string")
    ).otherwise(F.concat(F.col("min_inst").cast("string"), F.lit("-"), F.col("max_inst").cast("string")))
    return agg.select(
        *_key_out(
            billed.alias("dues"),
            dividend.alias("dividend"),
            "min_inst",
            "max_inst",
            label.alias("label"),
        )
    )


def period_receipts(tickets: DataFrame, receipts: DataFrame, start, end) -> DataFrame:
    """Cash received from ``start`` to ``end`` (whole days) per key with a current
    holder, counted once per current-holder row of the key."""
    rows = distinct_receipts(
        receipts.filter(
            flag("is_active") & (F.col("date") >= day_start(start)) & (F.col("date") < day_end(end))
        )
    )
    per_key = rows.groupBy(*TICKET_KEY).agg(F.sum("credit_value").alias("cash"))
    return per_key.join(billing_keys(tickets).select(*TICKET_KEY, "key_rows"), list(TICKET_KEY)).select(
        *_key_out((F.col("cash") * F.col("key_rows")).cast(money(2)).alias("paid"))
    )


def rollforward_holdings(tickets: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Current active holdings in active groups whose member has a row."""
    return (
        tickets.filter(flag("active_tkt") & flag("is_active"))
        .join(
            groups.filter(flag("is_active")).select(F.col("id").alias("groupid"), "duration"),
            "groupid",
        )
        .join(members.select(F.col("id").alias("memberid")).distinct(), "memberid", "left_semi")
    )


def ticket_status(
    tickets: DataFrame, groups: DataFrame, members: DataFrame, auctions: DataFrame, bids: DataFrame,
    receipts: DataFrame, end,
) -> DataFrame:
    """Finished (highest unpaid instalment is the last), Prized (won by ``end``) or
    Not Prized, per current holding.  A fully paid ticket has no unpaid instalment and
    so is never Finished."""
    pend = pending_summary(tickets, auctions, receipts, end).select(
        F.col("group_id").alias("groupid"),
        F.col("ticket_no").alias("tktno"),
        F.col("ticket_suffix").alias("tkt_suffix"),
        "max_inst",
    )
    won_auctions = auctions.filter(F.col("auctiondate") <= date_lit(end)).select(F.col("id").alias("auctionentryid"))
    won = (
        bids.filter(flag("is_prizedmember") & flag("is_active"))
        .join(won_auctions, "auctionentryid", "left_semi")
        .select(*TICKET_KEY)
        .distinct()
        .withColumn("won", F.lit(True))
    )
    status = (
        F.when(F.col("max_inst") == F.col("duration"), F.lit("Finished"))
        .when(F.coalesce(F.col("won"), F.lit(False)), F.lit("Prized"))
        .otherwise(F.lit("Not Prized"))
    )
    return (
        rollforward_holdings(tickets, groups, members)
        .join(pend, list(TICKET_KEY), "left")
        .join(won, list(TICKET_KEY), "left")
        .select(F.col("id").alias("holding_id"), status.alias("status"))
    )


def ticket_rollforward(
    tickets: DataFrame, groups: DataFrame, members: DataFrame, auctions: DataFrame, receipts: DataFrame,
    start, end, gross: bool = False,
) -> DataFrame:
    """Per current holding: dues added in the period, opening arrears, cash paid,
    pending dividend and closing balance ``max(added + prev_bal - paid, 0)``.

    Opening arrears (uncovered before ``start``) and pending dues (uncovered at
    ``end``) come from one pass: the first covering receipt date of every auctioned
    (ticket, instalment) decides both, in one conditional aggregate.
    """
    k = list(TICKET_KEY)
    start_ts = date_lit(start).cast("timestamp_ntz")
    end_ts = day_end(end)
    billed = billed_auctions(auctions, F.col("auctiondate") <= date_lit(end))
    first_cover = _covered_with_date(receipts, instalment_bounds(billed, "inst"))
    pairs = billing_keys(tickets).join(billed, "groupid").join(first_cover, [*k, "inst"], "left")
    cover = F.col("cover_date")
    opening = (F.col("auctiondate") < date_lit(start)) & (cover.isNull() | (cover >= start_ts))
    pending = cover.isNull() | (cover >= end_ts)
    per_key = pairs.groupBy(*k, "key_rows", "key_emdue", "key_pct").agg(
        F.sum(F.when(opening, F.col("m")).otherwise(0)).alias("m_open"),
        F.sum(F.when(opening, F.col("s")).otherwise(0)).alias("s_open"),
        F.sum(F.when(pending, F.col("s")).otherwise(0)).alias("s_pend"),
    )
    prev_bal, _ = _amounts(gross, "m_open", "s_open")
    _, pend_div = _amounts(gross, "m_open", "s_pend")
    figures = per_key.select(*k, prev_bal.alias("prev_bal"), pend_div.alias("dividend"))
    added = period_billing(tickets, auctions, start, end, gross).select(
        F.col("group_id").alias("groupid"),
        F.col("ticket_no").alias("tktno"),
        F.col("ticket_suffix").alias("tkt_suffix"),
        F.col("billed").alias("added"),
    )
    paid = period_receipts(tickets, receipts, start, end).select(
        F.col("group_id").alias("groupid"),
        F.col("ticket_no").alias("tktno"),
        F.col("ticket_suffix").alias("tkt_suffix"),
        "paid",
    )
    rows = (
        rollforward_holdings(tickets, groups, members)
        .join(added, k, "left")
        .join(figures, k, "left")
        .join(paid, k, "left")
    )
    a = F.coalesce(F.col("added"), F.lit(0)).cast(money(4))
    p = F.coalesce(F.col("prev_bal"), F.lit(0)).cast(money(4))
    c = F.coalesce(F.col("paid"), F.lit(0)).cast(money(2))
    return rows.select(
        F.col("id").alias("holding_id"),
        a.alias("added"),
        p.alias("prev_bal"),
        c.alias("paid"),
        F.coalesce(F.col("dividend"), F.lit(0)).cast(money(4)).alias("dividend"),
        F.greatest(a + p - c, F.lit(0)).cast(money(4)).alias("balance"),
        F.col("memberid").alias("member_id"),
    )


def _month_index(c):
    """Months since year 0 of a date column: a whole number that orders months."""
    return F.year(c) * 12 + F.month(c) - 1


def monthly_rollforward(
    tickets: DataFrame, groups: DataFrame, members: DataFrame, auctions: DataFrame, receipts: DataFrame,
    year: int, gross: bool = False,
) -> DataFrame:
    """``ticket_rollforward`` for each calendar month of ``year``, in one pass.

    Rows are (holding, month) with any activity; a holding-month without billing,
    arrears or cash has balance 0 and is omitted.  The opening arrears of month m are
    the instalments auctioned before m starts whose first covering receipt is dated on
    or after that start (or missing): each (key, instalment) pair is expanded only to
    the months of the year in that window.
    """
    first = dt.date(year, 1, 1)
    after = dt.date(year + 1, 1, 1)
    m0 = year * 12
    keys = billing_keys(tickets)
    billed_m = _amounts(gross)[0]

    # Dues added: auctions held in the month, per group and month.
    in_year = (F.col("auctiondate") >= date_lit(first)) & (F.col("auctiondate") < date_lit(after))
    added_g = (
        billed_auctions(auctions, in_year)
        .groupBy("groupid", _month_index(F.col("auctiondate")).alias("mi"))
        .agg(F.sum("m").alias("m"), F.sum("s").alias("s"))
    )
    added = keys.join(added_g, "groupid").select(*TICKET_KEY, "mi", billed_m.alias("added"))

    # Cash paid in the month, once per current-holder row of the key.
    cash = (
        distinct_receipts(
            receipts.filter(
                flag("is_active") & (F.col("date") >= day_start(first)) & (F.col("date") < day_start(after))
            )
        )
        .groupBy(*TICKET_KEY, _month_index(F.col("date")).alias("mi"))
        .agg(F.sum("credit_value").alias("cash"))
    )
    paid = cash.join(keys.select(*TICKET_KEY, "key_rows"), list(TICKET_KEY)).select(
        *TICKET_KEY, "mi", (F.col("cash") * F.col("key_rows")).alias("paid")
    )

    # Opening arrears: instalments auctioned before December's start.
    before_last = F.col("auctiondate") < date_lit(dt.date(year, 12, 1))
    billed = billed_auctions(auctions, before_last)
    first_cover = (
        _covered_with_date(receipts, instalment_bounds(billed, "inst"))
    )
    pairs = keys.join(billed, "groupid").join(first_cover, [*TICKET_KEY, "inst"], "left")
    # Month m (index) counts the pair when auctiondate < start(m) <= first covering date.
    lo = F.greatest(_month_index(F.col("auctiondate")) + 1, F.lit(m0))
    cover_mi = _month_index(F.col("cover_date"))
    # start(m) <= cover_date  <=>  m <= month(cover_date) (month starts at midnight).
    hi = F.least(F.coalesce(cover_mi, F.lit(m0 + 11)), F.lit(m0 + 11))
    prev_pairs = pairs.filter(lo <= hi).select(
        *TICKET_KEY, "key_rows", "key_emdue", "key_pct", "m", "s", F.explode(F.sequence(lo, hi)).alias("mi")
    )
    prev = (
        prev_pairs.groupBy(*TICKET_KEY, "key_rows", "key_emdue", "key_pct", "mi")
        .agg(F.sum("m").alias("m"), F.sum("s").alias("s"))
        .select(*TICKET_KEY, "mi", billed_m.alias("prev_bal"))
    )

    k = [*TICKET_KEY, "mi"]
    per_key = added.join(prev, k, "full").join(paid, k, "full")
    a = F.coalesce(F.col("added"), F.lit(0))
    p = F.coalesce(F.col("prev_bal"), F.lit(0))
    c = F.coalesce(F.col("paid"), F.lit(0))
    holds = rollforward_holdings(tickets, groups, members).select("id", "memberid", *TICKET_KEY)
    return holds.join(per_key, list(TICKET_KEY)).select(
        F.col("id").alias("holding_id"),
        F.col("memberid").alias("member_id"),
        F.make_date(F.floor(F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        a.cast(money(4)).alias("added"),
        p.cast(money(4)).alias("prev_bal"),
        c.cast(money(2)).alias("paid"),
        F.greatest(a + p - c, F.lit(0)).cast(money(4)).alias("balance"),
    )


def _covered_with_date(receipts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per (key, instalment), the earliest date of an active receipt covering it."""
    from chitwise.operators.schedule import covered_instalments

    return (
        covered_instalments(active_receipts(receipts), bounds, "date")
        .groupBy(*TICKET_KEY, "inst")
        .agg(F.min("date").alias("cover_date"))
    )
