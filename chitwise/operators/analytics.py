"""Portfolio analytics over the ledger: ageing, collection efficiency, defaulters,
reconciliation, forecasts, workloads and group life cycles.

Most of these start from the unpaid instalments or the auction register and end in a
small aggregate; where a per-pair product would be large (schedule x holdings) the
sums are factored per group first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.functions.expressions import (
    TICKET_KEY,
    date_lit,
    day_end,
    day_start,
    flag,
    flag_out,
    leading_number,
    money,
    share,
    ticket_label,
    unset,
)
from chitwise.functions.ranking import global_rank, running_total, top_k_per_group
from chitwise.operators.auctions import auction_register, winning_bid
from chitwise.operators.holdings import current_tickets, latest_members
from chitwise.operators.ledger import active_entries, distinct_entries
from chitwise.operators.schedule import (
    active_receipts,
    covered_instalments,
    distinct_receipts,
    instalment_bounds,
    payout_totals,
)


def _member_attr(members: DataFrame, *cols: str) -> DataFrame:
    return latest_members(members).select(F.col("id").alias("member_id"), *cols)


def key_area(tickets: DataFrame, members: DataFrame) -> DataFrame:
    """Per ticket key, the area of the member of its lowest-id current-holder row
    (``active_tkt = 1``, any activity); null when unknown."""
    first = (
        tickets.filter(flag("active_tkt"))
        .groupBy(*TICKET_KEY)
        .agg(F.min_by("memberid", "id").alias("member_id"))
    )
    return first.join(_member_attr(members, "area_id"), "member_id", "left").select(*TICKET_KEY, "area_id")


def arrears_aging(unpaid: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Unpaid instalments by age bucket and member area at ``as_of``."""
    age = F.datediff(date_lit(as_of), F.col("due_date"))
    bucket = (
        F.when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )
    return (
        unpaid.join(_member_attr(members, "area_id"), "member_id", "left")
        .groupBy("area_id", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("instalments"),
            F.count_distinct("holding_id").alias("holdings"),
            F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("net_due"),
            F.sum("gross_share").cast(money(4)).alias("gross_due"),
        )
    )


def collection_efficiency(
    estimates: DataFrame, tickets: DataFrame, receipts: DataFrame, members: DataFrame, year: int
) -> DataFrame:
    """Per area and month of ``year``: net dues scheduled, cash collected and ratio.

    Scheduled dues factor per group: the month's summed due amounts of the group times
    each current holding's percentage, so no schedule x holding product is formed.
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    month = F.trunc("auctiondate", "month")
    per_group = (
        estimates.filter((F.col("auctiondate") >= date_lit(first)) & (F.col("auctiondate") < date_lit(after)))
        .dropDuplicates(["groupid", "Instno"])
        .groupBy("groupid", month.alias("month"))
        .agg(F.sum(F.coalesce(F.col("dueamount"), F.lit(0))).alias("due"))
    )
    holds = current_tickets(tickets).select("groupid", F.col("memberid").alias("member_id"), "tkt_percentage")
    billed = (
        holds.join(per_group, "groupid")
        .join(_member_attr(members, "area_id"), "member_id", "left")
        .groupBy("area_id", "month")
        .agg(F.sum(F.col("due") * F.col("tkt_percentage") / F.lit(100)).alias("billed"))
    )
    rec = distinct_receipts(
        receipts.filter(
            flag("is_active") & (F.col("date") >= day_start(first)) & (F.col("date") < day_start(after))
        )
    )
    collected = (
        rec.groupBy(*TICKET_KEY, F.trunc(F.col("date").cast("date"), "month").alias("month"))
        .agg(F.sum("credit_value").alias("collected"))
        .join(key_area(tickets, members), list(TICKET_KEY), "left")
        .groupBy("area_id", "month")
        .agg(F.sum("collected").alias("collected"))
    )
    # Members without a known area form their own (null) area: match it null-safely.
    b_side = billed.select(F.col("area_id").alias("b_area"), F.col("month").alias("b_month"), "billed")
    c_side = collected.select(F.col("area_id").alias("c_area"), F.col("month").alias("c_month"), "collected")
    joined = b_side.join(
        c_side, F.col("b_area").eqNullSafe(F.col("c_area")) & (F.col("b_month") == F.col("c_month")), "full"
    ).select(
        F.when(F.col("b_month").isNotNull(), F.col("b_area")).otherwise(F.col("c_area")).alias("area_id"),
        F.coalesce("b_month", "c_month").alias("month"),
        "billed",
        "collected",
    )
    b = F.coalesce(F.col("billed"), F.lit(0)).cast(money(4))
    c = F.coalesce(F.col("collected"), F.lit(0)).cast(money(2))
    return joined.select(
        "area_id",
        "month",
        b.alias("billed"),
        c.alias("collected"),
        F.when(b != 0, c.cast("double") / b.cast("double")).alias("ratio"),
    ).filter((F.col("billed") != 0) | (F.col("collected") != 0))


def defaulter_list(unpaid: DataFrame, members: DataFrame, min_unpaid: int = 3) -> DataFrame:
    """Holdings with at least ``min_unpaid`` unpaid instalments."""
    per = unpaid.groupBy("holding_id", "group_id", "member_id").agg(
        F.count(F.lit(1)).alias("unpaid_count"),
        F.min("due_date").alias("oldest_due"),
        F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("net_due"),
    )
    return (
        per.filter(F.col("unpaid_count") >= F.lit(int(min_unpaid)))
        .join(_member_attr(members, F.col("name").alias("member_name")), "member_id", "left")
        .select("holding_id", "group_id", "member_id", "member_name", "unpaid_count", "oldest_due", "net_due")
    )


def prized_defaulters(unpaid: DataFrame, bids: DataFrame, auctions: DataFrame, payouts: DataFrame, as_of) -> DataFrame:
    """Holdings that won by ``as_of`` and left later instalments unpaid."""
    k = ["group_id", "ticket_no", "ticket_suffix"]
    won = winning_bid(bids, auctions, as_of).select(*k, "won_inst")
    paid = payout_totals(payouts, as_of).select(*k, "paid")
    return (
        unpaid.join(won, k)
        .filter(F.col("inst_no") > F.col("won_inst"))
        .groupBy("holding_id", *k, "won_inst")
        .agg(
            F.count(F.lit(1)).alias("unpaid_after_win"),
            F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("net_due_after_win"),
        )
        .join(paid, k, "left")
        .select(
            "holding_id",
            "won_inst",
            "unpaid_after_win",
            "net_due_after_win",
            F.coalesce(F.col("paid"), F.lit(0)).cast(money(2)).alias("paid_out"),
        )
    )


def payout_reconciliation(
    bids: DataFrame, auctions: DataFrame, tickets: DataFrame, groups: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Prize money paid to each winning ticket against what it is owed:
    ``(chit value - discount) * pct / 100`` of the key's lowest-id current row."""
    k = ["group_id", "ticket_no", "ticket_suffix"]
    won = winning_bid(bids, auctions).select(*k, "won_inst", "discount")
    first = (
        tickets.filter(flag("active_tkt"))
        .groupBy(
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
        )
        .agg(F.min_by("tkt_percentage", "id").alias("pct"))
    )
    g = groups.select(F.col("id").alias("group_id"), "amount")
    paid = (
        payouts.filter(flag("is_active"))
        .distinct()
        .groupBy(
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
        )
        .agg(F.sum("debit_value").alias("paid"))
    )
    rows = won.join(first, k).join(g, "group_id", "left").join(paid, k, "left")
    entitled = F.round((F.col("amount") - F.col("discount")) * F.col("pct") / F.lit(100), 2).cast(money(2))
    p = F.coalesce(F.col("paid"), F.lit(0)).cast(money(2))
    status = (
        F.when(p == 0, "unpaid")
        .when(F.abs(p - F.col("entitled")) <= F.lit(0.01), "paid")
        .when(p < F.col("entitled"), "partial")
        .otherwise("over")
    )
    return rows.select(*k, "won_inst", entitled.alias("entitled"), p.alias("paid")).withColumn("status", status)


def overlapping_receipts(receipts: DataFrame) -> DataFrame:
    """Pairs of distinct active receipts of one ticket that share an instalment.

    Two ranges intersect exactly when the later-starting one starts inside the other,
    so each receipt's range is expanded to its instalments and matched with the
    receipts that start at that instalment: every overlapping pair is produced once,
    and no pair that does not overlap is ever formed.
    """
    rows = distinct_receipts(receipts.filter(flag("is_active"))).select(
        "id", *TICKET_KEY, "installfrom", "installto"
    )
    # A partner can only start at or before the ticket's last receipt start, so each
    # range is expanded no further than that: exact, and a receipt with an absurd
    # upper bound costs no more than its ticket's real span.
    last_start = rows.groupBy(*TICKET_KEY).agg(F.max("installfrom").alias("last_start"))
    upper = F.least(F.col("installto"), F.col("last_start"))
    spans = (
        rows.join(last_start, list(TICKET_KEY))
        .filter(F.col("installfrom") <= upper)
        .select(
            F.col("id").alias("a_id"),
            *TICKET_KEY,
            F.col("installfrom").alias("a_from"),
            F.col("installto").alias("a_to"),
            F.explode(F.sequence(F.col("installfrom"), upper)).alias("inst"),
        )
    )
    starts = rows.filter(F.col("installfrom") <= F.col("installto")).select(
        F.col("id").alias("b_id"),
        *TICKET_KEY,
        F.col("installfrom").alias("inst"),
        F.col("installto").alias("b_to"),
    )
    pairs = spans.join(starts, [*TICKET_KEY, "inst"]).filter(
        (F.col("a_from") < F.col("inst")) | ((F.col("a_from") == F.col("inst")) & (F.col("a_id") < F.col("b_id")))
    )
    return pairs.select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        F.least("a_id", "b_id").alias("id_a"),
        F.greatest("a_id", "b_id").alias("id_b"),
        F.col("inst").alias("overlap_from"),
        F.least("a_to", "b_to").alias("overlap_to"),
    )


def member_portfolio(
    members: DataFrame,
    tickets: DataFrame,
    unpaid: DataFrame,
    receipts: DataFrame,
    bids: DataFrame,
    auctions: DataFrame,
    ledger: DataFrame,
    as_of,
) -> DataFrame:
    """One profile row per member with current holdings."""
    holds = current_tickets(tickets)
    won = winning_bid(bids, auctions, as_of).select(
        F.col("group_id").alias("groupid"),
        F.col("ticket_no").alias("tktno"),
        F.col("ticket_suffix").alias("tkt_suffix"),
        F.lit(1).alias("won"),
    )
    base = (
        holds.join(won, list(TICKET_KEY), "left")
        .groupBy(F.col("memberid").alias("member_id"))
        .agg(
            F.count(F.lit(1)).alias("holdings"),
            F.count_distinct("groupid").alias("group_count"),
            F.sum(F.coalesce(F.col("won"), F.lit(0))).cast("bigint").alias("prized"),
        )
    )
    cash = (
        distinct_receipts(active_receipts(receipts, as_of))
        .join(holds.select(F.col("id").alias("group_member_id"), F.col("memberid").alias("member_id")), "group_member_id")
        .groupBy("member_id")
        .agg(F.sum("credit_value").alias("cash_paid"))
    )
    net = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    led = distinct_entries(active_entries(ledger, as_of)).groupBy("member_id").agg(F.sum(net).alias("ledger_net"))
    unp = unpaid.groupBy("member_id").agg(F.count(F.lit(1)).alias("unpaid"))
    return (
        base.join(_member_attr(members, F.col("name").alias("member_name")), "member_id", "left")
        .join(cash, "member_id", "left")
        .join(led, "member_id", "left")
        .join(unp, "member_id", "left")
        .select(
            "member_id",
            "member_name",
            "holdings",
            "group_count",
            "prized",
            F.coalesce(F.col("cash_paid"), F.lit(0)).cast(money(2)).alias("cash_paid"),
            F.coalesce(F.col("ledger_net"), F.lit(0)).cast(money(2)).alias("ledger_net"),
            F.coalesce(F.col("unpaid"), F.lit(0)).cast("bigint").alias("unpaid"),
        )
    )


def group_lifecycle_summary(
    groups: DataFrame, auctions: DataFrame, bids: DataFrame, payouts: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Per group: auctions held, progress, discounts, dividends, prizes and cash."""
    held = (
        auctions.filter(flag("is_active"))
        .groupBy(F.col("groupid").alias("group_id"))
        .agg(F.count_distinct("installno").alias("auctions_held"), F.max("installno").alias("last_inst"))
    )
    reg = (
        auction_register(auctions, bids)
        .groupBy("group_id")
        .agg(
            F.sum(F.coalesce(F.col("winner_discount"), F.lit(0))).alias("total_discount"),
            F.sum(F.coalesce(F.col("dividend"), F.lit(0))).alias("total_dividend"),
        )
    )
    pay = (
        payouts.filter(flag("is_active")).distinct()
        .groupBy(F.col("groupid").alias("group_id"))
        .agg(F.sum("debit_value").alias("payouts_total"))
    )
    col = (
        distinct_receipts(receipts.filter(flag("is_active")))
        .groupBy(F.col("groupid").alias("group_id"))
        .agg(F.sum("credit_value").alias("collected"))
    )
    g = groups.select(F.col("id").alias("group_id"), "duration")
    rows = g.join(held, "group_id", "left").join(reg, "group_id", "left").join(pay, "group_id", "left").join(
        col, "group_id", "left"
    )
    n = F.coalesce(F.col("auctions_held"), F.lit(0)).cast("bigint")
    return rows.select(
        "group_id",
        n.alias("auctions_held"),
        "last_inst",
        F.when(F.col("duration") > 0, n.cast("double") / F.col("duration").cast("double")).alias("progress"),
        F.coalesce(F.col("total_discount"), F.lit(0)).cast(money(2)).alias("total_discount"),
        F.coalesce(F.col("total_dividend"), F.lit(0)).cast(money(2)).alias("total_dividend"),
        F.coalesce(F.col("payouts_total"), F.lit(0)).cast(money(2)).alias("payouts_total"),
        F.coalesce(F.col("collected"), F.lit(0)).cast(money(2)).alias("collected"),
    )


def auction_discount_stats(auctions: DataFrame, bids: DataFrame, groups: DataFrame) -> DataFrame:
    """Winning discount as a share of the chit value, by group size, value and the
    quarter of the group's life the auction falls in."""
    g = groups.select(F.col("id").alias("group_id"), "duration", "amount")
    reg = auction_register(auctions, bids).filter(F.col("winner_discount").isNotNull()).join(g, "group_id")
    ratio = F.col("winner_discount").cast("double") / F.col("amount").cast("double")
    stage = F.ceil(F.lit(4) * F.col("inst_no") / F.col("duration")).cast("int")
    return (
        reg.withColumn("ratio", ratio)
        .groupBy("duration", "amount", stage.alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("auctions"),
            F.avg("ratio").alias("mean_ratio"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )


def cash_flow_forecast(estimates: DataFrame, tickets: DataFrame, groups: DataFrame, as_of) -> DataFrame:
    """Expected net instalment inflow per future month.

    Sum over (schedule row, holding) pairs factors per group: (sum of due amounts) x
    (sum of holding percentages); the pairs themselves are never formed.
    """
    g = groups.filter(flag("is_active") & unset("is_finished")).select(F.col("id").alias("groupid"), "emdue")
    holds = (
        current_tickets(tickets)
        .groupBy("groupid")
        .agg(F.count(F.lit(1)).alias("n_h"), F.sum("tkt_percentage").alias("pct_sum"))
    )
    sched = (
        estimates.filter(F.col("auctiondate") > date_lit(as_of))
        .dropDuplicates(["groupid", "Instno"])
        .groupBy("groupid", F.trunc("auctiondate", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_e"), F.sum(F.coalesce(F.col("dueamount"), F.lit(0))).alias("due"))
    )
    rows = sched.join(g, "groupid").join(holds, "groupid")
    return rows.groupBy("month").agg(
        F.sum(F.col("n_e") * F.col("n_h")).cast("bigint").alias("instalments"),
        F.sum(F.col("due") * F.col("pct_sum") / F.lit(100)).cast(money(4)).alias("expected"),
        F.sum(F.col("n_e") * F.col("emdue") * F.col("pct_sum") / F.lit(100)).cast(money(4)).alias("gross"),
    )


def collector_workload(unpaid: DataFrame, members: DataFrame) -> DataFrame:
    """Per collector (``fcno`` of the member's latest version): unpaid holdings,
    members, instalments and net dues."""
    return (
        unpaid.join(_member_attr(members, F.col("fcno").alias("fc_no")), "member_id", "left")
        .groupBy("fc_no")
        .agg(
            F.count_distinct("holding_id").alias("holdings"),
            F.count_distinct("member_id").alias("members"),
            F.count(F.lit(1)).alias("instalments"),
            F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("net_due"),
        )
    )


def top_overdue_members(unpaid: DataFrame, groups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the largest unpaid net dues in each branch."""
    per = (
        unpaid.join(groups.select(F.col("id").alias("group_id"), F.col("branchid").alias("branch_id")), "group_id")
        .groupBy("branch_id", "member_id")
        .agg(F.sum(F.coalesce(F.col("net_share"), F.lit(0))).cast(money(4)).alias("net_due"))
    )
    top = top_k_per_group(per, ["branch_id"], [F.col("net_due").desc(), F.col("member_id").asc()], int(k))
    return top.select("branch_id", F.col("rank").cast("int").alias("rank"), "member_id", "net_due")


def group_directory(groups: DataFrame, branches: DataFrame) -> DataFrame:
    """All groups in natural group-number order with branch and leading number."""
    b = branches.select(F.col("id").alias("branchid"), F.col("name").alias("branch_name"))
    rows = groups.join(b, "branchid", "left").select(
        F.col("id").alias("group_id"),
        F.col("groupno").alias("group_no"),
        leading_number(F.col("groupno")).alias("leading_number"),
        "branch_name",
    )
    ranked = global_rank(rows, [F.col("leading_number"), F.col("group_no"), F.col("group_id")])
    return ranked.select("rank", "group_id", "group_no", "leading_number", "branch_name")


def ticket_labels(tickets: DataFrame, long_label: bool = True) -> DataFrame:
    """Printable label per current holding, such as ``'7 - A / 50.00%'``."""
    return current_tickets(tickets).select(
        F.col("id").alias("holding_id"),
        ticket_label(F.col("tktno"), F.col("tkt_suffix"), F.col("tkt_percentage"), long_label).alias("label"),
    )


def branch_dashboard(
    branches: DataFrame, groups: DataFrame, tickets: DataFrame, receipts: DataFrame, arrears: DataFrame, start, end
) -> DataFrame:
    """Per branch: running groups, current holdings and members, cash collected in the
    period and outstanding arrears (``arrears`` = ``ticket_arrears`` at ``end``)."""
    g = groups.select(F.col("id").alias("groupid"), F.col("branchid").alias("branch_id"), "is_active", "is_finished")
    active_groups = (
        g.filter(flag("is_active") & unset("is_finished")).groupBy("branch_id").agg(F.count(F.lit(1)).alias("active_groups"))
    )
    holds = current_tickets(tickets).join(g.select("groupid", "branch_id"), "groupid")
    hold_stats = holds.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("holdings"), F.count_distinct("memberid").alias("members")
    )
    cash = (
        distinct_receipts(
            receipts.filter(flag("is_active") & (F.col("date") >= day_start(start)) & (F.col("date") < day_end(end)))
        )
        .groupBy("groupid")
        .agg(F.sum("credit_value").alias("c"))
        .join(g.select("groupid", "branch_id"), "groupid")
        .groupBy("branch_id")
        .agg(F.sum("c").alias("collected"))
    )
    arr = (
        arrears.join(holds.select(F.col("id").alias("holding_id"), "branch_id"), "holding_id")
        .groupBy("branch_id")
        .agg(F.sum("arrear").alias("arrear"))
    )
    b = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    rows = b.join(active_groups, "branch_id", "left").join(hold_stats, "branch_id", "left").join(
        cash, "branch_id", "left"
    ).join(arr, "branch_id", "left")
    return rows.select(
        "branch_id",
        "branch_name",
        F.coalesce(F.col("active_groups"), F.lit(0)).cast("bigint").alias("active_groups"),
        F.coalesce(F.col("holdings"), F.lit(0)).cast("bigint").alias("holdings"),
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.col("collected"), F.lit(0)).cast(money(2)).alias("collected"),
        F.coalesce(F.col("arrear"), F.lit(0)).cast(money(4)).alias("arrear"),
    )


def fifo_receipt_allocation(receipts: DataFrame, tickets: DataFrame, groups: DataFrame) -> DataFrame:
    """Allocate each ticket's cash to its instalments oldest first.

    Each ticket key owes ``s`` per instalment 1..duration.  Distinct active receipts in
    (date, id) order fill the instalments in turn.  The running cash of each receipt
    comes from a skew-safe running total; a receipt then touches only the instalments
    its slice of the running cash overlaps, so the expansion is bounded by what the
    receipt actually pays.
    """
    first = (
        tickets.filter(flag("active_tkt"))
        .groupBy(*TICKET_KEY)
        .agg(F.min_by("tkt_percentage", "id").alias("pct"))
        .join(groups.select(F.col("id").alias("groupid"), "emdue", "duration"), "groupid")
        .withColumn("s", share(F.col("emdue"), F.col("pct")))
        .filter(F.col("s") > 0)
        .select(*TICKET_KEY, "s", "duration")
    )
    rec = distinct_receipts(receipts.filter(flag("is_active"))).select(
        "id", *TICKET_KEY, "credit_value", "date"
    ).join(first.select(*TICKET_KEY), list(TICKET_KEY), "left_semi")
    cum = running_total(rec, list(TICKET_KEY), [F.col("date"), F.col("id")], "credit_value", "c_to")
    # Give the running cash the share's six decimals before comparing them: least() of
    # decimal(38,2) and decimal(38,6) would otherwise round to two.
    cum = (
        cum.withColumn("c_to", F.col("c_to").cast("decimal(32,6)"))
        .withColumn("c_from", (F.col("c_to") - F.col("credit_value")).cast("decimal(32,6)"))
        .join(first, list(TICKET_KEY))
    )
    # One instalment of slack on each side keeps quotients rounded at a boundary from
    # missing an instalment; instalments the receipt does not reach get no share.
    lo = F.greatest(F.floor(F.col("c_from") / F.col("s")).cast("int"), F.lit(1))
    hi = F.least((F.ceil(F.col("c_to") / F.col("s")) + 1).cast("int"), F.col("duration"))
    touched = cum.filter((F.col("credit_value") > 0) & (lo <= hi)).select(
        *TICKET_KEY, "id", "date", "s", "c_from", "c_to", F.explode(F.sequence(lo, hi)).alias("inst_no")
    )
    lo_i = (F.col("inst_no") - 1) * F.col("s")
    hi_i = F.col("inst_no") * F.col("s")
    part = F.least(F.col("c_to"), hi_i) - F.greatest(F.col("c_from"), lo_i)
    filled = F.when(F.col("c_to") >= hi_i, F.struct("date", "id"))
    return (
        touched.withColumn("part", part)
        .filter(F.col("part") > 0)
        .groupBy(*TICKET_KEY, "inst_no")
        .agg(F.sum("part").alias("allocated"), F.min(filled).alias("full"))
        .select(
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
            "inst_no",
            F.col("allocated").cast(money(4)).alias("allocated"),
            F.col("full.date").alias("paid_on"),
        )
    )


def payment_delay_quantiles(
    receipts: DataFrame, estimates: DataFrame, tickets: DataFrame, members: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment delay (receipt day minus
    planned day) per area, over every instalment each distinct active receipt covers."""
    sched = estimates.dropDuplicates(["groupid", "Instno"]).select("groupid", F.col("Instno").alias("inst"), "auctiondate")
    rec = distinct_receipts(receipts.filter(flag("is_active")))
    obs = covered_instalments(rec, instalment_bounds(sched, "inst"), "date").join(sched, ["groupid", "inst"])
    delay = F.datediff(F.to_date("date"), F.col("auctiondate"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        obs.join(key_area(tickets, members), list(TICKET_KEY), "left")
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
        .select(
            "area_id",
            "observations",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def distinct_payers_monthly(receipts: DataFrame, tickets: DataFrame, members: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Receipts and approximate distinct paying members per area and month (HyperLogLog
    sketches merge across partitions, so the estimate never gathers member ids)."""
    payer = tickets.select(F.col("id").alias("group_member_id"), F.col("memberid").alias("member_id"))
    rows = (
        distinct_receipts(receipts.filter(flag("is_active")))
        .join(payer, "group_member_id")
        .join(_member_attr(members, "area_id"), "member_id", "left")
    )
    return rows.groupBy("area_id", F.trunc(F.col("date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.approx_count_distinct("member_id", rsd).alias("payers"),
    )


def audit_sample(receipts: DataFrame, groups: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Random audit sample of receipts at ``fraction``, stratified by branch and month.

    Each receipt is kept when a hash of (seed, id) falls below the fraction: an
    independent draw per receipt that is the same on every run and every partitioning.
    """
    rows = distinct_receipts(receipts.filter(flag("is_active"))).join(
        groups.select(F.col("id").alias("groupid"), F.col("branchid").alias("branch_id")), "groupid"
    )
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rows.filter(u < F.lit(float(fraction))).select(
        "id",
        "branch_id",
        F.trunc(F.col("date").cast("date"), "month").alias("month"),
        "credit_value",
    )


def late_entry_audit(receipts: DataFrame, ledger: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Receipts and ledger entries keyed in more than ``max_lag_days`` after their
    business date."""
    def late(df: DataFrame, source: str, business: str) -> DataFrame:
        lag = F.col("entered_at") > F.col(business) + F.make_dt_interval(F.lit(int(max_lag_days)))
        return df.dropDuplicates(["id"]).filter(lag).select(
            F.lit(source).alias("source"),
            "id",
            F.col(business).alias("business_ts"),
            "entered_at",
            F.timestamp_diff("DAY", F.col(business), F.col("entered_at")).cast("int").alias("lag_days"),
        )

    return late(receipts, "receipts", "date").unionByName(late(ledger, "ledger_entries", "transaction_date"))


def current_members(members: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per member id: its latest version, the number of distinct versions and
    whether its area is known."""
    return with_known_areas(latest_members(members), areas)


def with_known_areas(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Current members, of a table or just picked, and whether their area is known."""
    known = areas.select(F.col("id").alias("area_id"), F.lit(True).alias("area_known"))
    return (
        current.join(known, "area_id", "left")
        .select(
            "id",
            "name",
            "area_id",
            "area_name",
            "fcno",
            "mapped_phone",
            flag_out("is_active").alias("is_active"),
            "joined_on",
            "updated_at",
            "versions",
            F.coalesce(F.col("area_known"), F.lit(False)).alias("area_known"),
        )
    )


def data_quality_report(
    receipts: DataFrame,
    ledger: DataFrame,
    members: DataFrame,
    tickets: DataFrame,
    estimates: DataFrame,
    bids: DataFrame,
) -> DataFrame:
    """Rows failing each data check, with the table's row count, per raw table.

    One aggregate per table gives all of its counts; only overlaps of receipts and tickets
    without a member need an aggregate of their own.
    """
    from functools import reduce

    rows = F.count(F.lit(1))
    late = F.col("entered_at") > F.col("transaction_date") + F.make_dt_interval(F.lit(7))
    members_known = members.select(F.col("id").alias("memberid")).distinct().withColumn("__found", F.lit(True))
    copies = bids.groupBy(*bids.columns).agg(rows.alias("__n"))
    found = {
        "receipts": (receipts, rows, {"exact_repeat": rows - F.count_distinct("id"), "missing_holding": F.count_if(F.col("group_member_id").isNull())}),
        "ledger_entries": (
            ledger,
            rows,
            {
                "exact_repeat": rows - F.count_distinct("id"),
                "missing_amount": F.count_if(F.col("credit").isNull() | F.col("debit").isNull()),
                "late_entry": F.count_if(late),
            },
        ),
        "members": (members, rows, {"superseded": F.count_distinct("id", "updated_at") - F.count_distinct("id")}),
        "tickets": (tickets.join(members_known, "memberid", "left"), rows, {"orphan_member": F.count_if(F.col("__found").isNull())}),
        "estimates": (estimates, rows, {"exact_repeat": rows - F.count_distinct("groupid", "Instno")}),
        "bids": (copies, F.sum("__n"), {"exact_repeat": F.sum("__n") - rows}),
    }
    parts = [
        table.agg(total.alias("total"), *[count.alias(check) for check, count in checks.items()]).select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(check).alias("check_name"), F.col(check).alias("failing")) for check in checks])).alias("c"),
            "total",
        ).select("table_name", "c.*", "total")
        for name, (table, total, checks) in found.items()
    ]
    overlap = overlapping_count(receipts).select(F.lit("receipts"), F.lit("overlap"), "overlap", F.lit(None).cast("bigint"))
    report = reduce(DataFrame.union, [*parts, overlap])
    total = F.max("total").over(Window.partitionBy("table_name"))  # a few rows per table
    return report.select("table_name", "check_name", F.coalesce("failing", F.lit(0)).alias("failing"), F.coalesce(total, F.lit(0)).alias("total_rows"))


def overlapping_count(receipts: DataFrame) -> DataFrame:
    """One row: how many distinct active receipts share an instalment with another one of
    the same ticket.

    Equal ranges are counted together and then taken in the order of their first instalment.
    A range overlaps an earlier one if any of those reaches its start, and a later one if the
    next begins before its end; no pairs are formed.
    """
    ranges = (
        receipts.filter(flag("is_active") & (F.col("installfrom") <= F.col("installto")))
        .select("id", *TICKET_KEY, "installfrom", "installto").distinct()
        .groupBy(*TICKET_KEY, "installfrom", "installto").agg(F.count("*").alias("n"))
    )
    order = Window.partitionBy(*TICKET_KEY).orderBy("installfrom", "installto")
    reached = F.max("installto").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("installfrom")
    begins = F.lead("installfrom").over(order) <= F.col("installto")
    shared = ranges.withColumn("shared", (F.col("n") > 1) | F.coalesce(reached, F.lit(False)) | F.coalesce(begins, F.lit(False)))
    return shared.agg(F.coalesce(F.sum(F.when(F.col("shared"), F.col("n"))), F.lit(0)).alias("overlap"))


def collector_visit_list(arrears: DataFrame, tickets: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Per collector, the holdings in arrears ranked by what they owe (largest first,
    ties by holding id), with the member's name, phone and area to plan visits.

    ``arrears`` is ``ticket_arrears`` at the report date.  The rank within a collector
    is a running count over a range-partitioned order, so a collector with a huge
    share of the holdings is numbered by several tasks.
    """
    m = _member_attr(
        members, F.col("fcno").alias("fc_no"), F.col("name").alias("member_name"),
        F.col("mapped_phone").alias("phone"), "area_id",
    )
    h = tickets.select(
        F.col("id").alias("holding_id"), F.col("groupid").alias("group_id"), F.col("memberid").alias("member_id"),
        F.col("tktno").alias("ticket_no"), F.col("tkt_suffix").alias("ticket_suffix"),
    )
    g = groups.select(F.col("id").alias("group_id"), F.col("groupno").alias("group_no"))
    owing = (
        arrears.filter(F.col("arrear") > 0)
        .join(h, "holding_id")
        .join(m, "member_id", "left")
        .join(g, "group_id", "left")
        .withColumn("one", F.lit(1))
    )
    ranked = running_total(owing, ["fc_no"], [-F.col("arrear"), F.col("holding_id")], "one", "visit_rank")
    return ranked.select(
        "fc_no", F.col("visit_rank").cast("bigint").alias("visit_rank"), "holding_id", "group_id", "group_no",
        "ticket_no", "ticket_suffix", "member_id", "member_name", "phone", "area_id", "arrear",
    )
