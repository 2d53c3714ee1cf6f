"""The area, group and ticket reports, composed from the operators.

Each report is one lazy DataFrame; Spark plans the whole composition at once, so
shared pieces (the unpaid instalments, the ledger aggregate) are computed once and
filters and column pruning reach the parquet scans.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import KEY_OUT, TICKET_KEY, flag, flag_out, money
from chitwise.operators.arrears import holding_outstanding, unallocated_balance
from chitwise.operators.holdings import latest_members
from chitwise.session import stored
from chitwise.sources.tables import Tables, from_frames


def report_areas(t: Tables, branch_id: int = 0, area_ids=None) -> DataFrame:
    """Active areas (of one branch when ``branch_id`` is not 0, of ``area_ids`` when
    given) with their branch name.  Areas and branches are small fixed dimensions."""
    areas = t.areas.filter(flag("is_active"))
    if branch_id:
        areas = areas.filter(F.col("branch_id") == F.lit(branch_id))
    if area_ids:
        areas = areas.filter(F.col("id").isin([int(a) for a in area_ids]))
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return areas.join(branches, "branch_id", "left").select(
        F.col("id").alias("area_id"), F.col("areaname").alias("area_name"), "branch_name"
    )


def z(c: str, scale: int):
    """Column ``c`` with null read as 0, as a report total of the given scale."""
    return F.coalesce(F.col(c), F.lit(0)).cast(money(scale)).alias(c)


def member_areas(t: Tables) -> DataFrame:
    """member_id, area_id and is_active of each member's latest version."""
    return latest_members(t.members).select(
        F.col("id").alias("member_id"), "area_id", flag_out("is_active").alias("member_active")
    )


def area_outstanding(
    t: Tables,
    as_of="2025-03-31",
    mode: str = "Y",
    prized_rate=Decimal("0.24"),
    unprized_rate=Decimal("0.12"),
    branch_id: int = 0,
    nets: DataFrame | None = None,
) -> DataFrame:
    """Outstanding dues per active area at ``as_of``.

    Ledger balances, unpaid gross and net dues, dividends, late fees and arrears of
    current holdings in unfinished, started groups, summed per the area of each
    member's latest version; plus member-level money (``others``, ``debit_others``).
    Every active area gets a row, zeros when nothing contributes.  ``nets`` may pass in
    the ``ledger_nets`` at that date, if they are at hand.
    """
    from chitwise.operators.ledger import ledger_nets

    nets = ledger_nets(t.ledger_entries, as_of) if nets is None else nets
    per_holding = holding_outstanding(
        t.estimates, t.tickets, t.chit_groups, t.receipts, t.payouts, t.ledger_entries,
        as_of, mode, prized_rate, unprized_rate, nets=nets,
    )
    sums = ["running_bal", "amount", "balance", "dividend", "late_fee_amt", "arrear"]
    per_area = (
        per_holding.join(member_areas(t).select("member_id", "area_id"), "member_id")
        .groupBy("area_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    unalloc = unallocated_balance(t.ledger_entries, t.members, t.tickets, t.estimates, t.areas, as_of, nets=nets)
    out = report_areas(t, branch_id).join(per_area, "area_id", "left").join(unalloc, "area_id", "left")
    return out.select(
        "area_id",
        "area_name",
        z("running_bal", 2),
        z("others", 2),
        z("debit_others", 2),
        z("dividend", 4),
        z("amount", 4),
        z("late_fee_amt", 2),
        z("balance", 4),
        z("arrear", 4),
        "branch_name",
    ).orderBy(F.col("area_name").asc_nulls_first(), "area_id")


def area_collections(
    t: Tables,
    start="2025-01-01",
    end="2025-03-31",
    gross: bool = False,
    area_ids=None,
    branch_id: int = 0,
) -> DataFrame:
    """Collections per active area for a period: dues added, opening arrears, cash
    paid, closing balance and pending dividend of current holdings, with their ledger
    balances over all time and up to ``end``.  Members count in the area of their
    latest version when that version is active."""
    from chitwise.operators.ledger import ledger_balance_both
    from chitwise.operators.period import ticket_rollforward

    roll = ticket_rollforward(t.tickets, t.chit_groups, t.members, t.auctions, t.receipts, start, end, gross)
    keys = t.tickets.select(F.col("id").alias("holding_id"), "groupid", "tktno", "tkt_suffix")
    bal = ledger_balance_both(t.ledger_entries, end)
    cond = [
        F.col("groupid") == F.col("group_id"),
        F.col("member_id") == F.col("l_member"),
        F.col("tktno") == F.col("ticket_no"),
        F.col("tkt_suffix") == F.col("l_suffix"),
    ]
    per_holding = (
        roll.join(keys, "holding_id")
        .join(
            bal.withColumnRenamed("member_id", "l_member").withColumnRenamed("tkt_suffix", "l_suffix"),
            cond,
            "left",
        )
    )
    sums = ["added", "prev_bal", "paid", "balance", "dividend", "running_bal", "running_bal_value"]
    per_area = (
        per_holding.join(member_areas(t).filter("member_active"), "member_id")
        .groupBy("area_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    return (
        report_areas(t, branch_id, area_ids)
        .join(per_area, "area_id", "left")
        .select(
            "area_id",
            "area_name",
            z("added", 4),
            z("prev_bal", 4),
            z("paid", 2),
            z("balance", 4),
            z("dividend", 4),
            z("running_bal", 2),
            z("running_bal_value", 2),
            "branch_name",
        )
        .orderBy(F.col("area_name").asc_nulls_first(), "area_id")
    )


def monthly_rollforward_series(t: Tables, year: int = 2024, gross: bool = False) -> DataFrame:
    """Area roll-forward for each month of ``year``: 12 rows per active area, zeros
    when empty.  Computed in one pass over the year (see ``monthly_rollforward``)."""
    import datetime as dt

    from chitwise.operators.period import monthly_rollforward

    roll = monthly_rollforward(t.tickets, t.chit_groups, t.members, t.auctions, t.receipts, year, gross)
    sums = ["added", "prev_bal", "paid", "balance"]
    per_area = (
        roll.join(member_areas(t).filter("member_active"), "member_id")
        .groupBy("area_id", "month")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    months = F.sequence(
        F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)), F.expr("INTERVAL 1 MONTH")
    )
    grid = t.areas.filter(flag("is_active")).select(F.col("id").alias("area_id"), F.explode(months).alias("month"))
    return grid.join(per_area, ["area_id", "month"], "left").select(
        "area_id", "month", z("added", 4), z("prev_bal", 4), z("paid", 2), z("balance", 4)
    )


def _group_sums(t: Tables, positions: DataFrame, as_of, branch_id: int) -> DataFrame:
    """Sums of the positions of the rows that hold each eligible group's tickets on
    ``as_of``; null when all inputs are null or missing."""
    from chitwise.operators.holdings import holders_as_of
    from chitwise.operators.positions import eligible_groups

    kept = holders_as_of(t.tickets, t.transfers, as_of).select("holding_id", "group_id")
    groups = eligible_groups(t.chit_groups, branch_id)
    sums = (
        kept.join(groups.select("group_id"), "group_id")
        .join(positions, "holding_id", "left")
        .groupBy("group_id")
        .agg(*[F.sum(c).alias(c) for c in ("debit", "credit", "dividend")], F.count_if("paid_out").alias("paid_rows"))
    )
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return groups.join(sums, "group_id").join(branches, "branch_id", "left")


def group_position_gross(t: Tables, as_of="2025-03-31", branch_id: int = 0) -> DataFrame:
    """``group_position`` of all groups, with a prize paid out only for the holding that held
    the ticket on the day of the payment, and the number of such rows."""
    from chitwise.operators.positions import payout_holders, ticket_position

    held = payout_holders(t.tickets, t.payouts, t.transfers, as_of)
    pos = ticket_position(
        t.tickets, t.members, t.chit_groups, t.receipts, t.auctions, t.bids, t.payouts, t.transfers, as_of, paid_rows=held
    )
    return _group_sums(t, pos, as_of, branch_id).select(
        "group_id", "group_no", "branch_name", *[F.col(c).cast(money(4)).alias(c) for c in ("debit", "credit", "dividend")], "paid_rows"
    )


def group_position(
    t: Tables,
    as_of="2025-03-31",
    branch_id: int = 0,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Debit, credit and dividend per eligible group over the rows holding its tickets
    on ``as_of``, ranked in natural group-number order and paged by ``offset`` and
    ``limit``.  A sum is null when all its inputs are null or missing."""
    from chitwise.functions.expressions import leading_number
    from chitwise.functions.ranking import global_rank
    from chitwise.operators.positions import ticket_position

    pos = ticket_position(
        t.tickets, t.members, t.chit_groups, t.receipts, t.auctions, t.bids, t.payouts, t.transfers, as_of
    )
    rows = _group_sums(t, pos, as_of, branch_id)
    ranked = global_rank(rows, [leading_number(F.col("group_no")), F.col("group_no"), F.col("group_id")])
    if offset:
        ranked = ranked.filter(F.col("rank") > F.lit(int(offset)))
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= F.lit(int(offset) + int(limit)))
    return ranked.select(
        "rank",
        "group_id",
        "group_no",
        "branch_name",
        F.col("debit").cast(money(4)).alias("debit"),
        F.col("credit").cast(money(4)).alias("credit"),
        F.col("dividend").cast(money(4)).alias("dividend"),
    )


def _tables_of(t: Tables, holds: DataFrame) -> Tables:
    """The tables without the rows of tickets and groups that ``holds`` does not have."""
    keys = holds.select(*KEY_OUT).distinct()
    groups = holds.select("group_id").distinct()

    def rows(name: str, *columns: str) -> DataFrame:
        table = t.get(name)
        other = keys if len(columns) == 3 else groups
        match = [table[c] == other[k] for c, k in zip(columns, KEY_OUT)]
        return table.join(other, match, "left_semi")

    return from_frames(
        t.spark,
        branches=t.branches,
        **{name: rows(name, *TICKET_KEY) for name in ("tickets", "receipts", "payouts", "bids")},
        ledger_entries=rows("ledger_entries", "group_id", "ticket_no", "tkt_suffix"),
        auctions=rows("auctions", "groupid"),
        chit_groups=rows("chit_groups", "id"),
    )


def ticket_statement_v2(t: Tables, as_of="2025-03-31", now="2025-06-30", long_label: bool = True, **filters) -> DataFrame:
    """Statement per current ticket: identity and label, what was paid, the position and
    dividend, milestones, late interest, interest paid, advance and the instalment won.

    ``filters`` are those of ``ticket_search``.  The tickets they leave are found first and
    stored, and the large tables are read for these tickets only.
    """
    from chitwise.functions.expressions import ticket_label
    from chitwise.functions.lookup import scalar_lookup
    from chitwise.operators.auctions import applied_dividend, group_milestones, winning_bid
    from chitwise.operators.holdings import latest_transfer
    from chitwise.operators.interest import late_interest
    from chitwise.operators.ledger import fees_and_advances
    from chitwise.operators.positions import statement_position
    from chitwise.operators.schedule import distinct_receipts

    holds = stored(ticket_search(t, **filters, detail=True), "statement")
    moved = latest_transfer(t.tickets, t.transfers)
    if any(filters.values()):
        t = _tables_of(t, holds)
    won = winning_bid(t.bids, t.auctions).select(*KEY_OUT, "won_inst")
    rows = (
        scalar_lookup(holds.drop("branch_name"), t.branches, {"id": "branchid"}, "name", "branch_name")
        .join(statement_position(t.tickets, t.chit_groups, t.receipts, t.payouts, t.bids, t.auctions, as_of, won_by=as_of), "holding_id", "left")
        .join(group_milestones(t.auctions, t.chit_groups).drop("plan_date"), "group_id", "left")
        .join(t.chit_groups.select(F.col("id").alias("group_id"), "first_auction_date", F.col("last_auction_date").alias("planned_end")), "group_id", "left")
        .join(applied_dividend(t.auctions, as_of), "group_id", "left")
        .join(moved, "holding_id", "left")
        .join(late_interest(t.tickets, t.chit_groups, t.auctions, distinct_receipts(t.receipts), t.bids, as_of, now), "holding_id", "left")
        .join(fees_and_advances(t.tickets, t.ledger_entries, as_of), "holding_id", "left")
        .join(won, list(KEY_OUT), "left")
    )
    applied = F.col("applied") * F.col("pct") / F.lit(100)
    complete = F.coalesce(F.col("complete"), F.lit(False))
    return rows.select(
        "holding_id",
        F.when(F.col("planned_end").isNotNull(), F.col("first_auction_date")).alias("plan_date"),
        ticket_label(F.col("ticket_no"), F.col("ticket_suffix"), F.col("pct"), long_label).alias("label"),
        "member_id", "group_id", "member_name", "group_no", "branch_name", "area_id", "area_name", "paid_through", "paid",
        applied.cast(money(4)).alias("applied_share"),
        "ticket_suffix", "pct",
        (F.col("paid_through") + applied).cast(money(4)).alias("credit_total"),
        "cash",
        F.when(~complete, F.coalesce("transfer_date", "first_date")).alias("first_auction_date"),
        F.col("shown_last_date").alias("last_auction_date"),
        F.coalesce("is_member_transfer", F.lit(False)).alias("is_member_transfer"),
        "debit", "credit", "dividend",
        F.coalesce("total_days", F.lit(0)).cast("bigint").alias("total_days"),
        F.coalesce("total_interest", F.lit(0)).cast(money(2)).alias("total_interest"),
        F.coalesce("paid_interest", F.lit(0)).cast(money(2)).alias("paid_interest"),
        F.coalesce("advance_inst", F.lit(0)).cast("int").alias("advance_inst"),
        F.coalesce("won_inst", F.lit(0)).cast("int").alias("won_inst"),
    )


def ticket_statement(t: Tables, as_of="2025-03-31", now="2025-06-30", long_label: bool = True, **filters) -> DataFrame:
    """``ticket_statement_v2`` as it is printed: in natural group-number order."""
    from chitwise.functions.expressions import leading_number

    rows = ticket_statement_v2(t, as_of, now, long_label, **filters)
    return rows.orderBy(leading_number(F.col("group_no")), "group_no", "label", "holding_id")


def ticket_search(
    t: Tables,
    group_id: int = 0,
    fc_no: int | None = None,
    branch_id: int = 0,
    member_id: int = 0,
    name_like: str | None = None,
    group_no_like: str | None = None,
    area_ids=None,
    detail: bool = False,
) -> DataFrame:
    """Current holdings whose member has a row and whose group exists, narrowed by
    the filters that are on (0, empty and None mean off): group, collector, branch,
    member, a name fragment and a group-number fragment (both ignoring case; '/' is
    ignored in group numbers) and a list of areas."""
    from chitwise.operators.holdings import current_tickets

    m = latest_members(t.members).select(
        F.col("id").alias("member_id"),
        F.col("name").alias("member_name"),
        "area_id",
        "area_name",
        F.col("fcno").alias("fc_no"),
    )
    branches = t.branches.select(F.col("id").alias("branchid"), F.col("name").alias("branch_name"))
    g = t.chit_groups.select(
        F.col("id").alias("group_id"), F.col("groupno").alias("group_no"), "branchid"
    ).join(branches, "branchid", "left")
    rows = (
        current_tickets(t.tickets)
        .select(
            F.col("id").alias("holding_id"),
            F.col("groupid").alias("group_id"),
            F.col("memberid").alias("member_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
            F.col("tkt_percentage").alias("pct"),
        )
        .join(m, "member_id")
        .join(g, "group_id")
    )
    if group_id:
        rows = rows.filter(F.col("group_id") == F.lit(int(group_id)))
    if fc_no:
        rows = rows.filter(F.col("fc_no") == F.lit(int(fc_no)))
    if branch_id:
        rows = rows.filter(F.col("branchid") == F.lit(int(branch_id)))
    if member_id:
        rows = rows.filter(F.col("member_id") == F.lit(int(member_id)))
    if name_like:
        rows = rows.filter(F.lower(F.col("member_name")).contains(name_like.lower()))
    if group_no_like:
        rows = rows.filter(
            F.lower(F.regexp_replace(F.col("group_no"), "/", "")).contains(group_no_like.lower())
        )
    if area_ids:
        rows = rows.filter(F.col("area_id").isin([int(a) for a in area_ids]))
    if detail:
        return rows
    return rows.select("holding_id", "group_id", "member_id", "member_name", "group_no")
