"""Arrears per holding and member-level (unallocated) money per area."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import date_lit, flag, money
from chitwise.operators.holdings import current_tickets, latest_members
from chitwise.operators.interest import with_overdue_fee
from chitwise.operators.ledger import ledger_balance, ledger_nets, member_level_balance
from chitwise.operators.schedule import report_holdings, unpaid_detail


def _with_ledger(holds: DataFrame, balances: DataFrame) -> DataFrame:
    cond = [
        holds.groupid == balances.group_id,
        holds.memberid == balances.member_id,
        holds.tktno == balances.ticket_no,
        holds.tkt_suffix == balances.ticket_suffix,
    ]
    return holds.join(balances.select("group_id", "member_id", "ticket_no", "ticket_suffix", "balance"), cond, "left")


def ticket_arrears(
    estimates: DataFrame,
    tickets: DataFrame,
    groups: DataFrame,
    receipts: DataFrame,
    ledger: DataFrame,
    as_of,
) -> DataFrame:
    """Per current holding of an unfinished, started group: unpaid net dues less the
    ticket's ledger balance, floored at zero (so a negative ledger with nothing
    unpaid is in arrears)."""
    holds = report_holdings(tickets, groups, estimates, as_of)
    unpaid = (
        unpaid_detail(estimates, tickets, groups, receipts, as_of)
        .groupBy("holding_id")
        .agg(F.sum(F.coalesce(F.col("net_share"), F.lit(0))).alias("unpaid_net"))
    )
    rows = _with_ledger(holds, ledger_balance(ledger, as_of)).join(
        unpaid, F.col("id") == F.col("holding_id"), "left"
    )
    unpaid_net = F.coalesce(F.col("unpaid_net"), F.lit(0)).cast(money(4))
    bal = F.coalesce(F.col("balance"), F.lit(0)).cast(money(2))
    return rows.select(
        F.col("id").alias("holding_id"),
        unpaid_net.alias("unpaid_net"),
        bal.alias("ledger_balance"),
        F.greatest(unpaid_net - bal, F.lit(0)).cast(money(4)).alias("arrear"),
    )


def holding_outstanding(
    estimates: DataFrame,
    tickets: DataFrame,
    groups: DataFrame,
    receipts: DataFrame,
    payouts: DataFrame,
    ledger: DataFrame,
    as_of,
    mode: str = "Y",
    prized_rate=Decimal("0.24"),
    unprized_rate=Decimal("0.12"),
    nets: DataFrame | None = None,
) -> DataFrame:
    """Everything the outstanding report needs per holding, from one pass over the
    unpaid instalments: ledger balance, unpaid gross and net dues, dividend, late fees
    and arrear.  Holdings are those of ``ticket_arrears``.  ``nets`` may pass in an
    already built ``ledger_nets`` so one ledger aggregate serves the whole report."""
    holds = report_holdings(tickets, groups, estimates, as_of)
    unpaid = with_overdue_fee(
        unpaid_detail(estimates, tickets, groups, receipts, as_of), payouts, as_of, mode, prized_rate, unprized_rate
    )
    per_holding = unpaid.groupBy("holding_id").agg(
        F.sum("gross_share").alias("amount"),
        F.sum(F.coalesce(F.col("net_share"), F.lit(0))).alias("unpaid_balance"),
        F.sum("fee").alias("late_fee_amt"),
    ).withColumn("dividend", F.col("amount") - F.col("unpaid_balance"))
    if nets is None:
        nets = ledger_nets(ledger, as_of)
    balances = nets.filter(F.col("member_level") == 0).withColumnRenamed("tkt_suffix", "ticket_suffix")
    rows = (
        _with_ledger(holds, balances)
        .withColumnRenamed("balance", "ledger_balance")
        .join(per_holding, F.col("id") == F.col("holding_id"), "left")
    )
    return _outstanding_columns(rows)


def _outstanding_columns(rows: DataFrame) -> DataFrame:
    # The ledger balance arrives as ``ledger_balance`` and the unpaid net dues as
    # ``unpaid_balance``, renamed so the two never clash.
    ledger_bal = F.coalesce(F.col("ledger_balance"), F.lit(0)).cast(money(2))
    net = F.coalesce(F.col("unpaid_balance"), F.lit(0)).cast(money(4))
    return rows.select(
        F.col("id").alias("holding_id"),
        F.col("memberid").alias("member_id"),
        ledger_bal.alias("running_bal"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(money(4)).alias("amount"),
        net.alias("balance"),
        F.coalesce(F.col("dividend"), F.lit(0)).cast(money(4)).alias("dividend"),
        F.coalesce(F.col("late_fee_amt"), F.lit(0)).cast(money(2)).alias("late_fee_amt"),
        F.greatest(net - ledger_bal, F.lit(0)).cast(money(4)).alias("arrear"),
    )


def unallocated_balance(
    ledger: DataFrame,
    members: DataFrame,
    tickets: DataFrame,
    estimates: DataFrame,
    areas: DataFrame,
    as_of,
    nets: DataFrame | None = None,
) -> DataFrame:
    """Member-level (group -1) balances of members with a started ticket, per active area.

    A member qualifies when its latest version is active and it holds a current active
    ticket in a group with a schedule row dated on or before ``as_of`` (finished groups
    count).  ``others`` sums the balances; ``debit_others`` sums the negated negative
    ones.  Every active area gets a row.
    """
    started = estimates.filter(F.col("auctiondate") <= date_lit(as_of)).select("groupid").distinct()
    holders = current_tickets(tickets).join(started, "groupid", "left_semi").select(F.col("memberid").alias("id"))
    qualifying = (
        latest_members(members)
        .filter(flag("is_active"))
        .join(holders, "id", "left_semi")
        .select(F.col("id").alias("member_id"), "area_id")
    )
    if nets is None:
        member_bal = member_level_balance(ledger, as_of)
    else:
        member_bal = (
            nets.filter(F.col("member_level") == 1).groupBy("member_id").agg(F.sum("balance").alias("balance"))
        )
    bal = qualifying.join(member_bal, "member_id", "left").withColumn(
        "balance", F.coalesce(F.col("balance"), F.lit(0))
    )
    per_area = bal.groupBy("area_id").agg(
        F.sum("balance").alias("others"),
        F.sum(F.when(F.col("balance") < 0, -F.col("balance")).otherwise(0)).alias("debit_others"),
    )
    return (
        areas.filter(flag("is_active"))
        .select(F.col("id").alias("area_id"))
        .join(per_area, "area_id", "left")
        .select(
            "area_id",
            F.coalesce(F.col("others"), F.lit(0)).cast(money(2)).alias("others"),
            F.coalesce(F.col("debit_others"), F.lit(0)).cast(money(2)).alias("debit_others"),
        )
    )
