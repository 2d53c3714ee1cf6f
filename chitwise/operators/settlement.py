"""Settling what is owed: finished groups per holding, and members' unallocated money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import KEY_OUT, MEMBER_LEVEL_GROUP, flag, money, share
from chitwise.functions.ranking import running_total
from chitwise.operators.auctions import winning_bid
from chitwise.operators.holdings import current_tickets
from chitwise.operators.ledger import active_entries, distinct_entries, ledger_balance
from chitwise.operators.schedule import payout_totals, unpaid_detail


def group_final_settlement(
    tickets: DataFrame, groups: DataFrame, estimates: DataFrame, receipts: DataFrame, ledger: DataFrame,
    bids: DataFrame, auctions: DataFrame, payouts: DataFrame, as_of,
) -> DataFrame:
    """One amount per current holding of a finished group: its account balance and the part
    of its prize that is still owed, less the dues it has not paid.  Above 0 the office owes
    the holder, below 0 the holder owes the office."""
    finished = groups.filter(flag("is_finished")).select(F.col("id").alias("groupid"), F.col("amount").alias("chit_value"))
    holds = current_tickets(tickets).join(finished, "groupid").select(
        F.col("id").alias("holding_id"), F.col("groupid").alias("group_id"), F.col("memberid").alias("member_id"),
        F.col("tktno").alias("ticket_no"), F.col("tkt_suffix").alias("ticket_suffix"), "tkt_percentage", "chit_value",
    )
    unpaid = unpaid_detail(estimates, tickets, groups, receipts, as_of, finished=True).groupBy("holding_id").agg(
        F.count("*").alias("unpaid"), F.sum("net_exact").alias("dues")
    )
    account = ledger_balance(ledger, as_of).select("group_id", "member_id", "ticket_no", "ticket_suffix", "balance")
    won = winning_bid(bids, auctions, as_of).select(*KEY_OUT, "discount")
    paid = payout_totals(payouts, as_of).select(*KEY_OUT, "paid")
    rows = (
        holds.join(unpaid, "holding_id", "left")
        .join(account, ["group_id", "member_id", "ticket_no", "ticket_suffix"], "left")
        .join(won, list(KEY_OUT), "left")
        .join(paid, list(KEY_OUT), "left")
    )
    prize = F.round(share(F.col("chit_value") - F.col("discount"), F.col("tkt_percentage")), 2) - F.coalesce("paid", F.lit(0))
    settled = rows.select(
        "holding_id", "group_id", "member_id",
        F.coalesce("unpaid", F.lit(0)).cast("bigint").alias("unpaid"),
        F.coalesce("dues", F.lit(0)).cast(money(4)).alias("dues"),
        F.coalesce("balance", F.lit(0)).cast(money(2)).alias("account"),
        F.when(F.col("discount").isNotNull(), prize).otherwise(0).cast(money(2)).alias("prize_due"),
    )
    return settled.withColumn("net", (F.col("account") + F.col("prize_due") - F.col("dues")).cast(money(4)))


def member_credit_settlement(unpaid: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """How each member's money that belongs to no ticket would settle its unpaid instalments,
    the oldest first, across all its tickets.

    ``unpaid`` is ``unpaid_instalments`` at the same date.  The dues before each instalment
    are a running total, so a member with very many instalments is settled by several tasks.
    """
    entries = distinct_entries(active_entries(ledger, as_of).filter(F.col("group_id") == MEMBER_LEVEL_GROUP))
    balance = F.sum(F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))).cast("decimal(38,4)")
    funds = entries.groupBy("member_id").agg(balance.alias("money")).filter("money > 0")
    owing = unpaid.filter("net_share > 0").select("holding_id", "inst_no", "member_id", "due_date", "net_share").join(funds, "member_id")
    order = [F.col(c) for c in ("due_date", "holding_id", "inst_no")]
    due = running_total(owing.withColumn("__due", F.col("net_share").cast("decimal(28,4)")), ["member_id"], order, "__due", "__so_far")
    left = F.greatest(F.col("money") - F.col("__so_far"), F.lit(0))
    applied = F.least(F.col("net_share"), F.col("money") - F.col("__so_far") + F.col("net_share"))
    return due.withColumn("applied", applied).filter("applied > 0").select(
        "holding_id", "inst_no", "member_id", "due_date", F.col("applied").cast(money(4)).alias("applied"),
        (F.col("net_share") - F.col("applied")).cast(money(4)).alias("still_due"), left.cast(money(4)).alias("money_left"),
    )
