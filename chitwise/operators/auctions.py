"""Auctions, winning bids and dividends.

Each round's auction has a winner ("prized" ticket) whose discount comes back to the
members as a dividend; ``dividend_for`` names the instalment that dividend lowers.
Group-level facts (horizons, dividend sums) are aggregated per group first and only
then joined to tickets, so the ticket-level joins carry one row per group, not one per
auction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import TICKET_KEY, date_lit, flag, money
from chitwise.operators.schedule import active_receipts, coverage, instalment_bounds


def active_auctions(auctions: DataFrame, as_of=None) -> DataFrame:
    cond = flag("is_active")
    if as_of is not None:
        cond = cond & (F.col("auctiondate") <= date_lit(as_of))
    return auctions.filter(cond)


def winning_bid(bids: DataFrame, auctions: DataFrame, as_of=None) -> DataFrame:
    """The prized bid of each ticket key: instalment won, discount, auction and date.

    Winning rows are active prized bids on active auctions (dated on or before
    ``as_of`` when given).  With several, the lowest instalment wins, then the lowest
    auction id, then the highest discount.
    """
    a = active_auctions(auctions, as_of).select(
        F.col("id").alias("auctionentryid"), F.col("auctiondate").alias("auction_date")
    )
    wins = bids.filter(flag("is_prizedmember") & flag("is_active")).join(a, "auctionentryid")
    pick = F.min_by(
        F.struct("installno", "maxaucdisc", "auctionentryid", "auction_date"),
        F.struct("installno", "auctionentryid", -F.col("maxaucdisc")),
    )
    return wins.groupBy(*TICKET_KEY).agg(pick.alias("w")).select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        F.col("w.installno").alias("won_inst"),
        F.col("w.maxaucdisc").alias("discount"),
        F.col("w.auctionentryid").alias("auction_id"),
        F.col("w.auction_date").alias("auction_date"),
    )


def dividend_horizon(auctions: DataFrame, as_of) -> DataFrame:
    """Per group, the highest instalment held auctions have funded a dividend for."""
    return (
        active_auctions(auctions, as_of)
        .groupBy("groupid")
        .agg(F.max("dividend_for").alias("horizon"), F.count(F.lit(1)).alias("auctions_held"))
        .withColumnRenamed("groupid", "group_id")
    )


def applied_dividend(auctions: DataFrame, as_of) -> DataFrame:
    """Per group, dividends already applied to instalments auctioned by ``as_of``.

    Sums B.dividend over pairs (A, B) of active auctions with A held by ``as_of`` and
    ``B.dividend_for = A.installno``; every pair counts.  Both sides are counted per
    (group, instalment) before the join, so the join is one row per instalment.
    """
    a = active_auctions(auctions, as_of).groupBy("groupid", "installno").agg(F.count(F.lit(1)).alias("n_a"))
    b = (
        active_auctions(auctions)
        .groupBy("groupid", F.col("dividend_for").alias("installno"))
        .agg(F.sum("dividend").alias("sum_b"))
    )
    per_group = a.join(b, ["groupid", "installno"]).groupBy("groupid").agg(
        F.sum(F.col("n_a") * F.col("sum_b")).alias("applied")
    )
    groups_seen = (
        auctions.filter(F.col("auctiondate") <= date_lit(as_of)).select("groupid").distinct()
    )
    return groups_seen.join(per_group, "groupid", "left").select(
        F.col("groupid").alias("group_id"), F.col("applied").cast(money(2)).alias("applied")
    )


def key_holders(tickets: DataFrame, groups: DataFrame) -> DataFrame:
    """Per ticket key: active tickets rows of existing groups, counted, with the
    percentage of the lowest-id row."""
    rows = tickets.filter(flag("is_active")).join(
        groups.select(F.col("id").alias("groupid")), "groupid", "left_semi"
    )
    return rows.groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("key_rows"),
        F.min_by("tkt_percentage", "id").alias("key_pct"),
    )


def paid_through(receipts: DataFrame, as_of) -> DataFrame:
    """Per ticket key, the highest instalment covered by active receipts by ``as_of``."""
    return (
        active_receipts(receipts, as_of)
        .groupBy(*TICKET_KEY)
        .agg(F.max("installto").alias("pt"))
    )


def prepaid_dividend(
    tickets: DataFrame, groups: DataFrame, auctions: DataFrame, receipts: DataFrame, as_of
) -> DataFrame:
    """Dividend share on instalments a ticket paid beyond the group's dividend horizon.

    Sums dividends of active auctions with ``horizon < dividend_for <= paid_through``,
    once per active holding row of the key, at the percentage of its lowest-id row.
    """
    hz = dividend_horizon(auctions, as_of).select(F.col("group_id").alias("groupid"), F.col("horizon").alias("hz"))
    keys = paid_through(receipts, as_of).join(hz, "groupid").join(key_holders(tickets, groups), list(TICKET_KEY))
    div = active_auctions(auctions).groupBy("groupid", "dividend_for").agg(F.sum("dividend").alias("d"))
    joined = keys.join(div, "groupid").filter(
        (F.col("dividend_for") > F.col("hz")) & (F.col("dividend_for") <= F.col("pt"))
    )
    return joined.groupBy(*TICKET_KEY, "key_rows", "key_pct").agg(F.sum("d").alias("d")).select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        (F.col("d") * F.col("key_rows") * F.col("key_pct") / F.lit(100)).cast(money(4)).alias("prepaid"),
    )


def unclaimed_dividend(
    tickets: DataFrame,
    groups: DataFrame,
    auctions: DataFrame,
    receipts: DataFrame,
    transfers: DataFrame,
    as_of,
) -> DataFrame:
    """Dividend share on auctioned instalments no receipt covers yet, per ticket key,
    over the holding rows that held the ticket on ``as_of``."""
    from chitwise.operators.holdings import holders_as_of

    kept = holders_as_of(tickets, transfers, as_of).join(
        groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    )
    pct = tickets.select(F.col("id").alias("holding_id"), "tkt_percentage")
    per_key = (
        kept.join(pct, "holding_id")
        .groupBy(
            F.col("group_id").alias("groupid"),
            F.col("ticket_no").alias("tktno"),
            F.col("ticket_suffix").alias("tkt_suffix"),
        )
        .agg(F.count(F.lit(1)).alias("key_rows"), F.min_by("tkt_percentage", "holding_id").alias("key_pct"))
    )
    held = active_auctions(auctions, as_of)
    div = held.groupBy("groupid", F.col("dividend_for").alias("inst")).agg(F.sum("dividend").alias("d"))
    covered = coverage(active_receipts(receipts, as_of), instalment_bounds(held, "dividend_for"))
    pairs = per_key.join(div, "groupid").join(covered, [*TICKET_KEY, "inst"], "left_anti")
    return pairs.groupBy(*TICKET_KEY, "key_rows", "key_pct").agg(
        F.coalesce(F.sum("d"), F.lit(0)).alias("d")
    ).select(
        F.col("groupid").alias("group_id"),
        F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"),
        (F.col("d") * F.col("key_rows") * F.col("key_pct") / F.lit(100)).cast(money(4)).alias("unclaimed"),
    )


def auction_register(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Auction results per group and instalment: the active auction (latest created,
    then highest id), its dividend, winner, number of winners and of bids."""
    pick = F.max_by(
        F.struct("id", "auctiondate", "dividend", "dividend_for"), F.struct("created_at", "id")
    )
    chosen = (
        active_auctions(auctions)
        .groupBy("groupid", "installno")
        .agg(pick.alias("a"))
        .select(
            F.col("groupid").alias("group_id"),
            F.col("installno").alias("inst_no"),
            F.col("a.id").alias("auction_id"),
            F.col("a.auctiondate").alias("auction_date"),
            F.col("a.dividend").alias("dividend"),
            F.col("a.dividend_for").alias("dividend_for"),
        )
    )
    b = bids.filter(flag("is_active")).distinct()
    prized = flag("is_prizedmember")
    winner = F.min_by(
        F.struct("tktno", "maxaucdisc"), F.when(prized, F.struct("tktno", "tkt_suffix"))
    )
    per_auction = b.groupBy(F.col("auctionentryid").alias("auction_id")).agg(
        winner.alias("w"),
        F.sum(F.when(prized, 1).otherwise(0)).alias("winners"),
        F.count(F.lit(1)).alias("bid_count"),
    )
    return chosen.join(per_auction, "auction_id", "left").select(
        "group_id",
        "inst_no",
        "auction_id",
        "auction_date",
        "dividend",
        "dividend_for",
        F.col("w.tktno").alias("winner_ticket_no"),
        F.col("w.maxaucdisc").alias("winner_discount"),
        F.coalesce(F.col("winners"), F.lit(0)).cast("bigint").alias("winners"),
        F.coalesce(F.col("bid_count"), F.lit(0)).cast("bigint").alias("bid_count"),
    )


def group_milestones(auctions: DataFrame, groups: DataFrame) -> DataFrame:
    """First and last auction of each group by auction id (any status), and the
    milestone dates a statement shows: the last date once the group is complete,
    otherwise the first."""
    per_group = auctions.groupBy("groupid").agg(
        F.min_by(F.struct("installno", "auctiondate"), F.col("id")).alias("f"),
        F.max_by(F.struct("installno", "auctiondate"), F.col("id")).alias("l"),
    )
    g = groups.select(F.col("id").alias("groupid"), "duration", "first_auction_date", "last_auction_date")
    complete = F.coalesce(F.col("l.installno") == F.col("duration"), F.lit(False))
    return per_group.join(g, "groupid").select(
        F.col("groupid").alias("group_id"),
        F.col("f.installno").alias("first_inst"),
        F.col("f.auctiondate").alias("first_date"),
        F.col("l.installno").alias("last_inst"),
        F.col("l.auctiondate").alias("last_date"),
        complete.alias("complete"),
        F.when(~complete, F.col("f.auctiondate")).alias("shown_first_date"),
        F.when(complete, F.col("l.auctiondate")).alias("shown_last_date"),
        F.when(F.col("last_auction_date").isNotNull(), F.col("first_auction_date")).alias("plan_date"),
    )
