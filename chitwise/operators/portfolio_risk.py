"""Where the money comes from and where it is at risk: income of branches, arrears of newer
groups, what households still owe on prizes, and bidders who keep meeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import TICKET_KEY, date_lit, flag, money, share, unset
from chitwise.operators.auctions import winning_bid
from chitwise.operators.holdings import current_tickets, ownership_history
from chitwise.operators.ledger import distinct_entries
from chitwise.operators.schedule import active_receipts, coverage, covered_instalments, instalment_bounds
from chitwise.session import stored


def auction_results(auctions: DataFrame, groups: DataFrame, bids: DataFrame) -> DataFrame:
    """Every active auction with what the office keeps of the winning discount after the
    dividend.  Without a winning discount, or with several, ``unsettled`` says so and nothing
    is kept."""
    prized = bids.filter(flag("is_prizedmember") & flag("is_active")).groupBy(F.col("auctionentryid").alias("id")).agg(
        F.min("maxaucdisc").alias("discount"), F.max("maxaucdisc").alias("highest")
    )
    of_group = groups.select(F.col("id").alias("groupid"), "branchid", "duration")
    held = auctions.filter(flag("is_active")).join(of_group, "groupid").join(prized, "id", "left")
    returned = F.when(F.col("dividend_for") > F.col("duration"), 0).otherwise(F.coalesce("dividend", F.lit(0))) * F.col("duration")
    reason = F.when(F.col("discount").isNull(), "no winning discount").when(F.col("discount") != F.col("highest"), "several winning discounts")
    return held.select(
        F.col("id").alias("auction_id"), F.col("groupid").alias("group_id"), F.col("branchid").alias("branch_id"), "auctiondate",
        reason.alias("unsettled"), F.when(reason.isNull(), F.col("discount") - returned).cast(money(2)).alias("kept"),
    )


def office_income(groups: DataFrame, auctions: DataFrame, bids: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per branch and month: auctions, those unsettled, discounts kept and late fees."""
    none = F.lit(None)
    won = auction_results(auctions, groups, bids).select(
        "branch_id", F.trunc("auctiondate", "month").alias("month"), F.lit(1).alias("auction"), "unsettled", "kept", none.cast("decimal(18,2)").alias("fee")
    )
    entries = distinct_entries(ledger.filter(flag("is_active") & (F.col("entry_type") == "LATE_FEE")), "transaction_date")
    fees = entries.join(groups.select(F.col("id").alias("group_id"), "branchid"), "group_id").select(
        "branchid", F.trunc(F.col("transaction_date").cast("date"), "month"), none.cast("int"), none.cast("string"), none.cast(money(2)), F.coalesce("credit", F.lit(0))
    )
    months = won.union(fees).groupBy("branch_id", "month").agg(
        F.count("auction").alias("auctions"), F.count("unsettled").alias("unsettled"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(money(2)).alias(name) for c, name in (("kept", "kept"), ("fee", "late_fees"))],
    )
    return months.withColumn("income", (F.col("kept") + F.col("late_fees")).cast(money(2)))


def vintage_arrears(tickets: DataFrame, estimates: DataFrame, receipts: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Instalments still unpaid ``days`` after falling due, by the quarter in which their
    group started and by instalment."""
    schedule = estimates.select("groupid", F.col("Instno").alias("inst"), "auctiondate", "dueamount").distinct()
    start = schedule.filter("inst = 1").groupBy("groupid").agg(F.trunc(F.min("auctiondate"), "quarter").alias("vintage"))
    limit = F.date_add("auctiondate", days)
    due = schedule.filter(limit <= date_lit(as_of)).join(start, "groupid")
    pairs = current_tickets(tickets).select(*TICKET_KEY, "tkt_percentage").join(due, "groupid")
    first = covered_instalments(active_receipts(receipts, as_of), instalment_bounds(due, "inst"), "date").groupBy(*TICKET_KEY, "inst").agg(
        F.min("date").alias("paid_at")
    )
    rows = pairs.join(first, [*TICKET_KEY, "inst"], "left").withColumns(
        {"late": F.coalesce(F.col("paid_at").cast("date") > limit, F.lit(True)), "net": F.coalesce(share(F.col("dueamount"), F.col("tkt_percentage")), F.lit(0))}
    )
    sums = rows.groupBy("vintage", F.col("inst").alias("inst_no")).agg(
        F.count("*").alias("instalments"), F.count_if("late").alias("late"),
        F.sum("net").cast(money(4)).alias("due"), F.sum(F.when(F.col("late"), F.col("net")).otherwise(0)).cast(money(4)).alias("late_due"),
    )
    return sums.withColumn("late_rate", F.col("late") / F.col("instalments"))


def household_exposure(
    households: DataFrame, tickets: DataFrame, groups: DataFrame, estimates: DataFrame, receipts: DataFrame, bids: DataFrame, auctions: DataFrame, as_of
) -> DataFrame:
    """What each household still owes on tickets that have won their prize, overdue and to
    come, and its share of all such debts.  ``households`` maps member_id to cluster_id."""
    won = winning_bid(bids, auctions, as_of).select(
        F.col("group_id").alias("groupid"), F.col("ticket_no").alias("tktno"), F.col("ticket_suffix").alias("tkt_suffix")
    )
    running = groups.filter(unset("is_finished")).select(F.col("id").alias("groupid"))
    holds = current_tickets(tickets).join(running, "groupid", "left_semi").join(won, list(TICKET_KEY), "left_semi")
    holds = holds.select("id", "memberid", *TICKET_KEY, "tkt_percentage")
    schedule = estimates.select("groupid", F.col("Instno").alias("inst"), "auctiondate", "dueamount").distinct()
    covered = coverage(active_receipts(receipts, as_of), instalment_bounds(schedule, "inst"))
    owed = holds.join(schedule, "groupid").join(covered, [*TICKET_KEY, "inst"], "left_anti")
    due, net = F.col("auctiondate") <= date_lit(as_of), F.coalesce(share(F.col("dueamount"), F.col("tkt_percentage")), F.lit(0))
    debts = owed.groupBy("id").agg(F.sum(F.when(due, net).otherwise(0)).alias("overdue"), F.sum(F.when(due, 0).otherwise(net)).alias("to_come"))
    home = households.select(F.col("member_id").alias("memberid"), "cluster_id")
    rows = holds.join(debts, "id", "left").join(home, "memberid", "left").groupBy(F.coalesce("cluster_id", "memberid").alias("household_id")).agg(
        F.count_distinct("memberid").alias("members"), F.count("*").alias("holdings"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(money(4)).alias(c) for c in ("overdue", "to_come")],
    )
    rows = stored(rows.withColumn("exposure", (F.col("overdue") + F.col("to_come")).cast(money(4))), "household-exposure")
    book = float(rows.agg(F.sum("exposure")).first()[0] or 0)
    return rows.withColumn("book_share", F.col("exposure").cast("double") / F.lit(book or None).cast("double"))


def bidding_rings(bids: DataFrame, auctions: DataFrame, tickets: DataFrame, transfers: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of members who took part in at least ``min_shared`` auctions together.

    Pairs are formed among the bidders of one auction, who are at most as many as its group
    has holdings, so their number grows with the auctions and not with their square.
    """
    held = auctions.filter(flag("is_active")).select(F.col("id").alias("auction"), F.col("groupid").alias("auction_group"))
    offers = bids.filter(flag("is_active")).select(
        F.col("auctionentryid").alias("auction"), F.col("groupid").alias("group_id"), F.col("tktno").alias("ticket_no"),
        F.col("tkt_suffix").alias("ticket_suffix"), F.to_date("bid_at").alias("day"), flag("is_prizedmember").alias("won"),
    ).distinct().join(held, "auction")
    owners = ownership_history(tickets, transfers).select("group_id", "ticket_no", "ticket_suffix", "member_id", "valid_from", "valid_to")
    on_time = (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day")))
    part = offers.join(owners, ["group_id", "ticket_no", "ticket_suffix"]).filter(on_time & F.col("member_id").isNotNull()).groupBy(
        "auction", "auction_group", "member_id"
    ).agg(F.max(F.coalesce("won", F.lit(False))).alias("won"))
    auctions_of = part.groupBy("member_id").agg(F.count("*").alias("n"))

    def side(name: str) -> DataFrame:
        return part.select("auction", "auction_group", F.col("member_id").alias(f"member_{name}"), F.col("won").alias(f"{name}_won"))

    pairs = side("a").join(side("b").drop("auction_group"), "auction").filter("member_a < member_b").groupBy("member_a", "member_b").agg(
        F.count("*").alias("shared"), F.count_distinct("auction_group").alias("groups"), F.count_if("a_won").alias("a_wins"), F.count_if("b_won").alias("b_wins")
    ).filter(F.col("shared") >= min_shared)
    for name in ("a", "b"):
        pairs = pairs.join(auctions_of.select(F.col("member_id").alias(f"member_{name}"), F.col("n").alias(f"{name}_n")), f"member_{name}")
    overlap = F.col("shared") / F.least("a_n", "b_n")
    return pairs.select("member_a", "member_b", "shared", "groups", "a_wins", "b_wins", overlap.alias("overlap"))
