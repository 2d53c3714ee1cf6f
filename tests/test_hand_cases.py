"""Hand-computed cases on small literal inputs (all rows made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from chitwise.functions.expressions import leading_number, phone_key, round_half_up_ratio, share, ticket_label
from chitwise.operators import arrears, holdings, period, schedule
from tests.frames import d, m, table, ts


def one(df, col):
    return df.collect()[0][col]


def test_split_ticket_share(spark):
    df = spark.range(1).select(
        share(F.lit(m(1000)), F.lit(m(50))).alias("amount"), share(F.lit(m(900)), F.lit(m(50))).alias("balance")
    )
    r = df.collect()[0]
    assert r.amount == Decimal("500") and r.balance == Decimal("450")
    assert r.amount - r.balance == Decimal("50")


def test_round_half_up_boundary(spark):
    # 2.495 rounds to 2.50 (half up), and 1/3 to 0.33, exactly.
    r = spark.range(1).select(
        round_half_up_ratio(F.lit(m("2495")), F.lit(1000), 2).alias("a"),
        round_half_up_ratio(F.lit(m("1")), F.lit(3), 2).alias("b"),
        round_half_up_ratio(F.lit(m("-2495")), F.lit(1000), 2).alias("c"),
    ).collect()[0]
    assert (r.a, r.b, r.c) == (Decimal("2.50"), Decimal("0.33"), Decimal("-2.50"))


def _unpaid_setup(spark):
    tickets = table(spark, "tickets", [dict(id=1, groupid=1, memberid=7, tktno=3, tkt_suffix="A",
                                          tkt_percentage=m(100), emdue=m(100), active_tkt=1)])
    groups = table(spark, "chit_groups", [dict(id=1, groupno="1/A", emdue=m(100), amount=m(500), duration=5,
                                              is_finished=0, is_active=1)])
    estimates = table(spark, "estimates", [dict(groupid=1, Instno=i, auctiondate=d(f"2025-0{i}-01"),
                                                dueamount=m(90)) for i in range(1, 6)])
    receipts = table(spark, "receipts", [
        dict(id=1, groupid=1, tktno=3, tkt_suffix="A", installfrom=1, installto=2, credit_value=m(200),
             date=ts("2025-02-02 10:00:00")),
        dict(id=2, groupid=1, tktno=3, tkt_suffix="A", installfrom=4, installto=4, credit_value=m(100),
             date=ts("2025-04-02 10:00:00")),
        # a repeat of receipt 2, and a cancelled one covering everything
        dict(id=2, groupid=1, tktno=3, tkt_suffix="A", installfrom=4, installto=4, credit_value=m(100),
             date=ts("2025-04-02 10:00:00")),
        dict(id=3, groupid=1, tktno=3, tkt_suffix="A", installfrom=1, installto=5, credit_value=m(500),
             date=ts("2025-01-02 10:00:00"), is_active=0),
    ])
    return tickets, groups, estimates, receipts


def test_coverage_gap(spark):
    tickets, groups, estimates, receipts = _unpaid_setup(spark)
    unpaid = schedule.unpaid_instalments(estimates, tickets, groups, receipts, "2025-05-31")
    assert sorted(r.inst_no for r in unpaid.collect()) == [3, 5]
    totals = schedule.receipt_totals(receipts, "2025-05-31").collect()[0]
    assert totals.paid_through == 4 and totals.cash == Decimal("300") and totals.receipt_count == 2
    split = schedule.instalment_split(unpaid).collect()[0]
    assert split.amount == split.balance + split.dividend


def test_pending_label(spark):
    tickets, groups, _, receipts = _unpaid_setup(spark)
    auctions = table(spark, "auctions", [dict(id=10 + i, groupid=1, installno=i, auctiondate=d(f"2025-0{i}-01"),
                                              dividend=m(10), dividend_for=i + 1) for i in range(1, 6)])
    pend = period.pending_summary(tickets, auctions, receipts, "2025-05-31").collect()[0]
    assert (pend.min_inst, pend.max_inst, pend.label) == (3, 5, "3-5")


def test_floor_per_ticket(spark):
    """Both tickets owe 100; the first has 300 in its account, which does not help the other."""
    tickets = table(spark, "tickets", [
        dict(id=i, groupid=1, memberid=i, tktno=i, tkt_suffix="A", tkt_percentage=m(100), emdue=m(100), active_tkt=1) for i in (1, 2)])
    groups = table(spark, "chit_groups", [dict(id=1, emdue=m(100), is_finished=0)])
    estimates = table(spark, "estimates", [dict(groupid=1, Instno=1, auctiondate=d("2025-01-01"), dueamount=m(100))])
    ledger = table(spark, "ledger_entries", [
        dict(id=1, group_id=1, member_id=1, ticket_no=1, tkt_suffix="A", credit=m(300), transaction_date=ts("2025-01-02 00:00:00"))])
    rows = arrears.ticket_arrears(estimates, tickets, groups, table(spark, "receipts", []), ledger, "2025-03-31")
    assert {r.holding_id: (r.ledger_balance, r.arrear) for r in rows.collect()} == {1: (300, 0), 2: (0, 100)}


def test_unallocated_others(spark):
    members = table(spark, "members", [dict(id=1, name="a", area_id=9, is_active=1, updated_at=ts("2024-01-01 00:00:00")),
                                       dict(id=2, name="b", area_id=9, is_active=1, updated_at=ts("2024-01-01 00:00:00"))])
    tickets = table(spark, "tickets", [dict(id=i, groupid=1, memberid=i, tktno=i, tkt_suffix="A", tkt_percentage=m(100),
                                          emdue=m(1), active_tkt=1) for i in (1, 2)])
    estimates = table(spark, "estimates", [dict(groupid=1, Instno=1, auctiondate=d("2025-01-01"))])
    areas = table(spark, "areas", [dict(id=9, areaname="x", branch_id=1, is_active=1)])
    ledger = table(spark, "ledger_entries", [
        dict(id=1, group_id=-1, member_id=1, entry_type="DEPOSIT", credit=m(70), debit=m(0),
             transaction_date=ts("2025-02-01 09:00:00")),
        dict(id=2, group_id=-1, member_id=2, entry_type="REFUND", credit=m(0), debit=m(30),
             transaction_date=ts("2025-02-01 09:00:00")),
    ])
    r = arrears.unallocated_balance(ledger, members, tickets, estimates, areas, "2025-03-31").collect()[0]
    assert (r.others, r.debit_others) == (Decimal("40"), Decimal("30"))


def test_transfer_day(spark):
    # New holder joins 1 March: the former holder holds on 28 February, the new one on 1 March.
    tickets = table(spark, "tickets", [
        dict(id=1, groupid=1, memberid=10, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=0),
        dict(id=2, groupid=1, memberid=20, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=1),
    ])
    transfers = table(spark, "transfers", [dict(id=1, group_member_id=1, groupid=1, old_tktno=4, tkt_suffix="A",
                                              newmember_id=20, newmem_joiningdate=d("2025-03-01"))])
    feb = {r.holding_id for r in holdings.holders_as_of(tickets, transfers, "2025-02-28").collect()}
    mar = {r.holding_id for r in holdings.holders_as_of(tickets, transfers, "2025-03-01").collect()}
    assert feb == {1} and mar == {2}


def test_holder_rule_two_drops_unexplained_former_holder(spark):
    tickets = table(spark, "tickets", [
        dict(id=1, groupid=1, memberid=10, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=0),
        dict(id=2, groupid=1, memberid=20, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=1),
    ])
    transfers = table(spark, "transfers", [])
    kept = {r.holding_id for r in holdings.holders_as_of(tickets, transfers, "2025-02-28").collect()}
    assert kept == {2}


def test_natural_order_and_labels(spark):
    df = spark.createDataFrame([("10/A",), ("2/B",), ("G7",), (" 45 / b",)], "g string")
    rows = df.select("g", leading_number(F.col("g")).alias("n")).orderBy("n", "g").collect()
    assert [r.g for r in rows] == ["G7", "2/B", "10/A", " 45 / b"]
    lab = spark.range(1).select(
        ticket_label(F.lit(7), F.lit("A"), F.lit(m("50")).cast("decimal(5,2)")).alias("l"),
        ticket_label(F.lit(7), F.lit(None).cast("string"), F.lit(m("50"))).alias("n"),
        phone_key(F.lit("+91 (98) 4567-1234 9")).alias("p"),
        phone_key(F.lit("12-34")).alias("q"),
    ).collect()[0]
    assert lab.l == "7 - A / 50.00%" and lab.n is None and lab.p == "8456712349" and lab.q is None


def test_rollforward_floor(spark):
    """A ticket that pays more than it was billed closes at 0, not below."""
    key = dict(groupid=1, tktno=1, tkt_suffix="A")
    tickets = table(spark, "tickets", [dict(id=1, memberid=1, **key, tkt_percentage=m(100), emdue=m(500), active_tkt=1)])
    groups = table(spark, "chit_groups", [dict(id=1, emdue=m(500), amount=m(5000), duration=10, is_active=1, is_finished=0)])
    members = table(spark, "members", [dict(id=1, name="a", updated_at=ts("2024-01-01 00:00:00"))])
    auctions = table(spark, "auctions", [dict(id=1, groupid=1, installno=1, auctiondate=d("2025-02-01"), dividend_for=2)])
    receipts = table(spark, "receipts", [dict(id=1, **key, installfrom=1, installto=1, credit_value=m(900), date=ts("2025-02-03 00:00:00"))])
    (row,) = period.ticket_rollforward(tickets, groups, members, auctions, receipts, "2025-01-01", "2025-03-31").collect()
    assert (row.added, row.prev_bal, row.paid, row.balance) == (500, 0, 900, 0)


def test_overlap_with_absurd_range_stays_small(spark):
    from chitwise.operators.analytics import overlapping_receipts

    # Made-up receipts: one claims instalments 1..2,000,000,000.
    receipts = table(spark, "receipts", [
        dict(id=1, groupid=1, tktno=1, tkt_suffix="A", installfrom=1, installto=2_000_000_000, credit_value=m(1),
             date=ts("2025-01-01 00:00:00")),
        dict(id=2, groupid=1, tktno=1, tkt_suffix="A", installfrom=5, installto=6, credit_value=m(1),
             date=ts("2025-01-02 00:00:00")),
        dict(id=3, groupid=1, tktno=1, tkt_suffix="B", installfrom=5, installto=6, credit_value=m(1),
             date=ts("2025-01-02 00:00:00")),
    ])
    rows = [tuple(r) for r in overlapping_receipts(receipts).collect()]
    assert rows == [(1, 1, "A", 1, 2, 5, 6)]


def test_same_instalment_auctioned_twice_counts_in_each_period(spark):
    # Made-up auctions: instalment 3 has two active auctions, one before the period
    # and one inside it; each bills in its own period.
    tickets = table(spark, "tickets", [dict(id=1, groupid=1, memberid=1, tktno=1, tkt_suffix="A",
                                          tkt_percentage=m(100), emdue=m(100), active_tkt=1)])
    auctions = table(spark, "auctions", [
        dict(id=1, groupid=1, installno=3, auctiondate=d("2024-12-15"), dividend=m(0), dividend_for=4),
        dict(id=2, groupid=1, installno=3, auctiondate=d("2025-02-15"), dividend=m(0), dividend_for=4),
    ])
    receipts = table(spark, "receipts", [])
    billed = period.period_billing(tickets, auctions, "2025-01-01", "2025-03-31").collect()[0]
    opening = period.opening_arrears(tickets, auctions, receipts, "2025-01-01").collect()[0]
    assert billed.billed == Decimal("100") and opening.arrears == Decimal("100")


def test_holder_rule_one_keeps_former_holder_before_a_later_exit(spark):
    # Made-up transfers: the lowest-id transfer on the ticket is undated, and another
    # one away from the former holder is dated after the report date.
    tickets = table(spark, "tickets", [
        dict(id=1, groupid=1, memberid=10, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=0),
        dict(id=2, groupid=1, memberid=20, tktno=4, tkt_suffix="A", tkt_percentage=m(100), emdue=m(1), active_tkt=1),
    ])
    transfers = table(spark, "transfers", [
        dict(id=5, group_member_id=1, groupid=1, old_tktno=4, tkt_suffix="A", newmember_id=20, newmem_joiningdate=None),
        dict(id=6, group_member_id=1, groupid=1, old_tktno=4, tkt_suffix="A", newmember_id=20,
             newmem_joiningdate=d("2025-06-01")),
    ])
    kept = {r.holding_id for r in holdings.holders_as_of(tickets, transfers, "2025-03-31").collect()}
    assert kept == {1}
    later = {r.holding_id for r in holdings.holders_as_of(tickets, transfers, "2025-07-01").collect()}
    # After the exit date there is no exit any more; the undated first transfer leaves
    # the former holder unexplained (rule 2) and the new holder has no dated join.
    assert later == {2}


def test_single_instalment_label_and_short_ticket_label(spark):
    from chitwise.operators.analytics import ticket_labels

    tickets, groups, _, receipts = _unpaid_setup(spark)
    auctions = table(spark, "auctions", [dict(id=13, groupid=1, installno=3, auctiondate=d("2025-03-01"),
                                              dividend=m(10), dividend_for=4)])
    pend = period.pending_summary(tickets, auctions, receipts, "2025-05-31").collect()[0]
    assert (pend.min_inst, pend.max_inst, pend.label) == (3, 3, "3")
    assert [r.label for r in ticket_labels(tickets, long_label=False).collect()] == ["3"]
    assert [r.label for r in ticket_labels(tickets).collect()] == ["3 - A / 100.00%"]
