"""The ticket statement on made-up rows with values worked out by hand, and its filters."""

from __future__ import annotations

import collections

from chitwise import jobs
from chitwise.plans.reports import ticket_statement_v2
from chitwise.sources.tables import from_frames
from tests.frames import d, m, table, ts


def test_every_column_of_a_ticket(spark):
    key = dict(groupid=5, tktno=7, tkt_suffix="A")
    paid = dict(id=1, **key, installfrom=1, installto=2, credit_value=m(900), date=ts("2024-01-05 18:00:00"))
    entry = dict(group_id=5, member_id=3, ticket_no=7, tkt_suffix="A", transaction_date=ts("2024-03-01 09:00:00"))
    frames = {
        "branches": [dict(id=2, name="North")],
        "members": [
            dict(id=3, name="Old name", area_id=1, updated_at=ts("2023-01-01 00:00:00")),
            dict(id=3, name="Asha", area_id=4, area_name="Hill", fcno=9, updated_at=ts("2024-01-01 00:00:00")),
        ],
        "chit_groups": [
            dict(id=5, groupno="12/B", branchid=2, emdue=m(1000), amount=m(10000), duration=10, is_finished=0,
                 first_auction_date=d("2024-01-10"), last_auction_date=d("2024-10-10")),
        ],
        "tickets": [
            dict(id=11, **key, memberid=3, tkt_percentage=m("50.00"), emdue=m(500), active_tkt=1, pm_late_fee_perc=m("12.00"), npm_late_fee_perc=m("6.00")),
            dict(id=10, **key, memberid=1, tkt_percentage=m("50.00"), emdue=m(500), active_tkt=0, pm_late_fee_perc=m("12.00"), npm_late_fee_perc=m("6.00")),
        ],
        "auctions": [
            dict(id=21, groupid=5, installno=1, auctiondate=d("2024-01-10"), dividend_for=2),
            dict(id=22, groupid=5, installno=2, auctiondate=d("2024-02-10"), dividend=m(100), dividend_for=3),
            dict(id=23, groupid=5, installno=3, auctiondate=d("2024-03-10"), dividend=m(200), dividend_for=4),
        ],
        "bids": [dict(auctionentryid=22, **key, installno=2, is_prizedmember=1, maxaucdisc=m(300))],
        "receipts": [paid, paid],
        "payouts": [],
        "transfers": [dict(id=1, group_member_id=10, groupid=5, old_tktno=7, tkt_suffix="A", newmember_id=3, newmem_joiningdate=d("2024-02-15"))],
        "ledger_entries": [dict(id=1, entry_type="LATE_FEE", credit=m("12.50"), **entry), dict(id=2, entry_type="ADVANCE", credit=m(500), inst_no=5, **entry)],
    }
    t = from_frames(spark, **{name: table(spark, name, rows) for name, rows in frames.items()})
    (row,) = ticket_statement_v2(t, as_of="2024-03-31", now="2024-04-30").collect()
    assert row.asDict() == dict(
        holding_id=11, plan_date=d("2024-01-10"), label="7 - A / 50.00%", member_id=3, group_id=5, member_name="Asha", group_no="12/B",
        branch_name="North", area_id=4, area_name="Hill", paid_through=2, paid=None,
        applied_share=m(50),  # half of the dividend of 100 for the third instalment, auctioned by then
        ticket_suffix="A", pct=m(50), credit_total=m(52),
        cash=m(900),  # the repeated receipt counts once
        first_auction_date=d("2024-02-15"),  # when the ticket was taken over
        last_auction_date=None, is_member_transfer=True,
        debit=m(300), credit=m(1000), dividend=m(-50),  # 900 + 50 - 2 * 500
        total_days=21, total_interest=m("3.45"),  # 500 at 12% from the third auction on
        paid_interest=m("12.50"), advance_inst=5, won_inst=2,
    )
    before_the_win = ticket_statement_v2(t, as_of="2024-02-01", now="2024-04-30").first()
    assert (before_the_win.debit, before_the_win.won_inst) == (0, 2)


def test_filters_leave_the_rows_of_the_whole_statement(spark, sf001):
    def bag(rows):
        return collections.Counter(map(tuple, rows))

    whole = jobs.ticket_statement_v2(spark, sf001).collect()
    group = collections.Counter(r.group_id for r in whole).most_common(1)[0][0]
    assert bag(jobs.ticket_statement_v2(spark, sf001, group_id=group).collect()) == bag(r for r in whole if r.group_id == group)
    fragment = whole[0].member_name[:3]
    named = [r for r in whole if fragment.lower() in r.member_name.lower()]
    assert bag(jobs.ticket_statement(spark, sf001, name_like=fragment).collect()) == bag(named)
