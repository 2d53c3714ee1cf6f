"""Ledger balances at several dates from one pass over the entries (rows made up)."""

from __future__ import annotations

from chitwise.operators.ledger import ledger_nets, nets_between, nets_on
from tests.frames import m, table, ts


def test_sums_between_dates_add_up_to_the_balances_at_each(spark):
    def entry(number, day, amount, **more):
        return dict(id=number, group_id=5, member_id=7, ticket_no=1, tkt_suffix="A", credit=m(amount), transaction_date=ts(day)) | more

    member = dict(group_id=-1, ticket_no=None, tkt_suffix=None)
    rows = [
        entry(1, "2023-05-01 10:00:00", 10), entry(1, "2023-05-01 10:00:00", 10), entry(2, "2024-01-31 23:59:59", 10),
        entry(3, "2024-02-01 00:00:00", 4, debit=m(1)), entry(4, "2024-03-05 00:00:00", 9), entry(5, "2024-02-02 00:00:00", 8, is_active=0),
        entry(6, "2024-02-29 12:00:00", 3, **member), entry(7, "2024-01-01 00:00:00", 2, **member),
    ]
    ledger = table(spark, "ledger_entries", rows)
    dates = ["2024-02-29", "2024-01-31"]
    between = nets_between(ledger, dates)
    for day in dates:
        want = sorted(map(str, ledger_nets(ledger, day).collect()))
        assert len(want) == 2 and sorted(map(str, nets_on(between, day).collect())) == want
