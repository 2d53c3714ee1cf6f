"""Yields against a fine search of the whole range, and the laws of the monthly close."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from chitwise import jobs
from chitwise.operators.cashflows import ticket_yield
from chitwise.operators.closing import close_months
from tests.frames import m, table
from tests.oracle import duck


def searched_rate(days: list[int], amounts: list[float]) -> float | None:
    """The rate nearest to 0 among 200,000 steps, refined by halving."""
    year, amount = np.array(days) / 365, np.array(amounts, float)

    def worth(x):
        return (amount * np.exp(-np.outer(x, year))).sum(1)

    x = np.linspace(np.log(0.01), np.log(11), 200_001)
    signs = np.sign(worth(x))
    best = None
    for i in np.flatnonzero(signs[:-1] * signs[1:] <= 0):
        low, high = x[i], x[i + 1]
        for _ in range(60):
            middle = (low + high) / 2
            if np.sign(worth([middle])[0]) == np.sign(worth([low])[0]):
                low = middle
            else:
                high = middle
        rate = np.expm1(low)
        best = rate if best is None or abs(rate) < abs(best) else best
    return best


def flows(spark, tickets: list[list[tuple[int, int]]], scale: int = 1, shift: int = 0):
    """Made-up tickets of one finished group: (day, amount), negative if paid in."""
    start = dt.datetime(2021, 3, 1, 9)
    receipts, payouts = [], []
    for number, moves in enumerate(tickets):
        for day, amount in moves:
            row = dict(groupid=1, tktno=number, tkt_suffix="A", date=start + dt.timedelta(days=day + shift))
            if amount < 0:
                receipts.append(row | dict(id=len(receipts), credit_value=m(-amount * scale)))
            else:
                payouts.append(row | dict(installment_no=len(payouts), debit_value=m(amount * scale)))
    group = table(spark, "chit_groups", [dict(id=1, is_finished=1)])
    found = ticket_yield(group, table(spark, "receipts", receipts), table(spark, "payouts", payouts))
    return {r.ticket_no: r.yearly_rate for r in found.collect()}


TICKETS = [
    [(0, -100), (365, 110)],  # 10%
    [(0, 100), (365, -110)],
    [(0, -100), (365, 230), (730, -132)],  # 10% and 20%
    [(0, -100), (365, 220), (730, -121)],  # 10% twice: the worth only touches zero there
    [(0, -100), (365, 200), (730, -121)],  # none
    [(0, -100), (365, 80), (700, 20)],  # exactly 0
    [(5, -100), (5, 90)],  # one day only: none
    [(0, -50), (30, -50), (60, 300), (90, -50), (400, -170)],
    [(0, -1), (3000, 100000)],
    [(0, -100), (365, 10)],  # -90%
]


def test_rates_are_the_nearest_to_zero(spark):
    got = flows(spark, TICKETS)
    assert got[0] == pytest.approx(0.1) and got[1] == pytest.approx(0.1) and got[2] == pytest.approx(0.1)
    assert got[3] is None or got[3] == pytest.approx(0.1, abs=1e-6)
    assert got[4] is None and got[6] is None and got[5] == pytest.approx(0, abs=1e-12) and got[9] == pytest.approx(-0.9)
    for number in (7, 8):
        assert got[number] == pytest.approx(searched_rate(*zip(*TICKETS[number])), abs=1e-6)


def test_rates_depend_on_neither_unit_nor_start(spark):
    tickets = [t for i, t in enumerate(TICKETS) if i != 3]
    plain = flows(spark, tickets)
    for other in (flows(spark, tickets, scale=37), flows(spark, tickets, shift=500)):
        assert all(other[i] == (None if rate is None else pytest.approx(rate, abs=1e-9)) for i, rate in plain.items())


def test_yields_of_the_exported_tickets(spark, sf01):
    moves = duck(sf01).execute("""
        SELECT groupid, tktno, tkt_suffix, CAST(date AS DATE) - DATE '2000-01-01' AS day, amount FROM (
          SELECT groupid, tktno, tkt_suffix, date, -credit_value AS amount FROM (SELECT DISTINCT * FROM receipts) WHERE is_active = 1
          UNION ALL SELECT groupid, tktno, tkt_suffix, date, debit_value FROM (SELECT DISTINCT * FROM payouts) WHERE is_active = 1)
        """).fetchall()
    by_ticket: dict[tuple, list] = {}
    for *key, day, amount in moves:
        by_ticket.setdefault(tuple(key), []).append((day, float(amount)))
    rows = jobs.ticket_yield(spark, sf01).collect()
    assert len(rows) > 100
    for row in rows[::9]:
        ticket = by_ticket[row.group_id, row.ticket_no, row.ticket_suffix]
        first = min(day for day, _ in ticket)
        want = searched_rate([day - first for day, _ in ticket], [amount for _, amount in ticket])
        assert row.yearly_rate == (None if want is None else pytest.approx(want, abs=1e-6))
        assert float(row.paid_in) == pytest.approx(-sum(a for _, a in ticket if a < 0))


def test_passbooks_end_with_the_totals(spark, sf01):
    book = jobs.ticket_passbook(spark, sf01)
    key = ["group_id", "ticket_no", "ticket_suffix"]
    last = book.groupBy(*key).agg(F.max_by("paid_in", "seq").alias("end"), F.sum(F.when(F.col("source") == "receipt", F.col("amount"))).alias("total"))
    assert last.filter("end <> coalesce(total, 0)").count() == 0
