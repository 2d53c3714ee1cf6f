"""Laws and brute-force equivalents over the exported test tables."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chitwise import jobs
from chitwise.functions.ranking import global_rank, running_total, top_k_per_group
from chitwise.sources.tables import Tables
from tests.oracle import duck, rows_of_duck, rows_of_spark


def test_monthly_series_equals_month_by_month(spark, sf001):
    t = Tables(spark, sf001)
    from chitwise.operators.period import ticket_rollforward
    from chitwise.plans.reports import member_areas

    series = {
        (r.area_id, r.month): (r.added, r.prev_bal, r.paid, r.balance)
        for r in jobs.monthly_rollforward_series(spark, sf001, 2024).collect()
    }
    areas = member_areas(t).filter("member_active")
    for month in range(1, 13):
        start = dt.date(2024, month, 1)
        end = dt.date(2024, month, calendar.monthrange(2024, month)[1])
        roll = ticket_rollforward(t.tickets, t.chit_groups, t.members, t.auctions, t.receipts, start, end)
        sums = roll.join(areas, "member_id").groupBy("area_id").agg(
            F.sum("added").alias("a"), F.sum("prev_bal").alias("p"), F.sum("paid").alias("c"), F.sum("balance").alias("b")
        )
        for r in sums.collect():
            if r.area_id is None or (r.area_id, start) not in series:
                continue
            assert series[(r.area_id, start)] == (r.a, r.p, r.c, r.b), (r.area_id, start)


def test_pages_concatenate(spark, sf01):
    full = [tuple(r) for r in jobs.group_position(spark, sf01).orderBy("rank").collect()]
    pages = []
    for offset in range(0, len(full) + 7, 7):
        pages += [tuple(r) for r in jobs.group_position(spark, sf01, offset=offset, limit=7).orderBy("rank").collect()]
    assert pages == full
    assert [r[0] for r in full] == list(range(1, len(full) + 1))


def test_fifo_allocations_sum_to_cash(spark, sf01):
    t = Tables(spark, sf01)
    alloc = jobs.fifo_receipt_allocation(spark, sf01).groupBy("group_id", "ticket_no", "ticket_suffix").agg(
        F.sum("allocated").alias("alloc"), F.max(F.col("allocated")).alias("mx")
    )
    from chitwise.functions.expressions import share

    first = (
        t.tickets.filter("active_tkt = 1").groupBy("groupid", "tktno", "tkt_suffix")
        .agg(F.min_by("tkt_percentage", "id").alias("pct"))
        .join(t.chit_groups.select(F.col("id").alias("groupid"), "emdue", "duration"), "groupid")
    )
    cash = (
        t.receipts.filter("is_active = 1").dropDuplicates(["id"]).groupBy("groupid", "tktno", "tkt_suffix")
        .agg(F.sum("credit_value").alias("cash"))
    )
    want = first.join(cash, ["groupid", "tktno", "tkt_suffix"]).select(
        F.col("groupid").alias("group_id"), F.col("tktno").alias("ticket_no"), F.col("tkt_suffix").alias("ticket_suffix"),
        F.least(F.col("cash"), share(F.col("emdue"), F.col("pct")) * F.col("duration")).alias("want"),
    )
    rows = want.join(alloc, ["group_id", "ticket_no", "ticket_suffix"], "left").collect()
    assert rows
    for r in rows:
        if r.want > 0:
            assert abs((r.alloc or 0) - r.want) <= Decimal("0.01") * 40, r


def test_member_balance_law(spark, sf01):
    rows = jobs.member_balance_timeseries(spark, sf01).orderBy("member_id", "month").collect()
    prev = {}
    for r in rows:
        p = prev.get(r.member_id, Decimal(0))
        assert r.balance == p + r.month_credit - r.month_debit
        prev[r.member_id] = r.balance


def test_overlaps_match_brute_force(spark, sf01):
    got = collections.Counter(rows_of_spark(jobs.overlapping_receipts(spark, sf01)))
    sql = """
      WITH r AS (SELECT DISTINCT * FROM receipts WHERE is_active = 1)
      SELECT a.groupid, a.tktno, a.tkt_suffix, a.id, b.id,
             GREATEST(a.installfrom, b.installfrom), LEAST(a.installto, b.installto)
      FROM r a JOIN r b ON a.groupid = b.groupid AND a.tktno = b.tktno AND a.tkt_suffix = b.tkt_suffix
       AND a.id < b.id AND a.installfrom <= b.installto AND b.installfrom <= a.installto"""
    want = collections.Counter(rows_of_duck(duck(sf01), sql))
    assert got == want


def test_clusters_match_union_find(spark, sf01):
    import re

    members = Tables(spark, sf01).members.select("id", "mapped_phone").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = collections.defaultdict(set)
    for r in members:
        if r.mapped_phone is None or r.id is None:
            continue
        digits = re.sub(r"[^0-9]", "", r.mapped_phone)
        if len(digits) >= 8:
            by_phone[digits[-10:]].add(r.id)
    for ids in by_phone.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(set)
    for ids in by_phone.values():
        if len(ids) > 1:
            for i in ids:
                comp[find(i)].add(i)
    want = {(i, min(c), len(c)) for c in comp.values() for i in c}
    got = {tuple(r) for r in jobs.household_clusters(spark, sf01).collect()}
    assert got == want


def test_ranking_helpers(spark):
    import random

    random.seed(3)
    rows = [(random.randint(1, 5), random.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int, id int").repartition(7)
    ranked = {r.id: r.rank for r in global_rank(df, [F.col("v"), F.col("id")]).collect()}
    want = {id_: n + 1 for n, (_, _, id_) in enumerate(sorted(rows, key=lambda x: (x[1], x[2])))}
    assert ranked == want
    run = {r.id: r.running for r in running_total(df, ["k"], [F.col("v"), F.col("id")], "v").collect()}
    acc = collections.defaultdict(int)
    for k, v, id_ in sorted(rows, key=lambda x: (x[0], x[1], x[2])):
        acc[k] += v
        assert run[id_] == acc[k]
    top = {(r.k, r.rank): r.id for r in top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("id")], 3, salts=4).collect()}
    for k in range(1, 6):
        best = sorted([x for x in rows if x[0] == k], key=lambda x: (-x[1], x[2]))[:3]
        assert [top[(k, n + 1)] for n in range(len(best))] == [b[2] for b in best]


@pytest.mark.parametrize("partitions", ["3", "13"])
def test_partitioning_does_not_change_results(spark, sf001, partitions):
    base = sorted(tuple(r) for r in jobs.area_outstanding(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = sorted(tuple(r) for r in jobs.area_outstanding(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_fees_and_advances_agree_with_separate_operators(spark, sf01):
    from chitwise.operators.ledger import advance_credits, fees_and_advances, interest_paid

    t = Tables(spark, sf01)
    both = {r.holding_id: (r.paid_interest, r.advance_inst, r.advance_count)
            for r in fees_and_advances(t.tickets, t.ledger_entries, "2025-03-31").collect()}
    fees = {r.holding_id: r.paid_interest for r in interest_paid(t.tickets, t.ledger_entries, "2025-03-31").collect()}
    adv = {r.holding_id: (r.advance_inst, r.advance_count) for r in advance_credits(t.tickets, t.ledger_entries).collect()}
    assert set(both) == set(fees) == set(adv)
    for h, (p, i, n) in both.items():
        assert p == fees[h] and (i, n) == adv[h]


@pytest.mark.parametrize("partitions", ["1", "5", "17"])
def test_ranked_report_does_not_depend_on_partitioning(spark, sf01, partitions):
    base = sorted(tuple(r) for r in jobs.group_position(spark, sf01).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = sorted(tuple(r) for r in jobs.group_position(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_fifo_allocates_what_was_paid_whatever_the_partitions(spark, data_root):
    """Allocations of a ticket sum to the lesser of its cash and its whole dues."""
    from chitwise.functions.expressions import TICKET_KEY, share

    root = os.path.join(data_root, "sf0.1")
    t = Tables(spark, root)
    key = list(TICKET_KEY)
    holders = t.tickets.filter("active_tkt = 1").groupBy(*key).agg(F.min_by("tkt_percentage", "id").alias("pct"))
    dues = holders.join(t.chit_groups.select(F.col("id").alias("groupid"), "emdue", "duration"), "groupid")
    dues = dues.select(*key, (share(F.col("emdue"), F.col("pct")) * F.col("duration")).alias("dues"))
    cash = t.receipts.filter("is_active = 1").dropDuplicates(["id"]).groupBy(*key).agg(F.sum("credit_value").alias("cash"))
    want = cash.join(dues, key).select(*key, F.least(F.col("cash").cast("double"), F.col("dues").cast("double")).alias("want"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = jobs.fifo_receipt_allocation(spark, root).groupBy("group_id", "ticket_no", "ticket_suffix").agg(F.sum("allocated").alias("got"))
            both = want.join(got.toDF(*key, "got"), key, "left")
            wrong = both.filter(F.abs(F.coalesce(F.col("got").cast("double"), F.lit(0.0)) - F.greatest("want", F.lit(0.0))) > 0.05)
            assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranks_are_distinct_over_many_rows(spark):
    rows = spark.range(3_000_000).withColumn("v", F.col("id") * 7919 % 1_000_003).withColumn("wide", F.sha2(F.col("id").cast("string"), 256))
    ranked = global_rank(rows, [F.col("v"), F.col("id")])
    count, distinct, top, width = ranked.agg(F.count("*"), F.count_distinct("rank"), F.max("rank"), F.max(F.length("wide"))).first()
    assert (count, distinct, top, width) == (3_000_000, 3_000_000, 3_000_000, 64)


def test_a_long_chain_of_phones_is_one_household(spark):
    """Made-up members, each sharing one phone with the next."""
    from chitwise.operators.households import household_clusters

    phones = [(i, f"98{i + d:08d}") for i in range(600) for d in (0, 1)]
    found = household_clusters(spark.createDataFrame(phones, "id long, mapped_phone string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(0, 600)} and len(found) == 600
