"""Approximate and sampled queries stay within their stated error; published reports
match the report they publish."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from chitwise import jobs
from chitwise.operators.analytics import key_area
from chitwise.sources.tables import Tables


def test_delay_quantiles_within_rank_error(spark, sf01):
    t = Tables(spark, sf01)
    est = t.estimates.dropDuplicates(["groupid", "Instno"]).select("groupid", F.col("Instno").alias("inst"), "auctiondate")
    rec = t.receipts.filter("is_active = 1").dropDuplicates(["id"])
    obs = (
        rec.select("groupid", "tktno", "tkt_suffix", "date", F.explode(F.sequence("installfrom", "installto")).alias("inst"))
        .join(est, ["groupid", "inst"])
        .join(key_area(t.tickets, t.members), ["groupid", "tktno", "tkt_suffix"], "left")
        .select("area_id", F.datediff(F.to_date("date"), "auctiondate").alias("delay"))
        .toPandas()
    )
    got = jobs.payment_delay_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        d = obs[obs.area_id.isna()] if pd.isna(r.area_id) else obs[obs.area_id == r.area_id]
        delays = sorted(d.delay)
        n = len(delays)
        assert r.observations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(delays) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n), (r.area_id, q)


def test_distinct_payers_within_error(spark, sf01):
    t = Tables(spark, sf01)
    payer = t.tickets.select(F.col("id").alias("group_member_id"), F.col("memberid").alias("member_id"))
    m = t.members.groupBy("id").agg(F.max_by("area_id", "updated_at").alias("area_id")).withColumnRenamed("id", "member_id")
    exact = (
        t.receipts.filter("is_active = 1").dropDuplicates(["id"]).join(payer, "group_member_id")
        .join(m, "member_id", "left")
        .groupBy("area_id", F.trunc(F.col("date").cast("date"), "month").alias("month"))
        .agg(F.count_distinct("member_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = jobs.distinct_payers_monthly(spark, sf01)
    rows = got.join(exact, [got.area_id.eqNullSafe(exact.area_id), got.month == exact.month]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.receipts == r.n
        assert abs(r.payers - r.exact) <= (1 if r.exact < 20 else 0.05 * r.exact)


def test_audit_sample_is_repeatable_and_within_bounds(spark, sf01):
    a = jobs.audit_sample(spark, sf01, fraction=0.02, seed=7)
    b = jobs.audit_sample(spark, sf01, fraction=0.02, seed=7)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    t = Tables(spark, sf01)
    pop = (
        t.receipts.filter("is_active = 1").dropDuplicates(["id"])
        .join(t.chit_groups.select(F.col("id").alias("groupid"), F.col("branchid").alias("branch_id")), "groupid")
        .groupBy("branch_id", F.trunc(F.col("date").cast("date"), "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    )
    chosen = a.groupBy("branch_id", "month").agg(F.count(F.lit(1)).alias("k"))
    for r in pop.join(chosen, ["branch_id", "month"], "left").collect():
        k = r.k or 0
        assert abs(k - r.n * 0.02) <= 3 * math.sqrt(r.n * 0.02 * 0.98) + 1


def test_export_and_snapshots_match_the_report(spark, sf001):
    report = {r.area_id: r for r in jobs.area_outstanding(spark, sf001).collect()}
    out = tempfile.mkdtemp(prefix="chitwise-export-")
    exported = jobs.report_export(spark, sf001, "area_outstanding", table="test_export", folder=out).orderBy("sort_rank").collect()
    assert [r.sort_rank for r in exported] == list(range(1, len(report) + 1))
    names = [(r.area_name, r.area_id) for r in exported]
    assert names == sorted(names, key=lambda x: ("" if x[0] is None else "\x01" + x[0], x[1]))
    for r in exported:
        assert r.running_bal == report[r.area_id].running_bal and r.arrear == report[r.area_id].arrear
        assert r.added is None and r.paid is None
    where = {"table": "test_snapshots", "folder": tempfile.mkdtemp(prefix="chitwise-snap-")}
    snap = jobs.report_snapshots(spark, sf001, **where, dates=["2025-03-31", "2024-12-31"])
    first = sorted(tuple(r) for r in snap.collect())
    assert {r.report_date.isoformat() for r in snap.collect()} == {"2025-03-31", "2024-12-31"}
    mar = {tuple(r)[1:] for r in snap.filter("report_date = '2025-03-31'").collect()}
    assert mar == {tuple(r) for r in report.values()}
    # A second run skips dates already written and returns the same rows.
    again = jobs.report_snapshots(spark, sf001, **where, dates=["2025-03-31", "2024-12-31"])
    assert sorted(tuple(r) for r in again.collect()) == first
    # Writing one date again replaces it alone.
    jobs.report_snapshots(spark, sf001, **where, dates=["2024-12-31"], rewrite=True)
    columns = ["report_date", *report[min(report)].asDict()]
    assert sorted(tuple(r) for r in spark.table("test_snapshots").select(columns).collect()) == first


def test_export_rejects_bad_requests_before_reading(spark):
    import pytest

    with pytest.raises(ValueError):
        jobs.report_export(spark, "/nonexistent", "no_such_report")
    with pytest.raises(ValueError):
        jobs.report_export(spark, "/nonexistent", "area_outstanding", as_of="2025-13-45")
