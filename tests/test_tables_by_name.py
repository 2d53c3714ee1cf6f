"""Office tables by name, database extracts, single lookups and exactly-once streams."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from chitwise.functions.lookup import scalar_lookup
from chitwise.operators import cashflows
from chitwise.sources import office
from chitwise.sources.tables import SCHEMAS, Tables
from chitwise.streaming import jobs
from tests.frames import m, table, ts


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_named_tables_hold_the_exports(spark, sf001, tmp_path):
    files = Tables(spark, sf001)
    for _ in range(2):  # a second load replaces the rows
        counts = office.load_named_tables(spark, sf001, str(tmp_path), "t_", buckets=4)
        assert bag(counts) == {(f"t_{n}", len(SCHEMAS[n]), files.get(n).count()): 1 for n in SCHEMAS}
    office.load_named_tables(spark, sf001, str(tmp_path), "t_t_", buckets=4)
    office.drop_named_tables(spark, "t_t_")
    office.drop_named_tables(spark, "t_t_")
    named = office.named_tables(spark, "t_")
    assert all(bag(named.get(n)) == bag(files.get(n)) for n in SCHEMAS)
    assert bag(cashflows.group_funding_gaps(named.receipts, named.payouts)) == bag(cashflows.group_funding_gaps(files.receipts, files.payouts))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = named.receipts.join(named.tickets, ["groupid", "tktno", "tkt_suffix"])
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        office.drop_named_tables(spark, "t_")


def test_a_lookup_gives_one_value_or_stops(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    other = spark.createDataFrame([(1, "x"), (3, "y"), (3, "y")], "id int, n string")
    assert bag(scalar_lookup(rows, other, {"id": "k"}, "n", "n")) == {(1, "a", "x"): 1, (2, "b", None): 1, (None, "c", None): 1}
    with pytest.raises(Exception, match="more than one row"):
        scalar_lookup(rows.withColumn("k", F.lit(3)), other, {"id": "k"}, "n", "n").collect()


def receipt(number: int, keyed: dt.datetime, **more) -> dict:
    """A made-up receipt of 10."""
    return dict(id=number, groupid=1, tktno=1, tkt_suffix="A", installfrom=1, installto=1, credit_value=m(10), date=ts("2024-01-02 10:00:00"), entered_at=keyed) | more


def test_rows_first_delivered_late_are_counted_once(spark, tmp_path):
    new, old = ts("2024-06-30 10:00:00"), ts("2024-01-03 10:00:00")
    deliveries = [[receipt(1, new), receipt(1, new)], [receipt(2, old), receipt(1, new)], [receipt(2, old), receipt(3, old, is_active=0), receipt(4, new, installfrom=0)]]
    areas = spark.createDataFrame([(1, 1, "A", 5)], "groupid long, tktno int, tkt_suffix string, area_id long")
    for i, rows in enumerate(deliveries):
        table(spark, "receipts", rows).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        source = spark.readStream.schema(SCHEMAS["receipts"]).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        jobs.receipt_ingest(source, "test_stream_receipts", f"{tmp_path}/out", f"{tmp_path}/a").awaitTermination()
        jobs.area_collections(source, areas, "test_stream_areas", f"{tmp_path}/out", f"{tmp_path}/b").awaitTermination()
    assert sorted(r.id for r in spark.table("test_stream_receipts").collect()) == [1, 2, 3]
    assert [r.reason for r in spark.table("test_stream_receipts_rejected").collect()] == ["installfrom_below_1"]
    days = spark.table("test_stream_areas").select("day", "area_id", "collected", "receipts").collect()
    assert [tuple(r) for r in days] == [(dt.date(2024, 1, 2), 5, m("30.00"), 3)]  # totals do not ask for a valid range
