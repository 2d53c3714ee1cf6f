"""Leaving out copies of rows, and totals of keys with few and with many rows (rows made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from chitwise import jobs
from chitwise.functions.copies import without_copies
from chitwise.functions.ranking import running_totals_in_place


def test_only_rows_with_copies_are_moved(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "d"), (4, "e"), (4, "e")], "id long, text string")
    known = spark.createDataFrame([(3,), (4,), (5,), (None,)], "id long")
    assert sorted(r.text for r in without_copies(rows, "id").collect()) == ["a", "b", "c", "d", "e"]
    once = without_copies(rows, "id", known)
    assert sorted(r.text for r in once.collect()) == ["a", "b", "d"]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_totals_do_not_depend_on_what_counts_as_many_rows(spark):
    rows = spark.range(60).select(F.when(F.col("id") > 5, F.col("id") % 3).alias("k"), "id", F.lit(2).alias("two"))
    few, many = ({tuple(r) for r in running_totals_in_place(rows, ["k"], [F.col("id")], {"sum": "two"}, large).collect()} for large in (1000, 10))
    assert few == many and len(few) == 60
    assert max(r[3] for r in few if r[0] is None) == 12 and max(r[3] for r in few if r[0] == 0) == 36


def test_risk_scores_do_not_read_the_tables_again(spark, sf01):
    files = jobs.default_risk_scores(spark, sf01).inputFiles()
    assert files and not [f for f in files if f.startswith(f"file://{sf01}")]
