"""Plan shapes: no Python UDFs, no Cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from chitwise import jobs

REPORTS = [
    "area_outstanding", "area_collections", "group_position", "ticket_statement", "unpaid_instalments",
    "late_interest", "ticket_position", "monthly_rollforward_series", "fifo_receipt_allocation",
    "overlapping_receipts", "member_portfolio", "collection_efficiency", "top_overdue_members",
]


def plan(df) -> str:
    """The formatted physical plan, with every scan's pushed filters and schema."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_no_udf_or_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = plan(jobs.ledger_balance(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(is_active,1)" in p and "LessThan(transaction_date" in p for p in pushed), pushed
    # The long narration column is never read for a balance.
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("narration" not in s and "entered_at" not in s for s in schemas), schemas


@pytest.mark.parametrize("name", ["ledger_balance", "receipt_totals"])
def test_repeats_are_removed_without_a_sort(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "HashAggregate" in text and "Sort" not in text
