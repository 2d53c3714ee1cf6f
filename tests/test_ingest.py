"""Loading raw exports: schema check, quarantine, repeats, reruns (rows made up)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chitwise.sources import ingest
from tests.frames import m, table, ts


def _write(df, name):
    path = os.path.join(tempfile.mkdtemp(prefix="chitwise-ingest-"), name)
    df.write.parquet(path)
    return path


def test_receipts_quarantine_and_repeats(spark):
    good = dict(id=1, groupid=1, tktno=1, tkt_suffix="A", installfrom=1, installto=2, credit_value=m(10),
                date=ts("2025-01-05 10:00:00"), is_active=1, pay_mode=" cash ", remarks="x" * 5000,
                entered_at=ts("2025-01-05 11:00:00"))
    rows = [
        good,
        good,  # exact repeat
        {**good, "id": 2, "installfrom": 0},
        {**good, "id": 3, "installfrom": 3, "installto": 2},
        {**good, "id": 4, "credit_value": m(0)},
        {**good, "id": 5, "is_active": 2},
        {**good, "id": 6, "date": None},
        {**good, "id": 7, "pay_mode": None},
    ]
    src = _write(table(spark, "receipts", rows), "receipts.parquet")
    out = tempfile.mkdtemp(prefix="chitwise-ingest-out-")
    clean = ingest.ingest_receipts(spark, src, "test_receipts", out)
    first = sorted(map(tuple, clean.collect()))
    got = {r.id: r for r in clean.collect()}
    assert set(got) == {1, 7}
    assert got[1].pay_mode == "CASH" and got[7].pay_mode is None and len(got[1].remarks) == 5000
    assert got[1].is_active is True and str(got[1].receipt_day) == "2025-01-05"
    reasons = {r.id: r.reason for r in spark.table("test_receipts_rejected").collect()}
    assert reasons == {2: "installfrom_below_1", 3: "range_reversed", 4: "credit_not_positive",
                       5: "bad_is_active", 6: "null_date"}
    again = ingest.ingest_receipts(spark, src, "test_receipts", out)
    assert sorted(map(tuple, again.collect())) == first
    # A plain read after two loads gives each row once, and months are partitions.
    assert spark.table("test_receipts").count() == 2 and spark.table("test_receipts_rejected").count() == 5
    assert [r[0] for r in spark.sql("SHOW PARTITIONS test_receipts").collect()] == ["month=2025-01-01"]


def test_schema_mismatch_fails(spark):
    df = table(spark, "receipts", []).withColumn("credit_value", F.col("credit_value").cast("double"))
    src = _write(df, "receipts.parquet")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.ingest_receipts(spark, src, "test_mismatch", tempfile.mkdtemp())


def test_ledger_amounts_filled(spark):
    base = dict(id=1, group_id=5, member_id=1, ticket_no=1, tkt_suffix="A", entry_type=" deposit ",
                credit=m(10), debit=None, transaction_date=ts("2025-01-05 10:00:00"), is_active=1,
                entered_at=ts("2025-01-05 10:00:00"))
    rows = [base, {**base, "id": 2, "group_id": -1, "ticket_no": None, "tkt_suffix": None},
            {**base, "id": 3, "credit": None}, {**base, "id": 4, "ticket_no": None}, {**base, "id": 5, "debit": m(-1)}]
    src = _write(table(spark, "ledger_entries", rows), "ledger_entries.parquet")
    out = tempfile.mkdtemp()
    got = {r.id: r for r in ingest.ingest_ledger_entries(spark, src, "test_entries", out).collect()}
    assert set(got) == {1, 2}
    assert got[1].debit == 0 and got[1].entry_type == "DEPOSIT" and got[2].member_level is True
