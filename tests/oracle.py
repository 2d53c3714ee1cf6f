"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import pathlib

import duckdb

import chitwise

LIB = pathlib.Path(chitwise.__file__).parent


def statement(name: str) -> str:
    """The library's reference statement ``<name>.sql``."""
    found = list(LIB.rglob(f"{name}.sql"))
    assert len(found) == 1, f"expected one {name}.sql, found {found}"
    return found[0].read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _split(rows):
    """Group rows by their exact (non-float) fields; floats are compared loosely."""
    out = collections.defaultdict(list)
    for r in rows:
        key = tuple(None if isinstance(v, float) else v for v in r)
        out[key].append(tuple(v for v in r if isinstance(v, float)))
    return out


def _floats_close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(df, con, sql: str) -> None:
    got_rows, want_rows = rows_of_spark(df), rows_of_duck(con, sql)
    if any(isinstance(v, float) for r in got_rows + want_rows for v in r):
        got_g, want_g = _split(got_rows), _split(want_rows)
        assert set(got_g) == set(want_g), f"key mismatch: {list(set(got_g) ^ set(want_g))[:3]}"
        for k in got_g:
            a, b = sorted(got_g[k]), sorted(want_g[k])
            assert len(a) == len(b) and all(_floats_close(x, y) for x, y in zip(a, b)), (k, a[:2], b[:2])
        return
    got = collections.Counter(got_rows)
    want = collections.Counter(want_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
