"""Every query with a reference statement in the library matches it at sf0.01."""

from __future__ import annotations

import os

import pytest

from chitwise import jobs
from tests.oracle import assert_same, duck, statement, LIB

NAMES = sorted(p.stem for p in LIB.rglob("*.sql"))


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_root(data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the test data")
    return odd


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_statement(spark, sf01, con, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, con, statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_statement_on_odd_rows(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_same(df, duck(odd_root), statement(name))
