"""Every library job runs over the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from chitwise import jobs

SKIP = {"_t", "_unpaid"}
NAMES = [
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and n not in SKIP and not n.startswith("_")
]


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_rows(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the test data")
    df = getattr(jobs, name)(spark, odd)
    df.write.format("noop").mode("overwrite").save()
