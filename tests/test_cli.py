"""Command-line parsing for report exports."""

from __future__ import annotations

import pytest

from chitwise.__main__ import main, params_for, parse


def test_params_per_report():
    ns = parse(["area_collections", "/t", "/o", "--start", "2025-01-01", "--end", "2025-03-31", "--area-ids", "3,7",
                "--gross"])
    assert params_for(ns) == {"start": "2025-01-01", "end": "2025-03-31", "area_ids": [3, 7], "gross": True}
    ns = parse(["area_outstanding", "/t", "/o", "--as-of", "2025-03-31", "--mode", "N", "--branch-id", "2"])
    assert params_for(ns) == {"as_of": "2025-03-31", "mode": "N", "branch_id": 2}


def test_rejects_before_reading():
    with pytest.raises(SystemExit):
        parse(["no_such_report", "/t", "/o"])
    with pytest.raises(ValueError):
        main(["area_outstanding", "/nonexistent", "/o", "--as-of", "2025-02-30"])
