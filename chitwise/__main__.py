"""Command line: run an area report over an export folder and write it out.

    python -m chitwise area_outstanding /data/export /reports/outstanding --as-of 2025-03-31
    python -m chitwise area_collections /data/export /reports/collections \\
        --start 2025-01-01 --end 2025-03-31 --area-ids 3,7

Each run writes a new ``run=<stamp>`` folder under the output folder, rows in report
order with a ``sort_rank`` column, and lets the table named ``--table`` point there.  Unknown report names and malformed dates are
rejected before any data is read.
"""

from __future__ import annotations

import argparse
import sys

from chitwise.plans.publish import REPORTS


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m chitwise", description=__doc__.split("\n\n")[0])
    p.add_argument("report", choices=REPORTS)
    p.add_argument("tables", help="folder holding <table>.parquet exports")
    p.add_argument("out_dir", help="output folder; each run adds a new run folder")
    p.add_argument("--table", help="name of the table that holds the report; its own name by default")
    p.add_argument("--as-of", dest="as_of")
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--mode", choices=["", "N", "Y"])
    p.add_argument("--prized-rate", dest="prized_rate")
    p.add_argument("--unprized-rate", dest="unprized_rate")
    p.add_argument("--branch-id", dest="branch_id", type=int)
    p.add_argument("--area-ids", dest="area_ids", help="comma-separated area ids")
    p.add_argument("--gross", action="store_true")
    p.add_argument("--master", help="Spark master; leave unset under spark-submit")
    return p.parse_args(argv)


def params_for(ns: argparse.Namespace) -> dict:
    """The report's own keyword arguments from the parsed command line."""
    if ns.report == "area_outstanding":
        keys = ("as_of", "mode", "prized_rate", "unprized_rate", "branch_id")
    else:
        keys = ("start", "end", "branch_id", "area_ids")
    params = {k: getattr(ns, k) for k in keys if getattr(ns, k) is not None}
    if "area_ids" in params:
        params["area_ids"] = [int(x) for x in params["area_ids"].split(",") if x.strip()]
    if ns.report == "area_collections" and ns.gross:
        params["gross"] = True
    return params


def main(argv: list[str] | None = None) -> int:
    ns = parse(sys.argv[1:] if argv is None else argv)
    params = params_for(ns)
    from chitwise.functions.expressions import as_date

    for key in ("as_of", "start", "end"):
        if key in params:
            as_date(params[key])
    from chitwise import jobs
    from chitwise.session import build_session

    spark = build_session(app_name=f"chitwise-{ns.report}", master=ns.master)
    rows = jobs.report_export(spark, ns.tables, ns.report, table=ns.table or ns.report, folder=ns.out_dir, **params)
    print(f"wrote {rows.count()} rows of {ns.report} under {ns.out_dir}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
