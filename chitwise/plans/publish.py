"""Writing reports out: month-end snapshot tables and one-off report exports."""

from __future__ import annotations

import calendar
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import as_date
from chitwise.functions.ranking import global_rank
from chitwise.operators.ledger import LEDGER_KEY, nets_between, nets_on
from chitwise.session import stored
from chitwise.sources.named_tables import create_table, replace_partitions, save_table
from chitwise.sources.tables import Tables

AT_ONCE = 4  # reports that are written side by side
REPORTS = ("area_outstanding", "area_collections")

EXPORT_COLUMNS = [
    ("area_id", "bigint"),
    ("area_name", "string"),
    ("running_bal", "decimal(38,2)"),
    ("others", "decimal(38,2)"),
    ("debit_others", "decimal(38,2)"),
    ("dividend", "decimal(38,4)"),
    ("amount", "decimal(38,4)"),
    ("late_fee_amt", "decimal(38,2)"),
    ("balance", "decimal(38,4)"),
    ("arrear", "decimal(38,4)"),
    ("added", "decimal(38,4)"),
    ("prev_bal", "decimal(38,4)"),
    ("paid", "decimal(38,2)"),
    ("running_bal_value", "decimal(38,2)"),
]


def month_ends(year: int) -> list[dt.date]:
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


def report_snapshots(t: Tables, table: str, folder: str, year: int = 2024, dates=None, rewrite: bool = False) -> DataFrame:
    """Write the outstanding report at each month-end of ``year`` (or at ``dates``) into the
    named table ``table``, one partition per ``report_date``.

    Each date is written on its own, so running a date again replaces its partition and
    leaves the others untouched.  A date that is there already is skipped unless ``rewrite``
    is true, so a job stopped midway resumes where it stopped.  Returns the table's rows for
    the requested dates.
    """
    from chitwise.plans.reports import area_outstanding

    wanted = [as_date(d) for d in dates] if dates else month_ends(year)

    def report(day: dt.date, nets: DataFrame | None = None) -> DataFrame:
        return area_outstanding(t, as_of=day, nets=nets).withColumn("report_date", F.lit(day))

    create_table(t.spark, table, report(wanted[0]).schema, folder, ["report_date"])
    there = {r[0] for r in t.spark.sql(f"SHOW PARTITIONS {table}").collect()}
    missing = [day for day in wanted if rewrite or f"report_date={day}" not in there]
    if missing:
        # The ledger is summed once for all dates.  With the sums of a key in one file, each
        # report shuffles one row per key.
        between = stored(nets_between(t.ledger_entries, missing).repartition(*LEDGER_KEY), "nets")
        # A report has many short stages; several at a time keep the executors busy.
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(lambda day: replace_partitions(table, report(day, nets_on(between, day))), missing))
    rows = t.spark.table(table).filter(F.col("report_date").isin(wanted))
    return rows.select("report_date", *[c for c in rows.columns if c != "report_date"])


def report_export(
    t: Tables,
    report: str,
    table: str,
    folder: str,
    **params,
) -> DataFrame:
    """Run ``report`` with ``params`` and let the named table ``table`` hold its rows, in
    report order, with the files below ``folder``.  The report name and any dates are checked
    before any data is read.  Returns the rows with a ``sort_rank`` (area name by code point,
    nulls first, then area id) and the union of both reports' columns."""
    from chitwise.plans import reports

    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")
    for key in ("as_of", "start", "end"):
        if key in params and params[key] is not None:
            try:
                params[key] = as_date(params[key])
            except ValueError as err:
                raise ValueError(f"malformed date for {key}: {params[key]!r}") from err
    for key in ("prized_rate", "unprized_rate"):
        if key in params:
            params[key] = Decimal(str(params[key]))
    df = getattr(reports, report)(t, **params)
    present = set(df.columns)
    cols = [
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name) for name, dtype in EXPORT_COLUMNS
    ]
    ranked = global_rank(
        # Ascending order puts nulls first; strings compare by code point.
        df.select(*cols), [F.col("area_name"), F.col("area_id")], "sort_rank"
    ).select("sort_rank", *[name for name, _ in EXPORT_COLUMNS])
    return save_table(ranked.orderBy("sort_rank"), table, folder)
