"""Column expressions shared by the operators: keys, shares, money rounding, dates, text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ticket key of the raw tables that carry it as (groupid, tktno, tkt_suffix).
TICKET_KEY = ("groupid", "tktno", "tkt_suffix")
# Output names of the ticket key.
KEY_OUT = ("group_id", "ticket_no", "ticket_suffix")

# group_id of a member-level ledger entry, not tied to any ticket.
MEMBER_LEVEL_GROUP = -1


def money(scale: int = 4) -> T.DecimalType:
    """Wide decimal used for report totals."""
    return T.DecimalType(38, scale)


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Parse a report date given as ``YYYY-MM-DD`` text or a date; ``None`` stays ``None``."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def day_end(value: str | dt.date) -> Column:
    """Exclusive upper bound covering the whole day: midnight after ``value``.

    ``ts < day_end(d)`` means "on or before d, any time that day" and stays a plain
    range predicate that parquet statistics can prune on.
    """
    nxt = as_date(value) + dt.timedelta(days=1)
    return F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_start(value: str | dt.date) -> Column:
    return F.lit(f"{as_date(value).isoformat()} 00:00:00").cast("timestamp_ntz")


def flag(c: str | Column) -> Column:
    """Filter test for a 0/1 flag: ``flag = 1``.  Kept a plain comparison so parquet
    scans can skip row groups on it; a null flag fails the filter."""
    col = F.col(c) if isinstance(c, str) else c
    return col == 1


def unset(c: str | Column) -> Column:
    """Filter test for a flag that is not set (0 or null), still pushable to scans."""
    col = F.col(c) if isinstance(c, str) else c
    return (col != 1) | col.isNull()


def flag_out(c: str | Column) -> Column:
    """A 0/1 flag as an output boolean, null read as not set."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == 1, F.lit(False))


def share(amount: Column, pct: Column) -> Column:
    """Prorate an amount to a ticket held at ``pct`` percent: ``amount * pct / 100``.

    The result is exact: both inputs carry two decimals, so six decimals suffice.
    """
    return (amount.cast("decimal(20,2)") * pct.cast("decimal(5,2)") / F.lit(100)).cast(
        "decimal(28,6)"
    )


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``round(numerator / denominator, digits)`` rounded half away from zero, exactly.

    The numerator is a decimal of scale at most 12 and the denominator a positive whole
    number.  The quotient is never formed with a limited scale: the rounding is done on
    integers (``floor((2 * |n| * 10^digits + d) / (2 * d))``), so values exactly on a
    rounding boundary round the same way as with unlimited precision.
    A null or non-positive denominator gives null.
    """
    scale = 12
    n_units = (numerator.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")
    d_units = denominator.cast("decimal(38,0)") * F.lit(10**scale)
    num = F.abs(n_units) * F.lit(2 * 10**digits) + d_units
    den = d_units * F.lit(2)
    # Floor division on whole decimals without a rounded quotient: the remainder is
    # exact, and (num - rem) / den divides evenly.
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(n_units < 0, -q).otherwise(q)
    result = (signed.cast("decimal(38,0)") / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(denominator > 0, result)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff(
        "DAY", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    ).cast("int")


def leading_number(text: Column) -> Column:
    """The whole number formed by the digits at the start of ``text`` after leading
    spaces; 0 when it does not start with a digit (``'G7'`` gives 0, ``' 45 / b'`` 45)."""
    digits = F.regexp_extract(text, r"^\s*([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def ticket_label(tktno: Column, suffix: Column, pct: Column, long_label: bool = True) -> Column:
    """``'7 - A / 50.00%'`` when ``long_label``, else the bare ticket number.

    ``concat`` keeps SQL's rule that a null part makes the whole label null.
    """
    if not long_label:
        return tktno.cast("string")
    pct_text = pct.cast("decimal(5,2)").cast("string")
    return F.concat(tktno.cast("string"), F.lit(" - "), suffix, F.lit(" / "), pct_text, F.lit("%"))


def phone_key(phone: Column) -> Column:
    """Digits of a phone number, the last 10 when longer; null below 8 digits."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    n = F.length(digits)
    key = F.when(n > 10, F.substring(digits, -10, 10)).otherwise(digits)
    return F.when(n >= 8, key)
