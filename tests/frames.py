"""Small literal tables with the declared schemas, for hand-computed cases.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chitwise.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s declared schema; columns a row omits are null,
    except flags ``is_active`` (1) which default to set."""
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        row = {}
        for f in schema.fields:
            if f.name in r:
                row[f.name] = r[f.name]
            elif f.name == "is_active":
                row[f.name] = 1
            else:
                row[f.name] = None
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(x) -> Decimal:
    return Decimal(str(x))
