"""Looking up one value per row in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar_lookup(rows: DataFrame, other: DataFrame, keys: dict[str, str], column: str, name: str) -> DataFrame:
    """Add ``name``: the value of ``column`` in the row of ``other`` whose columns equal those
    of ``rows`` (``keys`` maps names there to names here); null where no row does.

    The job stops with an error if a row that is looked up has several counterparts, even
    with equal values, as an SQL scalar subquery does.  Spark runs such a subquery as a nested
    loop over a broadcast of the whole other table.  This is one aggregate and one equi-join.
    """
    found = other.groupBy(*[F.col(there).alias(f"__key{i}") for i, there in enumerate(keys)]).agg(
        F.first(column).alias("__value"), F.count("*").alias("__rows")
    )
    match = [F.col(here) == F.col(f"__key{i}") for i, here in enumerate(keys.values())]
    several = F.raise_error(F.lit(f"more than one row for a value of {column}")).cast(other.schema[column].dataType)
    joined = rows.join(found, match, "left")
    return joined.withColumn(name, F.when(F.col("__rows") > 1, several).otherwise(F.col("__value"))).drop(
        "__value", "__rows", *[f"__key{i}" for i in range(len(keys))]
    )
