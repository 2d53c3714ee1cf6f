"""A 1-based rank over a total order, computed without moving all rows to one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.session import stored

LARGE_KEY = 100_000  # rows of one key that a task sorts and sums at most


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) so ranks are
    distinct and repeatable.  Rows are range-partitioned by the order, numbered inside
    each partition, and shifted by the row counts of the partitions before them; only
    those counts (one row per partition) are gathered in one place.  The partitioned rows
    are stored once, because the bounds of the partitions are sampled anew in every pass;
    so drop columns that are not needed first.
    """
    keys = [F.col(f"__o{i}") for i in range(len(order))]
    staged = df.select("*", *[c.alias(f"__o{i}") for i, c in enumerate(order)])
    ranged = stored(staged.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()), "ranked")
    within = Window.partitionBy("__part").orderBy(*keys)
    numbered = ranged.withColumn("__n", F.row_number().over(within))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.select(
        "__part",
        (F.sum("__c").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = numbered.join(offsets, "__part").withColumn(
        name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__n")).cast("bigint")
    )
    return out.drop("__part", "__n", "__off", *[f"__o{i}" for i in range(len(order))])


def running_total(
    df: DataFrame, keys: list[str], order: list[Column], value: str, name: str = "running"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` up to and
    including this one in ``order``; see ``running_totals``."""
    return running_totals(df, keys, order, {name: value})


def running_totals(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str]) -> DataFrame:
    """Add, for each name in ``values``, the sum of the column it stands for over the rows
    of the same ``keys`` up to and including this one in ``order`` (ascending column
    expressions forming a total order within each key; negate a numeric column to order it
    descending).

    A plain window partitioned by the keys would put every row of a key in one task;
    here rows are range-partitioned by (keys, order), so a key with a huge share of
    the rows spans several partitions.  Each partition sums its part of every key; a
    small table of those per-partition sums gives each part the total of the parts
    before it.  The partitioned rows are stored once, as the bounds of the partitions are
    sampled anew in every pass.
    """
    okeys = [F.col(k) for k in keys]
    ords = [c.alias(f"__r{i}") for i, c in enumerate(order)]
    ocols = [F.col(f"__r{i}") for i in range(len(order))]
    ranged = df.select("*", *ords).repartitionByRange(*okeys, *ocols)
    staged = stored(ranged.withColumn("__part", F.spark_partition_id()), "running")
    local = Window.partitionBy("__part", *keys).orderBy(*ocols).rowsBetween(Window.unboundedPreceding, 0)
    locals_ = {f"__local{i}": F.sum(value).over(local) for i, value in enumerate(values.values())}
    part_sums = staged.groupBy(*keys, "__part").agg(*[F.sum(value).alias(f"__ps{i}") for i, value in enumerate(values.values())])
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # Keys may be null (a group of their own), so match them null-safely.
    off = part_sums.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col("__part").alias("__p"),
        *[F.sum(f"__ps{i}").over(before).alias(f"__off{i}") for i in range(len(values))],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)] + [F.col("__part") == F.col("__p")]
    out = staged.withColumns(locals_).join(off, cond).withColumns(
        {name: F.coalesce(F.col(f"__off{i}"), F.lit(0)) + F.col(f"__local{i}") for i, name in enumerate(values)}
    )
    return out.drop("__part", "__p", *locals_, *[f"__off{i}" for i in range(len(values))], *[f"__k{i}" for i in range(len(keys))],
                    *[f"__r{i}" for i in range(len(order))])


def running_totals_in_place(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str], large: int = LARGE_KEY) -> DataFrame:
    """The same as ``running_totals`` with fewer moves, for rows that are long but cheap to
    read again.

    The rows of a key go to one task, once; only those of keys with more than ``large`` rows
    are spread over several tasks by ``running_totals``.
    """
    counts = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).count()
    spread = stored(counts.filter(F.col("count") > large).drop("count"), "large-keys")
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {name: F.sum(value).over(upto) for name, value in values.items()}
    if spread.isEmpty():
        return df.withColumns(sums)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    return df.join(spread, same, "left_anti").withColumns(sums).unionByName(running_totals(df.join(spread, same, "left_semi"), keys, order, values))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank", salts: int = 64
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (a total order) and number
    them 1..k in ``name``.

    Two phases: rows are first ranked within (group, salt) buckets, salt being a hash
    of the row, keeping only each bucket's first k; the final ranking then sees at
    most ``salts * k`` rows per group.  A group with a huge share of the rows is thus
    spread over ``salts`` tasks instead of one.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    pre = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(name, F.row_number().over(w2)).filter(F.col(name) <= k)
