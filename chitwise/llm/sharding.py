"""Cut a corpus into shards that all have the mixture of its sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.session import stored

ROWS_PER_BIN = 50_000


def _place_in_order(rows: DataFrame, groups: list[str], key: str, bins: int, name: str) -> DataFrame:
    """Add ``name``: the 0-based place of each row of a group in the order of ``key``, a
    number from 0 to 1, and ``name_total``: the rows of its group.

    Rows are numbered inside bins of the key's own value, and the counts of the bins
    before are added, so no group is sorted in one task.
    """
    binned = rows.withColumn("__bin", F.least(F.floor(F.col(key) * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*groups, "__bin").agg(F.count("*").alias("__n"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col("__bin").alias("__at"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(whole).alias(f"{name}_total"),
    )
    within = Window.partitionBy(*groups, "__bin").orderBy(key, "__tie")
    numbered = binned.withColumn("__place", F.row_number().over(within) - 1)
    match = F.col("__bin") == F.col("__at")
    for g in groups:
        match = match & F.col(g).eqNullSafe(F.col(f"__{g}"))
    return (
        numbered.join(offsets, match)
        .withColumn(name, (F.col("__before") + F.col("__place")).cast("long"))
        .drop("__bin", "__at", "__before", "__place", *[f"__{g}" for g in groups])
    )


def interleaved_shards(rows: DataFrame, source: str | Column, shards: int, seed: int = 17) -> DataFrame:
    """Deal every row to one of ``shards`` shards so that each holds the sources in the
    proportions of the whole, and shard sizes differ by one row at most.

    The rows of a source are shuffled by the seed and ranked; a row's fractional rank is
    (rank + part) / rows of the source, the part from 0 to 1 being the source's own, so that
    many sources of one row spread too.  Ordering all rows by it interleaves the sources in
    proportion, and the order is cut into equal parts.  Added columns: ``shard`` and
    ``slot``, the row's place in its shard from 0 without gaps.

    Null sources are one source.  Repeated rows are dealt like any others.  Other
    columns are kept, so pass only those to be carried along; earlier columns of the
    added names are replaced.  The shuffled order is
    stored once, below the checkpoint folder; it repeats for the same seed and files.
    """
    source = F.col(source) if isinstance(source, str) else source
    dealt = stored(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("__row"), source.alias("__source"), F.rand(seed).alias("__key"), F.rand(seed + 1).alias("__tie")
        ),
        "shuffled",
    )
    total = dealt.count()
    bins = max(shards, -(-total // ROWS_PER_BIN))
    ranked = _place_in_order(dealt, ["__source"], "__key", bins, "__rank")
    part = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 30)) / float(1 << 30)
    ranked = stored(
        ranked.withColumn("__part", part).select("__row", "__tie", F.lit(0).alias("__all"), ((F.col("__rank") + F.col("__part")) / F.col("__rank_total")).alias("__key")),
        "interleaved",
    )
    placed = _place_in_order(ranked, ["__all"], "__key", bins, "__position")
    # Shard s takes the positions from ceil(s * total / shards) on.
    shard = F.expr(f"cast((__position * {shards}L) div {max(total, 1)}L as int)")
    first = F.expr(f"((shard * {total}L) + {shards - 1}L) div {shards}L")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", (F.col("__position") - first).cast("long"))
        .select("__row.*", "shard", "slot")
    )
