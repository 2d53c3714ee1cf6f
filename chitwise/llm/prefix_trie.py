"""The trie of conversation prefixes: which conversations begin alike, how many continue
in which way, and how much text their common beginnings save.

The trie is built like a van Emde Boas layout.  A subtree of height 2h is cut at half its
depth: the first h turns of every sequence in it get a name, the upper trie stays as it is,
and the remaining turns form lower forests, each below the name it continues.  All subtrees
of one height are cut together, so the number of steps grows with the logarithm of the
longest conversation.  Totals go the other way: the total of each lower forest's top is
grafted onto the nodes of the upper trie above it, for heights 2, 4, 8 and so on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.functions.ranking import running_total
from chitwise.session import stored

CHUNK_BITS = 10  # at most 1,024 turns of a conversation are cut by one task
LIST_IDS = 4096  # conversation ids that are listed in one string
NAME = "decimal(38,0)"


def numbered_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", parts: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """``conv``, ``position`` from 1 and ``parts``, in the order of ``turn``, nulls first.

    Null parts become empty.  Turns with equal numbers go by their parts, in order.  Rows
    without a conversation are left out.  A long conversation is numbered by several tasks.
    """
    rows = conversations.filter(F.col(conv).isNotNull()).select(
        conv, turn, *[F.coalesce(F.col(p), F.lit("")).alias(p) for p in parts], F.lit(1).alias("__one")
    )
    placed = running_total(rows, [conv], [F.col(turn), *map(F.col, parts)], "__one", "position")
    return placed.select(conv, F.col("position").cast("long").alias("position"), *parts)


def _coded(turns: DataFrame, conv: str, text: str, parts: tuple[str, ...]) -> DataFrame:
    """Every turn with a number of 92 random bits for its position and parts.  Sums of these
    numbers name prefixes."""
    digest = F.sha2(F.to_json(F.struct("position", *parts)), 256)
    high, low = (F.conv(F.substring(digest, at, size), 16, 10).cast("decimal(28,0)") for at, size in ((1, 15), (16, 8)))
    return turns.select(
        F.col(conv).cast("long").alias("conv"),
        F.col("position").cast("long").alias("depth"),
        (high * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(28,0)").alias("code"),
        F.char_length(text).cast("long").alias("chars"),
        F.shiftright(F.col("position").cast("long") - 1, CHUNK_BITS).alias("chunk"),
    )


def _named(coded: DataFrame, longest: int) -> DataFrame:
    """Every turn with the node it leads to (``node``) and the one it comes from (``top``)."""
    # Names of what precedes each chunk; only conversations of several chunks have any.
    sums = coded.groupBy("conv", "chunk").agg(F.sum("code").cast(NAME).alias("sum"))
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.sum("sum").over(earlier).cast(NAME)).filter("before is not null").drop("sum")
    rows = coded.repartition("conv", "chunk").join(before, ["conv", "chunk"], "left")
    rows = rows.withColumn("top", F.coalesce("before", F.lit(0).cast(NAME)))
    for level in reversed(range(min(CHUNK_BITS, (longest - 1).bit_length()))):
        lower = F.shiftright(F.col("depth") - 1, level) % 2 == 1
        subtree = Window.partitionBy("conv", "chunk", F.shiftright(F.col("depth") - 1, level + 1))
        cut = F.sum(F.when(~lower, F.col("code"))).over(subtree)
        rows = rows.withColumn("top", F.when(lower, F.col("top") + cut).otherwise(F.col("top")).cast(NAME))
    return rows.select("conv", "depth", "chars", "top", (F.col("top") + F.col("code")).cast(NAME).alias("node"))


def _grafted(nodes: DataFrame, steps: DataFrame, longest: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node below the root, over its subtree.

    ``conv`` is a conversation that passes through a node; its steps lead to the nodes above.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("conv").alias("conv")]
    known = nodes.select("node", "depth", "conv", "leaves", "saved")
    for level in range(longest.bit_length()):
        tops = known.filter(F.shiftright("depth", level) % 2 == 1).filter(F.col("depth") % (1 << level) == 0)
        tops = tops.groupBy("node").agg(*sums, F.first("depth").alias("depth"))
        tops = tops.select("conv", (F.shiftright("depth", level) - 1).alias("block"), "leaves", "saved")
        upper = steps.select("conv", "depth", "node", F.shiftright("depth", level).alias("block")).filter("block % 2 = 0")
        raised = upper.join(tops, ["conv", "block"]).groupBy("node", "depth").agg(*sums)
        known = known.union(stored(raised.select("node", "depth", "conv", "leaves", "saved"), "grafted"))
    return known.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _list_digests(ends: DataFrame) -> DataFrame:
    """For every node the SHA-256 of the ids of the conversations that end there, ascending
    and joined by commas.  The ids travel in strings of bounded length, and a task holds one
    batch of these at a time, however many conversations end at one node."""
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))
    lists = ends.groupBy("node", F.floor(F.col("conv") / LIST_IDS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            names = pa.array([name for name, _ in done], pa.decimal128(38, 0))
            return pa.RecordBatch.from_arrays([names, pa.array([sha.hexdigest() for _, sha in done], pa.string())], ["node", "ends_sha256"])

        open_: list = []
        for batch in batches:
            for node, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if open_ and open_[-1][0] == node:
                    open_[-1][1].update(b"," + listed.encode())
                else:
                    open_.append((node, hashlib.sha256(listed.encode())))
            yield rows(open_[:-1])
            open_ = open_[-1:]
        yield rows(open_)

    ordered = lists.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return ordered.mapInArrow(digests, f"node {NAME}, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, conv: str = "conv_id", text: str = "text", parts: tuple[str, ...] = ("role", "text")
) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has a row per turn with its ``position``, from 1 and without gaps, as
    ``numbered_turns`` gives it; turns are equal if all ``parts`` are.  ``members`` may name
    more conversations, which have no turns.  Columns: ``conv_id``, the smallest conversation
    that begins so; ``depth`` in turns; ``parent_conv_id``, that of the beginning one turn
    shorter; ``n_convs``; ``n_children``; ``n_leaves`` in the subtree; ``saved_tokens``, the
    characters that are stored once instead of for every conversation of the subtree; and
    ``ends_sha256``, the checksum of the ids of the conversations that end there.

    Ids are whole numbers; rows without one are left out.  Other columns are not read.
    Without any conversation there is no row.
    """
    coded = stored(_coded(turns.filter(F.col(conv).isNotNull()), conv, text, parts), "coded-turns")
    longest = coded.agg(F.max("depth")).first()[0] or 0
    steps = stored(_named(coded, longest), "trie-steps")

    root = F.lit(0).cast(NAME)
    every = steps.select("conv", "depth", "node")
    if members is not None:
        named = members.filter(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"))
        every = every.union(named.select("conv", F.lit(0).cast("long"), root))
    ends = stored(every.groupBy("conv").agg(F.max_by("node", "depth").alias("node")), "trie-ends")

    distinct = steps.groupBy("node", "top", "depth", "chars").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    distinct = stored(distinct, "trie-nodes")
    children = distinct.groupBy(F.col("top").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = distinct.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")})
    nodes = stored(nodes, "trie-nodes")

    below = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    ).first()
    columns = ["node", "top", "depth", "conv", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    top = top.withColumns({"node": root, "top": F.lit(None).cast(NAME), "depth": F.lit(0).cast("long"), "n_children": F.lit(below[0])})
    top = top.withColumns({"n_leaves": F.lit(below[1] or 1), "saved_tokens": F.lit(below[2] or 0).cast("long")}).select(columns)
    trie = nodes.join(_grafted(nodes, steps, longest), "node").select(columns).union(top)

    parents = nodes.select(F.col("node").alias("top"), F.col("conv").alias("parent_conv_id"))
    parents = parents.union(top.select("node", "conv"))
    listed = trie.join(_list_digests(ends), "node", "left").join(parents, "top", "left")
    return listed.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
