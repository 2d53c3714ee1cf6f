"""Near-duplicate vectors by small-world graphs, one per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.components import connected_components
from chitwise.llm.small_world import BATCH, SmallWorld
from chitwise.llm.vectors import matrix, usable_vectors
from chitwise.session import stored

SHARDS = 6  # at least
SHARD_ROWS, QUERY_ROWS = 50_000, 200_000  # at most in one task
AUDITED = 64


def linked(graph: SmallWorld, queries: np.ndarray, threshold: float, recall: float = 0.99, beam: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of at least ``threshold``.

    The beam is widened for all queries until an audited part of them finds the share
    ``recall`` of its true links, and for a query as long as its whole beam is linked.  What
    would need a beam of a sixteenth of the graph is compared with all of its vectors.
    As few or no queries may have a link here, the same is asked of some of the graph's own
    vectors, moved about as far as a link allows."""
    size = len(graph.vectors)
    own = graph.vectors[np.linspace(0, size - 1, min(AUDITED, size)).astype(int)]
    shift = np.random.default_rng(5).standard_normal(own.shape).astype(own.dtype)
    moved = own + (1 - threshold**2) ** 0.5 * shift / np.linalg.norm(shift, axis=1, keepdims=True)
    moved = (moved / np.linalg.norm(moved, axis=1, keepdims=True)).astype(own.dtype)
    widest = size // 16  # a wider beam costs more than comparing with every vector
    for audited in (queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)], moved):
        truth = (audited @ graph.vectors.T >= threshold).sum(axis=1)
        while beam <= widest:
            # Queries with more links than the beam holds are widened one by one below.
            few = truth < beam
            if (graph.search(audited[few], beam)[1] >= threshold).sum() >= recall * truth[few].sum():
                break
            beam *= 2
    pairs = []
    todo = np.arange(len(queries))
    while len(todo):
        wider = [todo[:0]]
        step = max(1, min(BATCH, (1 << 21) // beam))
        for at in range(0, len(todo), step):
            part = todo[at : at + step]
            if beam > widest:
                row, column = np.nonzero(queries[part] @ graph.vectors.T >= threshold)
                pairs.append((part[row], column))
                continue
            nodes, alike = graph.search(queries[part], beam)
            full = alike[:, -1] >= threshold
            row, column = np.nonzero((alike >= threshold) & ~full[:, None])
            pairs.append((part[row], nodes[row, column]))
            wider.append(part[full])
        todo, beam = np.concatenate(wider), 4 * beam
    return tuple(np.concatenate(side) for side in zip(*pairs))


def near_duplicate_vectors(rows: DataFrame, key: str, vector: str, threshold: float = 0.95) -> DataFrame:
    """One row per row of the table: the key, ``n_links``, how many other vectors have a
    cosine of ``threshold`` or more to it, ``component_id``, the smallest key reachable by
    links, and ``kept``, true where that is its own.

    Equal vectors are searched once.  Every shard of vectors gets a graph and every vector
    asks every shard; links are verified in double precision.  Vectors that are null, zero,
    of another length, or hold null or non-finite components have no links.  A repeated
    key is one vector; a row without a key is its own component, which is null.
    """
    each = stored(usable_vectors(rows, key, vector), "vectors")
    each = each.withColumn("vector", F.transform("vector", lambda x: x + 0.0))  # -0.0 equals 0.0
    distinct = each.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct")
    count = distinct.count()
    shards, parts = max(SHARDS, -(-count // SHARD_ROWS)), -(-count // QUERY_ROWS) or 1

    def dealt(own: str, n: int, other: str, others: int) -> DataFrame:
        numbered = distinct.select("node", "vector", (F.monotonically_increasing_id() % n).alias(own))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(shard) and len(queries):
            units = [matrix(t.column("vector")) for t in (shard, queries)]
            units = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in units]
            graph = SmallWorld(units[0].astype(np.float32))
            # Single precision finds, double precision decides.
            i, j = linked(graph, units[1].astype(np.float32), threshold - 1e-5)
            true = np.einsum("nd,nd->n", units[1][i], units[0][j]) >= threshold
            a, b = queries.column("node").to_numpy()[i[true]], shard.column("node").to_numpy()[j[true]]
        apart = a != b
        return pa.table({"a": np.minimum(a, b)[apart], "b": np.maximum(a, b)[apart]})

    left = dealt("shard", shards, "part", parts).groupBy("shard", "part")
    right = dealt("part", parts, "shard", shards).groupBy("shard", "part")
    links = stored(left.cogroup(right).applyInArrow(search, "a long, b long").distinct(), "links")

    copies = distinct.select("node", "copies")
    both = links.union(links.select("b", "a"))
    others = both.join(copies.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    found = (
        distinct.join(others, "node", "left").join(connected_components(links, "a", "b"), "node", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    placed = each.join(found, "vector").select(F.col("id").alias("__id"), "n_links", "component_id")
    out = rows.select(F.col(key).cast("long").alias(key)).join(placed, F.col(key) == F.col("__id"), "left")
    out = out.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
