"""Approximate search for the largest inner products through a tiny projected index.

Vectors are projected to a few dimensions with normally distributed, hence 2-stable,
weights, so a projected distance tells the true one up to a chi-square factor.  A kd-tree
over the projections yields candidates by growing projected distance; each is verified on
the original vectors, until a chi-square test says that a better one is unlikely to follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.llm.vectors import matrix, usable_vectors
from chitwise.session import stored

PROJECTED = 8  # even, for the closed form of the chi-square distribution
LEAF = 64
BLOCK, QUERY_BLOCK = 16_384, 8_192
TOGETHER = 256  # queries whose products with a block are held at a time


class ProjectedTree:
    """The leaves of a kd-tree: which points each holds, and the box around them."""

    def __init__(self, points: np.ndarray) -> None:
        self.leaves, todo = [], [np.arange(len(points))]
        while todo:
            inside = todo.pop()
            if len(inside) <= LEAF:
                self.leaves.append(inside)
                continue
            own = points[inside]
            widest = np.argmax(np.ptp(own, axis=0))
            order = np.argpartition(own[:, widest], len(inside) // 2)
            todo += [inside[order[: len(inside) // 2]], inside[order[len(inside) // 2 :]]]
        self.low = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """The squared distance of every leaf (column) from every point (row)."""
        total = np.zeros((len(points), len(self.leaves)))
        for low, high, place in zip(self.low.T, self.high.T, points.T):
            total += np.maximum(np.maximum(low - place[:, None], place[:, None] - high), 0) ** 2
        return total


def chance_beyond(ratio: np.ndarray) -> np.ndarray:
    """The chance that a chi-square variable of PROJECTED degrees exceeds ``ratio``."""
    half = np.minimum(ratio / 2, 700.0)  # beyond that the chance is 0 in double precision
    term = total = np.ones_like(half)
    for i in range(1, PROJECTED // 2):
        term = term * half / i
        total = total + term
    return np.exp(-half) * total


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int, miss: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(query, id, product)`` for up to ``k`` vectors of this block per query.

    The leaves nearest to a query give a first score to beat.  With it the chi-square test
    tells which other leaves can hold a better vector, and each leaf is then verified for
    all queries that need it at once.
    """
    weights = np.random.default_rng(8).standard_normal((vectors.shape[1] + 1, PROJECTED))
    # One more component brings all vectors to the greatest length; then the largest
    # product is the smallest distance.
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    tree = ProjectedTree(vectors @ weights[:-1] + rest[:, None] * weights[-1])
    first = min(len(tree.leaves), -(-4 * (k + 1) // LEAF) + 2)
    rounding = 1e-9 * longest**2
    for at in range(0, len(queries), TOGETHER):
        asked, asked_ids = queries[at : at + TOGETHER], query_ids[at : at + TOGETHER]
        distance = tree.distances(asked @ weights[:-1])
        near = np.zeros(distance.shape, bool)
        np.put_along_axis(near, np.argpartition(distance, first - 1, axis=1)[:, :first], True, axis=1)
        product = np.full((len(asked), len(vectors)), -np.inf)

        def verify(wanted: np.ndarray) -> None:
            for leaf, inside in enumerate(tree.leaves):
                who = np.flatnonzero(wanted[:, leaf])
                if len(who):
                    found = asked[who] @ vectors[inside].T
                    found[asked_ids[who][:, None] == ids[inside]] = -np.inf
                    product[np.ix_(who, inside)] = found

        def to_beat() -> np.ndarray:
            return np.partition(product, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(asked), -np.inf)

        verify(near)
        reach = np.maximum((asked**2).sum(axis=1) + longest**2 - 2 * to_beat(), 1e-12)
        verify(~near & (chance_beyond(distance / reach[:, None]) > miss))
        who, which = np.nonzero((product >= to_beat()[:, None] - rounding) & (product > -np.inf))
        # Summed row by row, so that equal vectors have equal products.
        score = (asked[who] * vectors[which]).sum(axis=1)
        order = np.lexsort((ids[which], -score, who))
        who, which, score = who[order], which[order], score[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < k
        yield asked_ids[who[best]], ids[which[best]], score[best]


def largest_products(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20, miss: float = 0.02) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` rows found with the
    largest inner product, in double precision; ties go to the smaller id.

    A row is no neighbour of the query with its own key.  Vectors that are null, zero, of
    another length, or hold null or non-finite components take no part.  ``miss`` is the
    chance of overlooking a better vector at which the search in a block stops.

    Every block of rows meets every block of queries in a task of bounded size, and each
    row is indexed; a block sends at most ``k`` rows per query on.
    """
    data = stored(usable_vectors(rows, key, vector), "vectors")
    asked = stored(usable_vectors(queries, key, vector), "queries")
    longest = data.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)))).first()[0] or 0.0
    blocks, query_blocks = -(-data.count() // BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        numbered = frame.withColumn(own, F.monotonically_increasing_id() % count)
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(queries):
            ids, query_ids = block.column("id").to_numpy(), queries.column("id").to_numpy()
            found += search_block(ids, matrix(block.column("vector")), query_ids, matrix(queries.column("vector")), longest, k, miss)
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "id", "score"])

    left = dealt(data, "block", blocks, "part", query_blocks).groupBy("block", "part")
    right = dealt(asked, "part", query_blocks, "block", blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
