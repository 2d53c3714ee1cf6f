"""Near-duplicate texts by weighted minhash over TF-IDF shingles.

1. The document frequency of shingles is counted over all texts, in a table of fixed size.
2. Improved consistent weighted sampling draws SAMPLES shingles from each text, so that two
   texts draw the same one with a chance equal to their weighted Jaccard similarity.
3. Texts that agree on all samples of a band are candidates.
4. Candidates are verified by their exact weighted Jaccard similarity, and linked texts
   form a class with all that they are linked to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.components import connected_components
from chitwise.llm.textbytes import MOST_ROWS, find_words, mix, shingles, slices, text_bytes, text_offsets
from chitwise.session import settings, stored

BANDS, BAND_ROWS = 20, 5
SAMPLES = BANDS * BAND_ROWS
RUN_BYTES = 2 << 20  # of text that is compared at a time
BLOCK_BYTES = 1 << 20  # of a large bucket; a task compares two blocks
BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}  # whole texts would fill large ones
FREQUENCY_BITS = 16  # size of the table of document frequencies
LEVELS, STEPS = 96, 8  # weights are rounded to STEPS levels per factor e
VARIATES = 1 << 14
IDF_SHARE = 0.25  # how much more a rare shingle weighs than one in every text


def _features(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, 48-bit hash, and how often it occurs."""
    code, doc = shingles(find_words(data, offsets), size)
    both = np.sort(doc.astype(np.uint64) << np.uint64(48) | code >> np.uint64(16))
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]]) if len(both) else np.zeros(0, np.int64)
    kept = both[first]
    return (kept >> np.uint64(48)).astype(np.int64), kept & np.uint64((1 << 48) - 1), np.diff(np.r_[first, len(both)])


def shingle_weights(docs: DataFrame, text: str = "text", size: int = 5) -> np.ndarray:
    """How much a shingle weighs per occurrence, by the top bits of its hash.

    Document frequencies are counted over all texts in a table of 2**FREQUENCY_BITS cells
    (a count-mean-min sketch): a cell's surplus over the median is the frequency of what is
    common there.  Rare shingles weigh 1 + IDF_SHARE, one that is in every text weighs 1.
    The range is kept narrow so that the common parts of a large group of near copies
    still count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, _, data, offsets in slices(batch.column(0)):
                code = _features(data, offsets, size)[1]
                cells += np.bincount((code >> np.uint64(48 - FREQUENCY_BITS)).astype(np.int64), minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[texts, cells[used]])], names=["cell", "n"])

    rows = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(1 << FREQUENCY_BITS)
    counted = rows[rows["cell"] >= 0]
    cells[counted["cell"]] = counted["n"]
    texts = max(int(rows["n"][rows["cell"] == -1].sum()), 1)
    usual = np.median(cells)
    noise = 1 + 4 * np.sqrt(usual)
    idf = np.log((texts + noise) / np.clip(cells - usual, noise, texts + noise))
    return 1 + IDF_SHARE * idf / max(np.log((texts + noise) / noise), 1e-9)


def _weighted(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, 48-bit hash, and weight."""
    doc, code, times = _features(data, offsets, size)
    return doc, code, times * weights[(code >> np.uint64(48 - FREQUENCY_BITS)).astype(np.int64)]


@lru_cache(1)
def _draws() -> np.ndarray:
    """For each weight level and set of random variates, where the sampling function
    ranks a shingle (smaller wins).  Equal ranks across levels mean the same draw."""
    rng = np.random.default_rng(20)
    spread, chance, shift = rng.gamma(2, 1, VARIATES), rng.gamma(2, 1, VARIATES), rng.random(VARIATES)
    value, rank = np.empty((LEVELS, VARIATES)), np.empty((LEVELS, VARIATES), np.uint32)
    for level, row in enumerate(value):  # one at a time, as a worker keeps the memory that it once used
        log_y = spread * (np.floor(level / STEPS / spread + shift) - shift)
        row[:] = (np.log(chance) - log_y - spread).round(9)
    ordered = np.unique(value)
    for row, ranks in zip(value, rank):
        ranks[:] = np.searchsorted(ordered, row)
    return rank.reshape(-1)


def band_keys(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """For each text a key per band; a text without words has zeros."""
    doc, code, weight = _weighted(data, offsets, weights, size)
    out = np.zeros((len(offsets) - 1, BANDS), np.uint64)
    if not len(code):
        return out
    row = np.minimum(np.rint(STEPS * np.log(weight)), LEVELS - 1).astype(np.int64) * VARIATES
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    factors = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    spread, draws, tail = mix(code), _draws(), np.uint64((1 << 40) - 1)
    keys = np.zeros((BANDS, len(first)), np.uint64)
    for i, factor in enumerate(factors):
        own = spread * factor
        own ^= own >> np.uint64(31)
        drawn = draws[row + (own >> np.uint64(50)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | own & tail
        least = np.minimum.reduceat(drawn, first)
        band = i // BAND_ROWS
        keys[band] = mix(keys[band] + least + np.uint64(i))
    out[doc[first]] = keys.T
    return out


def similarity(one: pa.Array, other: pa.Array, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of the texts side by side in two columns.

    Pairs are taken in runs of about RUN_BYTES of text, so memory does not follow the batch.
    """
    out = np.zeros(len(one))
    ends = np.cumsum(np.diff(text_offsets(one)) + np.diff(text_offsets(other)))
    at = 0
    while at < len(out):
        done = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, done + RUN_BYTES, "right"))), at + MOST_ROWS)
        (doc, code, weight), (doc_b, code_b, weight_b) = (_weighted(*text_bytes(c.slice(at, to - at)), weights, size) for c in (one, other))
        top = np.uint64(48)
        _, i, j = np.intersect1d(doc.astype(np.uint64) << top | code, doc_b.astype(np.uint64) << top | code_b, assume_unique=True, return_indices=True)
        shared = np.bincount(doc[i], np.minimum(weight[i], weight_b[j]), to - at)
        whole = np.bincount(doc, weight, to - at) + np.bincount(doc_b, weight_b, to - at)
        out[at:to] = shared / np.maximum(whole - shared, 1e-12)
        at = to
    return out


def joining_links(nodes: np.ndarray, classes: np.ndarray, blocks: np.ndarray, texts: pa.Array, weights: np.ndarray, threshold: float, size: int) -> tuple[list[int], list[int]]:
    """Links that join the classes of these texts: fewer than there are classes, but enough
    to connect all that similar texts connect.

    With two blocks only texts of different ones are compared.  A text is compared at once
    with all later ones that are still in another class and not too different in weight.
    """
    parts = [(first, *_weighted(data, offsets, weights, size)) for first, _, data, offsets in slices(texts)]
    doc = np.concatenate([first + doc for first, doc, _, _ in parts])
    word = np.unique(np.concatenate([code for _, _, code, _ in parts]), return_inverse=True)[1]
    weight = np.concatenate([w for *_, w in parts])
    begin = np.searchsorted(doc, np.arange(len(nodes) + 1))
    count, mass = np.diff(begin), np.bincount(doc, weight, len(nodes))
    own, label = np.zeros(word.max(initial=0) + 1), np.unique(classes, return_inverse=True)[1]
    across, links = blocks.min() < blocks.max(), ([], [])
    for i in range(len(nodes) - 1):
        wanted = (label[i + 1 :] != label[i]) & (np.minimum(mass[i + 1 :], mass[i]) >= threshold * np.maximum(mass[i + 1 :], mass[i]) - 1e-9)
        if across:
            wanted &= blocks[i + 1 :] != blocks[i]
        others = i + 1 + np.flatnonzero(wanted)
        if not len(others):
            continue
        mine = slice(begin[i], begin[i + 1])
        own[word[mine]] = weight[mine]
        start = np.cumsum(count[others]) - count[others]
        at = np.repeat(begin[others] - start, count[others]) + np.arange(count[others].sum())
        shared = np.add.reduceat(np.minimum(own[word[at]], weight[at]), start)
        own[word[mine]] = 0
        for j in others[shared >= threshold * (mass[i] + mass[others] - shared)]:
            if label[j] != label[i]:
                links[0].append(min(nodes[i], nodes[j]))
                links[1].append(max(nodes[i], nodes[j]))
                label[label == label[j]] = label[i]
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document: the key, ``class_id``, the smallest key of its class, and
    ``kept``, true for one row of each class.

    Documents are in one class if their texts are equal or linked, directly or through
    others, by a weighted Jaccard similarity of ``size``-word shingles of ``threshold`` or
    more.  A text with fewer words is one shingle.  Equal texts are handled once.  Null
    texts are never duplicates; empty ones equal each other.  Keys may repeat; null keys
    come last in a class.  Texts are told apart by a 64-bit hash.

    The members of a bucket are first compared with two of them, then, as long as that
    finds links, with the one that has most links, and at last with all that are still in
    another class.  So a group of copies costs a few pairs each, and links that could join
    two classes are not left out.
    """
    with settings(docs.sparkSession, BATCHES):
        return _classes(docs, key, text, threshold, size)


def _classes(docs: DataFrame, key: str, text: str, threshold: float, size: int) -> DataFrame:
    weights = shingle_weights(docs, text, size)
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("node"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = batch.column("text")
            keys = np.concatenate([band_keys(data, offsets, weights, size) for _, _, data, offsets in slices(texts)])
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            bands = pa.compute.if_else(pa.array(keys.any(axis=1)), bands, None)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("node"), texts.is_null(), bands], names=["doc", "node", "missing", "bands"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        nodes, classes, blocks = (group.column(c).to_numpy() for c in ("node", "component", "block"))
        texts = group.column("text").combine_chunks()
        a, b = joining_links(nodes, classes, blocks, texts, weights, threshold, size)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    kind = docs.schema[key].dataType.simpleString()
    sketched = stored(rows.mapInArrow(sketch, f"doc {kind}, node long, missing boolean, bands array<bigint>"), "sketches")
    distinct = sketched.filter("bands is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    buckets = distinct.select("node", F.posexplode("bands").alias("band", "bucket"))
    ends = buckets.groupBy("band", "bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    shared = stored(buckets.join(ends, ["band", "bucket"]), "buckets")
    wanted = shared.select("node").distinct()
    texts = stored(rows.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), "candidates")
    hubs = shared.select("node", F.explode(F.array("low", "high")).alias("hub"))
    tested = stored(_pairs(hubs, "node", "hub"), "pairs")
    links = new = stored(_verified(tested, texts, weights, threshold, size), "links")
    members, classes = shared.select("band", "bucket", "node"), None
    while classes is None or new.count():
        classes = connected_components(links, "a", "b")
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        placed = members.join(classes, "node", "left").join(degree, "node", "left")
        placed = placed.withColumns({"component": F.coalesce("component", "node"), "degree": F.coalesce("degree", F.lit(0))})
        best = F.max(F.struct("degree", "node", "component"))
        heads = placed.groupBy("band", "bucket").agg(best.alias("head"), F.min("component").alias("p"), F.max("component").alias("q"))
        open_ = stored(placed.join(heads.filter("p < q").drop("p", "q"), ["band", "bucket"]), "open")
        pairs = _pairs(open_.filter("component <> head.component").select("node", F.col("head.node").alias("hub")), "node", "hub")
        fresh = stored(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        new = stored(_verified(fresh, texts, weights, threshold, size), "links")
        tested, links = tested.union(fresh), links.union(new)

    # What shares a bucket but no class by now is compared inside tasks.  A bucket is cut into
    # blocks of bounded size, every two of which meet in a task; only joining links come back.
    left = open_.select("band", "bucket", "node", "component")
    sizes = left.join(texts.select("node", F.octet_length("text").alias("size")), "node").groupBy("band", "bucket").agg(F.sum("size").alias("size"))
    cut = sizes.select("band", "bucket", F.ceil((F.col("size") + 1) / BLOCK_BYTES).cast("int").alias("blocks"))
    dealt = left.join(cut, ["band", "bucket"]).withColumn("block", F.pmod(F.hash("node"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "blocks")
    # The work follows pairs, not bytes, so small partitions must not be merged.
    tasks, meeting = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["band", "bucket", "one", "two"]
    new = stored(met.join(texts, "node").repartition(tasks, *meeting).groupBy(*meeting).applyInArrow(compare, "a long, b long"), "links")
    classes = connected_components(links.union(new), "a", "b")

    grouped = sketched.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.filter("not missing").groupBy("component").agg(F.min("doc").alias("class_id"))
    named = grouped.join(lowest, "component", "left")
    return named.select(
        F.col("doc").alias(key),
        F.when(F.col("missing"), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("class_id")))


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """The distinct pairs of two columns, smaller first, without a row's pair with itself."""
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).filter("a < b").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float, size: int) -> DataFrame:
    """The pairs of text hashes whose texts are similar enough."""
    side = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = similarity(batch.column("text_a"), batch.column("text_b"), weights, size)
            yield batch.select(["a", "b"]).filter(pa.array(alike >= threshold))

    beside = pairs.join(side[0], "a").join(side[1], "b").select("a", "b", "text_a", "text_b")
    return beside.mapInArrow(verify, "a long, b long")
