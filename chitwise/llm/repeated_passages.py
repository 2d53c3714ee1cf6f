"""Remove passages that already stand in an earlier document, byte for byte.

A suffix array over all texts would take many times their size, so its initial buckets are
used to find the few texts that can repeat at all, and only those parts are sorted.

1. Every 50-byte string has an anchor, the smallest hash of its 20-byte grams.  Equal
   strings have equal anchors, and neighbouring strings mostly share theirs.
2. Anchors that occur in two documents mark the parts that may be repeated.
3. These parts are sorted by bucket-pointer refinement: positions start in buckets of equal
   8-byte grams, and a bucket is refined by the bucket numbers at a later offset, which
   are themselves refined already, until equal buckets mean 50 equal bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.llm.textbytes import mix, slices, span_hashes
from chitwise.session import stored

LENGTH, GRAM = 50, 20


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes())


def _unpack(packed: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(8, -1).T for p in packed]
    return np.ascontiguousarray(np.concatenate(parts)).view(np.int64).ravel() if parts else np.zeros(0, np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 50-byte strings with one anchor: the anchor, the text, and the
    first and last start of a string, counted from the text's begin."""
    starts = np.arange(max(len(data) - GRAM + 1, 0))
    least = span_hashes(data, starts, starts + GRAM) if len(starts) else np.zeros(0, np.uint64)
    width, covered = LENGTH - GRAM + 1, 1
    while covered < width and len(least):
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    whole = np.arange(len(least)) + LENGTH <= offsets[1:][doc]
    new = np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])][: len(least)] & whole
    first = np.flatnonzero(new)
    ends = np.flatnonzero(whole & np.r_[~whole[1:] | new[1:], True][: len(least)])
    # The least of many hashes is small, so they are spread again.
    return (mix(least[first]) >> np.uint64(16)).astype(np.int64), doc[first], first - offsets[doc[first]], ends - offsets[doc[first]]


def _spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edge = np.diff(np.r_[False, inside, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def equal_strings(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each position, the same exactly where the next 50 bytes are the same;
    -1 where fewer than 50 are left before ``ends``, the end of the position's part."""
    left = ends - np.arange(len(data))
    padded = np.r_[data, np.zeros(8, np.uint8)]
    grams = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    bucket = np.unique(np.ascontiguousarray(grams).view(np.uint64).ravel(), return_inverse=True)[1]
    for depth, later in ((8, 8), (16, 16), (32, LENGTH - 32)):
        # Two strings equal for ``depth`` bytes are equal for ``depth + later`` if their
        # buckets at the later offset are the same.  Lone positions are in order already.
        shared = np.bincount(bucket)[bucket] > 1
        at = np.flatnonzero(shared & (left >= depth + later))
        refined = np.full(len(data), -1)
        refined[at] = np.unique(bucket[at] * len(data) + bucket[at + later], return_inverse=True)[1]
        alone = refined < 0
        refined[alone] = refined.max(initial=-1) + 1 + np.arange(alone.sum())
        bucket = refined
    bucket[left < LENGTH] = -1
    return bucket


def repeats(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts of 50-byte strings that also start in a part of a smaller document:
    the part, and the first and last start in it."""
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(sizes)), sizes)
    bucket = equal_strings(data, ends[part])
    at = np.flatnonzero(bucket >= 0)
    order = at[np.argsort(bucket[at], kind="stable")]
    first = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else np.zeros(0, np.int64)
    earlier = np.zeros(len(data), bool)
    if len(order):
        smallest = np.repeat(np.minimum.reduceat(docs[part[order]], first), np.diff(np.r_[first, len(order)]))
        earlier[order] = smallest < docs[part[order]]
    # Parts have 49 bytes at their end where no string starts, so runs never join.
    begin, end = _spans(earlier)
    base = (ends - sizes)[part[begin]]
    return part[begin], begin - base, end - base


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)``: each whole text without the bytes that
    lie in a 50-byte string which also starts in a document with a smaller key.

    Strings are judged on the texts as given, overlaps count, and ``n_spans`` is the number
    of removed runs.  ``kept`` holds the remaining bytes, which may not be whole characters.
    Null and empty texts stay empty.  Keys are whole numbers and should be unique: a row
    without a key stays whole, and rows with the same key are not compared.
    """
    # More buckets than tasks, since sorting one takes many times its size.
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.filter("doc is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for at, _, data, offsets in slices(batch.column("text"), 1 << 21):
                code, doc, first, last = anchors(data, offsets)
                order = np.argsort(code)
                code, place = code[order], (first << 32 | (last - first))[order]
                cuts = np.searchsorted(code, np.arange(1, buckets) * ((1 << 48) // buckets))
                columns = [np.split(np.diff(code, prepend=0), cuts), np.split(ids[at:][doc][order], cuts), np.split(place, cuts)]
                starts = [int(c[0]) if len(c) else 0 for c in np.split(code, cuts)]
                packed = [pa.array([_pack(p) for p in column], pa.binary()) for column in columns]
                yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(starts, pa.int64()), *packed], names=["bucket", "start", "gaps", "docs", "places"])

    def share(bucket: pa.Table) -> pa.Table:
        code = []
        for start, gaps in zip(bucket.column("start").to_pylist(), bucket.column("gaps").to_pylist()):
            gaps = _unpack([gaps])
            gaps[:1] = start
            code.append(np.cumsum(gaps))
        code, doc = np.concatenate(code), _unpack(bucket.column("docs").to_pylist())
        place = _unpack(bucket.column("places").to_pylist())
        order = np.argsort(code, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(code[order]) != 0]) if len(order) else np.zeros(0, np.int64)
        if len(order):
            count = np.diff(np.r_[first, len(order)])
            several = np.minimum.reduceat(doc[order], first) < np.maximum.reduceat(doc[order], first)
            order = order[np.repeat(several, count)]
        return pa.table({"doc": doc[order], "code": code[order], "place": place[order]})

    found = keyed.mapInArrow(find, "bucket int, start long, gaps binary, docs binary, places binary")
    shared = found.groupBy("bucket").applyInArrow(share, "doc long, code long, place long")
    marked = stored(shared.groupBy("doc").agg(F.collect_list(F.struct("code", "place")).alias("marks")), "marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, int] = {}
            asked: list[list[tuple[int, int, bytes]]] = [[] for _ in range(buckets)]
            settled: list[tuple[int, int, int]] = []
            order = np.argsort(batch.column("doc").to_numpy())
            for i in order:
                doc, raw = batch.column("doc")[i].as_py(), batch.column("text")[i].as_py().encode()
                marks = batch.column("marks")[i].values
                for code, place in zip(marks.field("code").to_numpy(), marks.field("place").to_numpy()):
                    first, last = int(place >> 32), int((place >> 32) + (place & 0xFFFFFFFF))
                    part = raw[first : last + LENGTH]
                    # A part that an earlier text of this batch has is repeated as a whole,
                    # so a frequent passage is asked for once per batch.
                    if known.setdefault(part, doc) < doc:
                        settled.append((doc, first, last))
                    else:
                        asked[min(int(code) // ((1 << 48) // buckets), buckets - 1)].append((doc, first, part))
            doc, first, last = (np.array(c, np.int64) for c in zip(*settled)) if settled else (np.zeros(0, np.int64),) * 3
            table = [(-1, _pack(doc), _pack(first), _pack(last), None)]
            for bucket, parts in enumerate(asked):
                if parts:
                    doc, first, raw = zip(*parts)
                    table.append((bucket, _pack(np.array(doc)), _pack(np.array(first)), _pack(np.array([len(r) for r in raw])), zstandard.compress(b"".join(raw))))
            columns = [pa.array(c, t) for c, t in zip(zip(*table), (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "docs", "firsts", "sizes", "parts"])

    parts = stored(keyed.join(marked, "doc").mapInArrow(cut, "bucket int, docs binary, firsts binary, sizes binary, parts binary"), "parts")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [_unpack(batch.column(c).to_pylist()) for c in ("docs", "firsts", "sizes")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "first", "last"])

    def refine(bucket: pa.Table) -> pa.Table:
        doc, first, size = (_unpack(bucket.column(c).to_pylist()) for c in ("docs", "firsts", "sizes"))
        data = b"".join(zstandard.decompress(p) for p in bucket.column("parts").to_pylist())
        ends = np.cumsum(size)
        raw = [data[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
        earliest: dict[bytes, int] = {}
        for own, content in zip(doc.tolist(), raw):
            if earliest.setdefault(content, own) > own:
                earliest[content] = own
        # Only the first of equal parts has to be compared with the others.
        copied = np.array([earliest[content] for content in raw], np.int64) < doc
        kept = np.flatnonzero(~copied)
        rest = np.frombuffer(b"".join(raw[i] for i in kept), np.uint8)
        part, begin, end = repeats(rest, size[kept], doc[kept])
        part = kept[part]
        return pa.table({
            "doc": np.r_[doc[copied], doc[part]],
            "first": np.r_[first[copied], first[part] + begin],
            "last": np.r_[first[copied] + size[copied] - LENGTH, first[part] + end],
        })

    runs = (
        parts.filter("bucket >= 0").groupBy("bucket").applyInArrow(refine, "doc long, first long, last long")
        .union(parts.filter("bucket < 0").mapInArrow(settle, "doc long, first long, last long"))
        .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                raw = text.as_py().encode()
                if not runs.is_valid:
                    out.append((len(raw), 0, 0, raw))
                    continue
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, runs.values.field("first").to_numpy(), 1)
                np.add.at(edge, np.minimum(runs.values.field("last").to_numpy() + LENGTH, len(raw)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), int(gone.sum()), len(_spans(gone)[0]), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    stripped = rows.join(runs, "doc", "left").select("doc", "text", "runs").mapInArrow(strip, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return stripped.withColumnRenamed("doc", key)
