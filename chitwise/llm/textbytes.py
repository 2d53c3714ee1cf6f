"""Vectorised word and shingle hashing over the raw bytes of an Arrow string column.

All functions work on whole texts.  Null texts count as empty.  Words are runs of bytes
above 0x20, so any ASCII white space or control character separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
MOST_ROWS = 1 << 16  # texts in a slice, so that a text's number fits 16 bits


class Words(NamedTuple):
    """One entry per word: its hash, the text it belongs to, and its byte range."""

    code: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string column and the offset of each text."""
    texts = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_binary())  # filling copies all texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_offsets(column: pa.Array) -> np.ndarray:
    """Where each text begins and the last one ends, in bytes."""
    return np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))]


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut texts that begin at ``offsets`` into runs of about ``size`` (one text at least,
    MOST_ROWS at most): first text, last text (exclusive).  A text is never split."""
    at, end = 0, len(offsets) - 1
    while at < end:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, at + MOST_ROWS)
        yield at, to
        at = to


def slices(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of texts of about ``size`` bytes: first row, last row
    (exclusive), bytes, offsets.  This keeps the working arrays small."""
    data, offsets = text_bytes(column)
    for at, to in runs(offsets, size):
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    code = (code ^ (code >> np.uint64(32))) * MIX
    return (code ^ (code >> np.uint64(29))) * MIX


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            table = np.full(max(n, 1 << 20), base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, from one running polynomial sum."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, trim: bytes = b"") -> Words:
    """The words of each text; one trailing byte out of ``trim`` is cut off a word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = data > 0x20
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first = solid[1:-1] & ~solid[:-2]
    last = solid[1:-1] & ~solid[2:]
    first[edges] |= solid[1:-1][edges]
    last[edges - 1] |= solid[1:-1][edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    stop = end
    if trim:
        cut = np.isin(data[end - 1], np.frombuffer(trim, np.uint8)) & (end - start > 1)
        stop = end - cut
    return Words(span_hashes(data, start, stop), doc, start, end)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``n`` words; a text with fewer words has one
    shingle of all of them, an empty text none."""
    code, doc = words.code, words.doc
    if not len(code):
        return code, doc
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    count = np.diff(np.r_[first, len(doc)])
    place = np.arange(len(doc)) - np.repeat(first, count)
    factor = np.cumprod(np.full(n, BASE, np.uint64), dtype=np.uint64)
    short = count < n
    if short.any():
        weighted = np.where(place < n, code * factor[np.minimum(place, n - 1)], np.uint64(0))
        brief = np.add.reduceat(weighted, first)[short]
        brief_doc = doc[first[short]]
    else:
        brief, brief_doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(code) < n:
        return mix(brief), brief_doc
    size = len(code) - n + 1
    full = np.zeros(size, np.uint64)
    for j in range(n):
        full += code[j : j + size] * factor[j]
    whole = doc[:size] == doc[n - 1 :]
    return mix(np.r_[full[whole], brief]), np.r_[doc[:size][whole], brief_doc]
