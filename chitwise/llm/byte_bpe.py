"""Byte-level BPE encoding and decoding in which each distinct word is encoded once.

Texts are cut into words (pre-tokens) with their positions.  The words of the whole
corpus are shuffled together, every distinct one is encoded once, and its ids go back to
where it occurred, to be put in order by position.

Everything travels packed, because a row for every word would be many times the text.
Texts are taken in blocks of bounded size.  A block sends its distinct words in one bundle
per word bucket, and for each short run of its texts a row with the positions, as word
numbers in text order.  The column ``run`` numbers these; it is null for bundles.  A word has one row per block at most, so frequent words do not crowd
a task, and a task holds the positions, ids and bytes of one run at a time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.llm.textbytes import runs, slices, text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16 << 20
KNOWN_WORDS = 1 << 20  # distinct words that a task remembers at a time
RUN_IDS = 1 << 18  # ids that are decoded at a time
Digests = dict[str, Callable[[pa.Array], pa.Array]]
BUNDLES = "block long, bucket int, run int, words binary, places binary, texts array<bigint>, counts array<int>"


def read_file(path: str) -> bytes:
    with open(path, "rb") as ranks:
        return ranks.read()


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """A rank file (one base64 token and its id a line) as a map from bytes to id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@lru_cache(1)
def _word_encoding(table: bytes) -> tiktoken.Encoding:
    """An encoding that takes its input as one word; a worker builds it once."""
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=parse_ranks(table), special_tokens={})


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _pack(numbers: np.ndarray) -> bytes:
    """Compress unsigned numbers, their low bytes first and apart from the high ones."""
    planes = numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every code point: white space 1, letter 2, number 3, all else 0."""
    kinds, every = np.zeros(0x110000, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+"), 1):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the matches of SPLIT begin in the bytes of texts that lie side by side.

    The matches cover every text, so each ends where the next one begins.  They are found
    for all texts at once, from the kinds of neighbouring code points.
    """
    place = np.flatnonzero((data & 0xC0) != 0x80)
    char = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _kinds()[char]
    head = np.zeros(len(char) + 3, bool)  # first of a text, or behind the last one
    head[np.searchsorted(place, offsets)] = True
    head[len(char) :] = True
    start = head[: len(char)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other text stands apart from the rest; a blank takes that text along.
    space = kind == 1
    before = np.flatnonzero(space[:-1] & ~space[1:] & ~head[1 : len(char)])
    start[before] = True
    start[before[char[before] == 0x20] + 1] = False
    # Endings such as 's and 're are words, whatever follows them.
    mark = np.flatnonzero(start & (char == ord("'")))
    ahead = np.r_[char, 0, 0]
    one, two = ahead[mark + 1].astype(np.int64), ahead[mark + 2]
    short = np.isin(one, [*map(ord, "stmd")]) & ~head[mark + 1]
    long = np.isin(one << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & ~head[mark + 1] & ~head[mark + 2]
    start[mark[short | long] + 1] = False
    after = np.r_[mark[short] + 2, mark[long] + 3]
    start[after[after < len(char)]] = True
    return place[start]


def _bundles(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of all blocks into which the texts of a task are cut."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, last in runs(text_bytes(batch.column(1))[1], BLOCK_BYTES):
            yield _bundle(*batch[first:last].columns, block, buckets)
            block += 1
            pa.default_memory_pool().release_unused()  # workers outlive their tasks


def _bundle(keys: pa.Array, texts: pa.Array, block: int, buckets: int) -> pa.RecordBatch:
    """For a block of texts a row per bucket with its distinct words there, a row per run
    of texts with the number of the word at every position, and one with the words' buckets."""
    data, _ = text_bytes(texts)
    edges, names, counts, done = [], [], [], 0
    for first, last, part, offsets in slices(texts):
        starts = word_starts(part, offsets)
        edges.append((starts + done).astype(np.int32))
        names.append(keys[first:last].to_pylist())
        counts.append(np.diff(np.searchsorted(starts, offsets)).astype(np.int32))
        done += len(part)
    ends = np.cumsum([len(run) for run in edges])
    edges = np.concatenate([*edges, np.array([done], np.int32)])
    found = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    codes, distinct = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False)
    places = np.split(codes, ends[:-1])
    common = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
    number = np.empty(len(distinct), np.uint32)
    number[common] = np.arange(len(distinct))  # frequent words get small numbers
    distinct = distinct[common]
    bucket = (pd.util.hash_array(distinct, categorize=False) % buckets).astype(np.int64)
    grouped = distinct[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    # A lone 0xff never occurs in UTF-8, so it can part the words.
    bundles = [zstandard.compress(b"\xff".join(part)) for part in np.split(grouped, ends[:-1])]
    none, order = [None] * (buckets + 1), range(len(places))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(none) + len(places), block), pa.int64()),
            pa.array([*range(buckets), block % buckets, *((block + run) % buckets for run in order)], pa.int32()),
            pa.array([*[None] * buckets, -1, *order], pa.int32()),
            pa.array([*bundles, _pack(bucket), *[None] * len(places)], pa.binary()),
            pa.array([*none, *(_pack(number[run]) for run in places)], pa.binary()),
            pa.array([*none, *names], pa.list_(pa.int64())),
            pa.array([*none, *counts], pa.list_(pa.int32())),
        ],
        names=["block", "bucket", "run", "words", "places", "texts", "counts"],
    )


def _assemble(block: Iterator[pa.RecordBatch], digests: Digests) -> Iterator[pa.RecordBatch]:
    """Put the ids of a block's words in order and cut them into texts, a run of texts at a time."""
    rows = [row for batch in block for row in batch.to_pylist()]
    spelled = [_unpack(r["words"]) for r in sorted((r for r in rows if r["run"] is None), key=lambda r: r["bucket"])]
    # A bundle holds the number of its words, their lengths, and their ids.
    lengths = np.concatenate([s[1 : 1 + s[0]] for s in spelled]).astype(np.int64)
    ids = np.concatenate([s[1 + s[0] :] for s in spelled]).astype(np.int32)
    order = np.argsort(_unpack(next(r["words"] for r in rows if r["run"] == -1)), kind="stable")
    starts, sizes = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    starts[order], sizes[order] = np.cumsum(lengths) - lengths, lengths
    for run in rows:
        if run["places"] is None:
            continue
        words = _unpack(run["places"])
        each = sizes[words]
        ends = np.r_[0, np.cumsum(each)]
        flat = ids[np.repeat(starts[words] - ends[:-1], each) + np.arange(ends[-1])]
        offsets = ends[np.r_[0, np.cumsum(run["counts"])].astype(np.int64)]
        out = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
        derived = [digest(out) for digest in digests.values()]
        yield pa.RecordBatch.from_arrays([pa.array(run["texts"], pa.int64()), out, *derived], names=["key", "token_ids", *digests])


def encode(docs: DataFrame, key: str, text: str = "text", rank_file: str | None = None, digests: Digests | None = None) -> DataFrame:
    """``(key, token_ids)``: the ids of every whole text, as the tokenizer library gives
    them without special tokens.  ``rank_file`` is the path of a rank file, by default
    the multilingual one in the folder named by TOKENIZER_DIR.

    One row comes back per row of ``docs``; null and empty texts have no ids; a repeated
    or null key is kept as it is.  Other columns are left out; join them by the key.

    ``digests`` adds string columns by name, each with a function from lists of token ids to
    its values, such as ``ids_sha256``.  They are taken in the tasks that put the ids in
    order; a column function would need a second Python worker beside each of these.
    """
    digests = digests or {}
    table = read_file(rank_file or default_rank_file())
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _word_encoding(table), {}
        for batch in batches:
            out = []
            for words, other in zip(batch.column("words").to_pylist(), batch.column("run").is_valid().to_pylist()):
                if other:
                    out.append(words)
                    continue
                packed = zstandard.decompress(words)
                ids = []
                for word in packed.split(b"\xff") if packed else []:
                    found = known.get(word)
                    if found is None:
                        found = known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32).tobytes()
                    ids.append(found)
                sizes = np.array([len(ids), *(len(found) // 4 for found in ids)], np.uint32)
                out.append(_pack(np.frombuffer(sizes.tobytes() + b"".join(ids), np.uint32)))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield batch.set_column(batch.schema.get_field_index("words"), "words", pa.array(out, pa.binary()))

    def assemble(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assemble(block, digests)

    rows = docs.select(F.col(key).cast("long"), F.col(text))
    bundles = rows.mapInArrow(lambda batches: _bundles(batches, buckets), BUNDLES)
    spelled = bundles.repartition(buckets, "bucket").mapInArrow(spell, BUNDLES)
    kinds = ", ".join(["key long", "token_ids array<int>", *(f"`{name}` string" for name in digests)])
    return spelled.groupBy("block").applyInArrow(assemble, kinds).withColumnRenamed("key", key)


def _decoded(rank_file: str | None) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """A function from lists of token ids to the bytes they stand for, a run of lists at a time."""
    ranks = parse_ranks(read_file(rank_file or default_rank_file()))
    spellings = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spellings[rank] = token
    table = pa.array(spellings, pa.large_binary())

    def decode(ids: pa.Array) -> Iterator[pa.Array]:
        for flat, offsets in _id_runs(ids):
            joined = table.take(flat)
            ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
            yield _cut(joined.buffers()[2], ends[offsets])

    return decode


def decoder(rank_file: str | None = None):
    """A column function from token ids to the bytes they stand for.

    It joins each id to the table of token bytes, which has the vocabulary's fixed size
    and is held by every task.  No ids, or null, give no bytes; an id outside the table
    is an error.
    """
    decoded = _decoded(rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.binary()), *decoded(ids)])

    return decode


def decoded_sha256(rank_file: str | None = None) -> Callable[[pa.Array], pa.Array]:
    """A function from lists of token ids to the SHA-256, in hex, of the bytes that ``decoder``
    gives for them."""
    decoded = _decoded(rank_file)
    return lambda ids: _sha256(decoded(ids))


def ids_sha256(ids: pa.Array) -> pa.Array:
    """The SHA-256, in hex, of token ids as unsigned 32-bit integers, lowest byte first."""
    return _sha256(_cut(pa.py_buffer(flat.to_numpy(zero_copy_only=False).astype("<u4")), 4 * offsets) for flat, offsets in _id_runs(ids))


def _sha256(runs_of_bytes: Iterator[pa.Array]) -> pa.Array:
    return pa.array([hashlib.sha256(part.as_buffer()).hexdigest() for run in runs_of_bytes for part in run], pa.string())


def _id_runs(lists: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Runs of a list column: all elements in a row, and where each list begins and the last one ends."""
    flat, offsets = _flat(lists)
    for first, last in runs(offsets, RUN_IDS):
        yield flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _flat(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All elements of a list column in a row, and where each list begins."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.r_[0, np.cumsum(lengths)].astype(np.int64)


def _cut(data: pa.Buffer | None, offsets: np.ndarray) -> pa.Array:
    parts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data or pa.py_buffer(b"")])
    return parts.cast(pa.binary())
