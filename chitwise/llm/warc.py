"""Web archives in WARC format, packed in seekable Zstandard bundles.

The records of a bundle are grouped into frames that are compressed independently.  A
seek table at the end of the file lists their sizes, so a reader finds any frame without
reading those before it, and ordinary Zstandard tools still unpack the whole file.  The index
that writing returns maps every record to its frame and its place in there.

A payload that many pages share is stored once; the other pages become revisit records.
Bundles can lie in any store that pyarrow opens, but all executors have to reach it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.session import stored

INDEX = "key string, record_type string, archive string, frame_start long, frame_bytes long, offset long, record_bytes long"
FRAMES = "archive string, frame_start long, frame_bytes long"
RECORDS = (
    "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and of its footer
FOOTER = struct.Struct("<IBI")
URL_MARKS = "%:/?#[]@!$&'()*+,;=~"  # what stays as it is in an address, besides letters and digits
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(key: str, url: str | None, payload: bytes, size: int, digest: str, original: str | None, date: str) -> bytes:
    """One record as bytes; with ``original`` it refers to that record and has no payload."""
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{quote(key, safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=URL_MARKS)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(original, safe='')}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The named fields of the header that starts at ``at``, and where its body starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


class Bundle:
    """A file being written, with one open frame that holds ``held`` bytes."""

    def __init__(self, folder: str):
        # An attempt that fails leaves a file that no index names.
        self.path = f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        store, place = _located(self.path)
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.file = store.open_output_stream(place, compression=None)
        self.written, self.sizes = 0, []
        self.open: list[bytes] = []
        self.rows: list[tuple[str, str, int, int]] = []
        self.held = 0

    def add(self, key: str | None, kind: str, record: bytes) -> None:
        self.rows.append((key, kind, self.held, len(record)))
        self.open.append(record)
        self.held += len(record)

    def flush(self) -> list[tuple]:
        """Close the open frame; returns the index rows of its records."""
        packed = zstandard.compress(b"".join(self.open))
        self.file.write(packed)
        rows = [(key, kind, self.path, self.written, len(packed), at, size) for key, kind, at, size in self.rows]
        self.sizes.append((len(packed), self.held))
        self.written += len(packed)
        self.open, self.rows, self.held = [], [], 0
        return rows

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *size) for size in self.sizes)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + FOOTER.size) + entries)
        self.file.write(FOOTER.pack(len(self.sizes), 0, SEEKABLE))
        self.file.close()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(","))])


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    shared_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    archive_bytes: int = 1 << 30,
    date: str | None = None,
) -> DataFrame:
    """Write a record for every page below ``folder`` and return the index, stored.

    Of pages with equal payloads of ``shared_bytes`` or more, the one with the largest key is
    written in full and the others refer to it.  A null payload counts as empty.  A null key
    is smaller than all others; rows that share the largest key are all written in full.  A
    missing address becomes ``about:blank``.  Other columns are not read.  An empty table
    gives an empty index.  ``date`` is the time of capture, by default now.

    Only the keys of payloads that occur more than once are joined with the pages, so that
    payloads move between executors only where those keys are too many to broadcast.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    # The second checksum keeps apart payloads that were made to share a SHA-1.
    named = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"),
    ).withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload"), "check": F.xxhash64("payload")})
    groups = named.filter(F.col("size") >= shared_bytes).groupBy("digest", "check").agg(F.max("key").alias("original"), F.count("*").alias("n"))
    shared = stored(groups.filter("n > 1 and original is not null").drop("n"), "shared-payloads")
    revisits = ~F.col("key").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    planned = named.join(shared, ["digest", "check"], "left").select(
        F.col("key").cast("string").alias("key"), "url",
        F.when(~revisits, F.col("payload")).alias("payload"), "size", "digest",
        F.when(revisits, F.col("original").cast("string")).alias("original"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, bundle = _schema(INDEX), None
        for batch in batches:
            for name, address, content, size, digest, original in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or Bundle(folder)
                record = _record(name or "", address, content or b"", size, digest, original, date)
                bundle.add(name, "response" if original is None else "revisit", record)
                if bundle.held >= frame_bytes:
                    yield _batch(bundle.flush(), schema)
                    if bundle.written >= archive_bytes:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.open:
                yield _batch(bundle.flush(), schema)
            bundle.close()

    return stored(planned.mapInArrow(write, INDEX), "archive-index")


def frame_table(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from its seek table."""
    store, place = _located(path)
    with store.open_input_file(place) as file:
        end = file.size()
        file.seek(end - FOOTER.size)
        count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        file.seek(end - FOOTER.size - 8 * count)
        sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def _parsed(data: bytes, at: int, payloads: bool) -> tuple[tuple, int]:
    """The record at ``at`` as a row of ``RECORDS``, and where the next one starts."""
    warc, block = _headers(data, at)
    http, body = _headers(data, block)
    end = block + int(warc["Content-Length"])

    def key(field: str) -> str | None:
        return unquote(warc[field][len("<urn:page:") : -1]) or None if field in warc else None

    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    content = data[body:end] if warc["WARC-Type"] == "response" else None
    if content is not None and hashlib.sha1(content).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
    row = (
        key("WARC-Record-ID"), warc["WARC-Target-URI"], warc["WARC-Type"], key("WARC-Refers-To"),
        int(http["Content-Length"]), digest, content if payloads else None,
    )
    return row, end + 4


def _frames_read(rows: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """The unpacked frames, with each file opened once as long as its frames are together."""
    path, file = None, None
    for archive, start, size in rows:
        if archive != path:
            if file:
                file.close()
            store, place = _located(archive)
            path, file = archive, store.open_input_file(place)
        file.seek(start)
        yield zstandard.decompress(file.read(size))
    if file:
        file.close()


def _spread(frames: DataFrame) -> DataFrame:
    """Frames over as many tasks as a shuffle has; they are few bytes here but many once read."""
    parts = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frames.repartition(parts, "archive", "frame_start").sortWithinPartitions("archive", "frame_start")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles named in the column ``archive``: one row each, with the
    full payload's size and digest.  Revisits have no payload of their own, and none has one
    without ``payloads``.  Digests are checked; a damaged payload stops the job."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield _batch([(path, start, size) for start, size in frame_table(path)], _schema(FRAMES))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in _frames_read(zip(*(column.to_pylist() for column in batch.columns))):
                rows, at = [], 0
                while at < len(data):
                    row, at = _parsed(data, at, payloads)
                    rows.append(row)
                yield _batch(rows, _schema(RECORDS))

    listed = archives.select("archive").distinct().mapInArrow(frames, FRAMES)
    return _spread(listed).mapInArrow(records, RECORDS)


def read_records(index: DataFrame) -> DataFrame:
    """The records of some rows of an index.  Only their frames are read."""
    wanted = index.groupBy("archive", "frame_start", "frame_bytes").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *places, offsets = (column.to_pylist() for column in batch.columns)
            for data, at in zip(_frames_read(zip(*places)), offsets):
                yield _batch([_parsed(data, start, True)[0] for start in at], _schema(RECORDS))

    return _spread(wanted).mapInArrow(records, RECORDS)
