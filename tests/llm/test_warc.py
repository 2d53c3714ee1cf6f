"""Web archives written, read as a whole, and read record by record; pages are made up."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from chitwise.llm.warc import frame_table, read_archives, read_records, write_archives

SHARED, LAST = "<p>same</p>" * 100, "ü" * 600
PAGES = [
    (1, "http://a.example/1", SHARED), (2, "http://a.example/ü b\r\nX: y", SHARED), (3, None, "short"), (4, "http://b.example/", "short"),
    (5, "", None), (6, "http://c.example/", ""), (7, "http://c.example/", SHARED), (7, "http://c.example/", SHARED), (None, "http://d.example/", SHARED),
    (None, None, LAST), (None, None, LAST), (8, "http://e.example/", "\r\n\r\nWARC/1.1\r\n" * 90), (9, "http://f.example/", "long " * 400_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "kept out") for row in PAGES], "page_id long, url string, html string, archive string")


@pytest.fixture(scope="module")
def index(spark, pages, tmp_path_factory):
    return write_archives(pages.repartition(3), str(tmp_path_factory.mktemp("archives")), frame_bytes=3000, archive_bytes=300)


def test_every_page_is_read_back(index):
    got = [(r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in read_archives(index).collect()]
    want = []
    for key, _, html in PAGES:
        body = (html or "").encode()
        revisit = html == SHARED and key != 7
        name = None if key is None else str(key)
        want.append((name, "revisit" if revisit else "response", "7" if revisit else None, len(body), hashlib.sha1(body).hexdigest(), None if revisit else bytearray(body)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_single_records_are_found_by_the_index(index):
    for key in ("1", "8", "9"):
        rows = read_records(index.filter(F.col("key") == key)).collect()
        assert [r.key for r in rows] == [key]
    assert read_records(index).count() == len(PAGES)


def test_bundles_are_plain_zstandard_files_with_a_seek_table(index):
    paths = [r.archive for r in index.select("archive").distinct().collect()]
    assert len(paths) > 3  # a full bundle is followed by another
    records = 0
    for path in paths:
        raw = open(path, "rb").read()
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
        assert b"".join(zstandard.decompress(raw[at : at + size]) for at, size in frame_table(path)) == whole
        records += whole.count(b"WARC-Record-ID: ")
    assert records == len(PAGES)


def test_no_pages_give_no_records(pages, tmp_path):
    index = write_archives(pages.limit(0), str(tmp_path))
    assert index.count() == 0 and read_archives(index).count() == 0 and read_records(index).count() == 0
