"""Texts with their middle moved to the end, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from chitwise.llm.infilling import infilled, restored

TEXTS = [None, "", "a", "äöü€😀" * 7, "x\r\ny\n" * 50, "has <P> inside", "$1 \\ {2}+", "<", "ends in <S", "word " * 40_000, "<M", "🙂"]


def frame(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], i) for i in range(20 * len(TEXTS))] + [(None, "no key", 1), (None, None, 2), (7, "again", 3), (7, "again", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int")


def test_cuts_equal_slices_of_the_text(spark):
    forms = set()
    for row in infilled(frame(spark)).collect():
        text, got = row.text or "", row.infilled
        key = "" if row.doc_id is None else row.doc_id
        digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        plain = not text or "<P>" in text or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(got) == (len(text), form, output, *lengths)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_every_output_gives_its_text_back(spark):
    rows = infilled(frame(spark), seed=2, moved_percent=100, suffix_first_percent=50)
    back = rows.select("text", restored(F.col("infilled.output"), F.col("infilled.form")).alias("back"))
    assert back.filter("not back <=> coalesce(text, '')").count() == 0


def test_words_are_never_cut_where_they_are_the_units(spark):
    texts = {i: " ".join(f"w{j}" for j in range(i * 37)) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in infilled(rows, unit=r"\S+\s*+", moved_percent=100).collect():
        starts = {0, len(row.text), *(m.end() for m in re.finditer(r"\s+", row.text))}
        assert row.infilled.n == 37 * row.doc_id
        if row.text:
            assert {row.infilled.prefix_chars, row.infilled.prefix_chars + row.infilled.middle_chars} <= starts


def test_an_empty_table_stays_empty_and_other_columns_stay(spark):
    assert infilled(frame(spark).limit(0)).count() == 0
    assert infilled(frame(spark)).columns == ["doc_id", "text", "n", "infilled"]
    assert infilled(frame(spark), name="n").filter("n.form is null").count() == 0  # an earlier n is replaced
