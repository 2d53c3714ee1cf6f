"""Corpus operators on small rows made up for these tests, credentials included, against
brute-force results, exact round trips and held-out accuracy."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from chitwise.llm import byte_bpe, queries
from chitwise.llm.mixing import fit_rates, learn_domains, mixed, rate_of, repeated
from chitwise.llm.near_duplicates import _draws, near_duplicates
from chitwise.llm.repeated_passages import without_repeats
from chitwise.llm.secret_scan import Scanner, redacted, secret_spans
from chitwise.llm.sharding import interleaved_shards
from chitwise.llm.vector_duplicates import linked, near_duplicate_vectors
from chitwise.llm.vector_search import largest_products
from chitwise.session import stored

SCHEMA = "doc_id long, text string, source string, lang string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Exact and near copies, shared passages, nulls, empty, short and long texts."""
    base = words(1, 200)
    near = base[:90] + ["changed"] + base[91:]
    far = base[:60] + words(2, 140)
    long = " ".join(words(3, 20_000))
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(far), None, "", "", "ä", "one two", "one two", long, long + " end", None]
    texts += [" ".join(words(10 + i, 30)) for i in range(12)]
    rows = [(i, t, None if i == 3 else f"s{i % 7 // 3}", "xy"[i % 2]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_gapless_and_proportional(spark, docs):
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 'hot', cast(id % 7 as string)) as source", "id as shard")
    dealt = interleaved_shards(rows, "source", 24).toPandas()
    slots = dealt.groupby("shard").slot.agg(["min", "max", "count"])
    assert len(slots) == 24 and slots["count"].max() - slots["count"].min() <= 1
    assert (slots["min"] == 0).all() and (slots["max"] == slots["count"] - 1).all()
    hot = dealt[dealt.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2 and dealt.id.is_unique
    lone = interleaved_shards(spark.range(2000).selectExpr("id", "if(id < 1000, 'hot', cast(id as string)) as source"), "source", 10)
    shares = lone.filter("source = 'hot'").groupBy("shard").count().toPandas()["count"]
    assert len(shares) == 10 and shares.between(70, 130).all()  # sources of one row fall between the others
    assert interleaved_shards(docs, "source", 24).count() == docs.count()
    assert interleaved_shards(docs.limit(0), "source", 24).count() == 0


def test_encoding_equals_the_library_and_round_trips(spark, docs):
    import tiktoken

    ranks = byte_bpe.parse_ranks(byte_bpe.read_file(byte_bpe.default_rank_file()))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    odd = [(100, "it's  \n\n 12three—…  ", "", ""), (100, "<|endoftext|>\x00 x", "", ""), (None, "a" * 5000, "", "")]
    nul = [(200 + i, t, "", "") for i, t in enumerate(["!", "!\0", "\0\0", "\0", "!\0?"])]
    rows = docs.union(spark.createDataFrame(odd, SCHEMA)).union(spark.createDataFrame(nul, SCHEMA).coalesce(1))
    got = byte_bpe.encode(rows, "doc_id").withColumn("back", byte_bpe.decoder()("token_ids")).collect()
    want = collections.Counter((r.doc_id, tuple(whole.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in rows.collect())
    assert collections.Counter((r.doc_id, tuple(r.token_ids), bytes(r.back)) for r in got) == want


def test_positions_of_words_travel_in_short_runs(spark):
    texts = [" ".join(words(50 + i, 16_000)) for i in range(40)]  # made up for the test
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    sent = rows.mapInArrow(lambda batches: byte_bpe._bundles(batches, 8), byte_bpe.BUNDLES)
    sizes = [r.size for r in sent.filter("places is not null").selectExpr("octet_length(places) as size").collect()]
    assert sum(sizes) > 1 << 19 and max(sizes) < 1 << 19
    blank = spark.createDataFrame([(1, None), (2, ""), (None, "")], "doc_id long, text string").coalesce(1)
    assert sorted(map(str, byte_bpe.encode(blank, "doc_id").collect())) == [f"Row(doc_id={i}, token_ids=[])" for i in (1, 2, None)]


def test_checksums_of_tokens_need_no_second_worker(spark, docs):
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    digests = queries.token_digests(docs)
    for made in (tokens, digests):
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert "FlatMapGroupsInArrow" in plan and "ArrowEvalPython" not in plan
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    whole = {key: hashlib.sha256(text).hexdigest() for key, text in texts.items()}
    ids = {r.doc_id: r.token_ids for r in tokens.collect()}
    assert {r.doc_id: r.text_sha256 for r in tokens.collect()} == whole == {r.doc_id: r.decoded_sha256 for r in digests.collect()}
    packed = {key: hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest() for key, found in ids.items()}
    assert {r.doc_id: r.ids_sha256 for r in digests.collect()} == packed


def test_words_of_many_texts_are_found_at_once():
    import regex

    pick = random.Random(4)
    signs = ["'", "'", *"strevlmd", "'re", "\0", "\u7265", " ", " ", "\n", "\t", "\u00a0", "\x1c", "1", "\u00bd", "\u00e9", "\u0301", "\u2014", "\U0001f600", "S"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(12))) for _ in range(30_000)]  # made up for the test
    data, ends = "".join(texts).encode(), np.r_[0, np.cumsum([len(t.encode()) for t in texts])]
    starts = byte_bpe.word_starts(np.frombuffer(data, np.uint8), ends)
    split = regex.compile(byte_bpe.SPLIT)
    want = [(begin + len(text[: m.start()].encode())) for begin, text in zip(ends, texts) for m in split.finditer(text)]
    assert starts.tolist() == want
    assert len(byte_bpe.word_starts(np.zeros(0, np.uint8), np.zeros(3, np.int64))) == 0


def test_the_table_of_draws_needs_little_more_memory_than_it_has():
    _draws.cache_clear()
    tracemalloc.start()
    size = _draws().nbytes
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8 * size and size < 8 << 20


def test_near_copies_are_searched_in_small_batches(spark, docs, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    monkeypatch.setattr("chitwise.llm.near_duplicates.stored", lambda df, label: seen.append(spark.conf.get(name)) or stored(df, label))
    before = spark.conf.get(name)
    near_duplicates(docs)
    assert set(seen) == {"4m"} and spark.conf.get(name) == before


def test_near_copies_form_the_classes_of_a_brute_force_comparison(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    want = {i: i for i in range(25)} | {1: 0, 2: 0, 6: 5, 9: 8, 11: 10}
    assert found == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_a_class_stays_where_keys_repeat_or_are_missing(spark):
    a, b, c = (" ".join(words(seed, 40)) for seed in (6, 7, 8))
    rows = [(2, a), (1, a), (1, a), (3, a), (3, b), (None, a), (None, c), (None, c), (4, None), (4, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    left = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert left == collections.Counter([(1, a), (3, b), (None, c), (4, None), (4, None), (None, None)])


def test_a_group_around_the_threshold_keeps_its_links_and_no_others(spark):
    """Versions of one text, most of them less similar to each other than the threshold."""
    base, texts = words(5, 150), []
    for seed in range(150):
        version, rng = list(base), random.Random(seed)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            version[at] = f"v{seed}"
        texts.append(version)
    shingles = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(rows).collect()}

    def classes(threshold: float) -> dict[int, int]:
        lowest = list(range(150))
        for i, j in itertools.combinations(range(150), 2):
            if len(shingles[i] & shingles[j]) >= threshold * len(shingles[i] | shingles[j]):
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if x == high else x for x in lowest]
        return dict(enumerate(lowest))

    surely, perhaps = classes(0.84), classes(0.76)  # weights move a similarity a little
    assert all(found[i] == found[surely[i]] for i in found)
    assert all(perhaps[i] == perhaps[found[i]] for i in found)
    assert len(set(found.values())) > 1


def test_secrets_equal_plain_regular_expressions(spark):
    parts = ["token", "=", ":", " ", '"', "'", "Secret", "abcdef12", "AKIA", "K", "Api_Key", "PASSWORD", "0123456789abcdef", "é", "\n", "-", "A1B2C3D4E5F6G7H8"]
    rng = random.Random(4)
    texts = [None, "", *("".join(rng.choices(parts, k=40)) for _ in range(2000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = ["assign", "access", "hex"]
    for row in secret_spans(rows).withColumn("masked", redacted("text", "secrets")).collect():
        text = row.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, kinds.index(s.kind), s.end) for s in row.secrets if s.kind in kinds] == sorted(want)
        assert row.secrets or row.masked == row.text
        assert not any(text[s.start : s.end] in row.masked for s in row.secrets)


def test_long_texts_of_beginnings_are_scanned_once(spark):
    """Made-up texts in which a match could begin at every third byte."""
    begun = "eyJ" * 40_000
    texts = [begun, ".eyJab.c", begun + ".eyJab.c", "é" + "token" + " " * 3000 + "=" + "x" * 3000, "0123456789abcdef" * 5000]
    scanner = Scanner()
    raw = [t.encode() for t in texts]
    began = time.perf_counter()
    found = scanner.scan(np.frombuffer(b"".join(raw), np.uint8), np.r_[0, np.cumsum([len(r) for r in raw])])
    assert time.perf_counter() - began < 5
    assert found == {2: [(0, 5, 120_008)], 3: [(2, 0, 6008)], 4: [(0, 2, 80_000)]}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in secret_spans(rows).collect()}[3] == [(1, 6007)]


def test_passages_equal_a_brute_force_removal(spark, docs):
    # Long stretches with a short period, at different places of their texts.
    periodic = ["and " * 500, "one " + "and " * 400 + "end", "-" * 700, "=" + "-" * 900, " " * 306, "a" + " " * 400]
    docs = docs.union(spark.createDataFrame([(100 + i, t, "", "") for i, t in enumerate(periodic)], SCHEMA))
    seen: dict[bytes, int] = {}
    for row in without_repeats(docs).orderBy("doc_id").collect():
        raw = (docs_text(docs)[row.doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        for i, string in enumerate(strings):
            if seen.get(string, row.doc_id) < row.doc_id:
                gone[i : i + 50] = True
        for string in strings:
            seen.setdefault(string, row.doc_id)
        assert bytes(row.kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(raw), gone.sum())


_texts: dict[int, str | None] = {}


def docs_text(docs) -> dict[int, str | None]:
    if not _texts:
        _texts.update({r.doc_id: r.text for r in docs.collect()})
    return _texts


def test_mixture_meets_its_targets(spark):
    rows = [(i, " ".join(words(i, 40) if i % 4 else [w.upper() for w in words(i, 40)]), "s", "low" if i % 4 else "up") for i in range(400)]
    rows += [(None, None, None, None), (7, "", "s", "low")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn_domains(docs, "lang", ["low", "up"])
    rated = mixed(docs, model, {"low": 1.0, "up": 1.0}).toPandas()
    mass = np.array([r.rate * r.tokens * np.array(r.shares) for r in rated.itertuples()]).sum(axis=0)
    assert abs(mass[0] / mass.sum() - 0.5) < 0.01 and (rated.rate >= 0).all() and len(rated) == len(rows)
    more = repeated(mixed(docs, model, {"low": 1.0, "up": 1.0}, least=1.0))
    assert more.select("doc_id").distinct().count() == 401 and more.count() > len(rows)


def test_targets_of_domains_that_are_hard_to_tell_apart_are_met(spark):
    rows = [(100, [0.55, 0.45]), (100, [0.45, 0.55]), (50, [0.5, 0.5])]
    scored = spark.createDataFrame(rows, "tokens long, shares array<double>")
    rates = fit_rates(scored, [130.0, 120.0])
    got = np.array([r.rate * r.tokens * np.array(r.shares) for r in scored.withColumn("rate", rate_of(rates)).collect()]).sum(axis=0)
    assert np.allclose(got, [130, 120], rtol=2e-3) and rates.miss <= 2e-3
    # No rates give one domain everything: the closest use the first row only.
    far = fit_rates(scored, [250.0, 0.0])
    used = [r.rate for r in scored.withColumn("rate", rate_of(far)).collect()]
    assert used[0] > 1 and used[1:] == [0, 0] and far.miss > 0.1


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((600, 16))
    rows[300:330] = rows[0] + 0.01 * rng.standard_normal((30, 16))
    rows[400:410] = rows[1]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0] * 3), (1004, [None] * 16), (3, rows[3].tolist())]
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")


def test_search_finds_the_largest_products(vectors):
    rows, table = vectors
    found = largest_products(table, table.filter("vec_id % 20 = 0"), "vec_id", "embedding", k=5).toPandas()
    products = rows[::20] @ rows.T
    products[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    want = {(20 * q, i) for q, near in enumerate(np.argsort(-products, axis=1)[:, :5]) for i in near}
    assert len(found) == 150 and len(want & set(zip(found.query_id, found.id))) >= 0.9 * len(want)
    assert all(abs(rows[r.query_id] @ rows[r.id] - r.score) < 1e-9 for r in found.itertuples())


def test_linked_vectors_equal_a_brute_force_comparison(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = near_duplicate_vectors(table, "vec_id", "embedding").toPandas()
    assert len(found) == 606
    for r in found.itertuples():
        assert r.n_links == (links[r.vec_id] if r.vec_id < 600 else 0)
    part = dict(zip(found.vec_id, found.component_id))
    assert {part[i] for i in range(300, 330)} == {0} and {part[i] for i in range(400, 410)} == {1} and part[1001] == 1001


def test_a_rare_link_is_found_in_a_graph_that_needs_a_wide_beam():
    class Narrow:
        vectors = np.linalg.qr(np.random.default_rng(2).standard_normal((200, 200)))[0]

        def search(self, queries, beam):
            alike = queries @ self.vectors.T
            best = np.argsort(-alike, axis=1)
            nodes = best[:, :beam] if beam >= 64 else best[:, -beam:]
            return nodes, np.take_along_axis(alike, nodes, axis=1)

    queries = np.linalg.qr(np.random.default_rng(3).standard_normal((200, 200)))[0]
    queries[1] = Narrow.vectors[5]
    assert [side.tolist() for side in linked(Narrow(), queries, 0.95)] == [[1], [5]]


@pytest.mark.parametrize(("job", "label", "least"), [(queries.score_quality, "quality", 0.97), (queries.score_toxicity, "toxic", 0.93)])
def test_classifiers_hold_on_labels_they_have_not_seen(spark, data_root, job, label, least):
    root = os.path.join(data_root, "sf0.1")
    scored = job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert scored.score.between(0, 1).all() and (scored.predicted == scored[label]).mean() >= least
