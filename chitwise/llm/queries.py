"""Corpus jobs over the exported tables: each applies one operator to its whole table.

Every function takes the session and the folder with the tables and returns a DataFrame
of digests; the operators themselves give texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_corpus(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, the sources interleaved in proportion."""
    from chitwise.llm.sharding import interleaved_shards

    digests = table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "source",
    )
    dealt = interleaved_shards(digests, "source", shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document encoded and decoded again."""
    return token_digests(table(spark, root, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    from chitwise.llm.byte_bpe import decoded_sha256, encode, ids_sha256

    encoded = encode(docs, "doc_id", digests={"ids_sha256": ids_sha256, "decoded_sha256": decoded_sha256()})
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, and where they are in code points."""
    from chitwise.llm.secret_scan import secret_spans

    found = secret_spans(table(spark, root, "documents").select("doc_id", "text"), name="found").drop("text")
    base = ["assign", "access", "hex"]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = joined(F.filter("found", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *map(of, base), F.sha2(listed, 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a classifier learned from the labelled ones."""
    from chitwise.llm.labelled import is_held_out
    from chitwise.llm.quality import learn_quality, quality

    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = quality(docs, learn_quality(docs, table(spark, root, "labels"))).drop("text")
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted")
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    from chitwise.llm.labelled import is_held_out
    from chitwise.llm.toxicity import learn_toxic_words, toxicity

    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity(docs, learn_toxic_words(docs, table(spark, root, "labels"))).drop("text")
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the languages' tokens meet their targets:
    weights between the corpus' own shares and even ones."""
    from chitwise.llm.mixing import learn_domains, mixed, tempered

    docs = table(spark, root, "documents")
    weights = tempered(docs, "lang", 0.5)
    return mixed(docs.select("doc_id", "source", "text"), learn_domains(docs, "lang", list(weights)), weights).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    from chitwise.llm.near_duplicates import near_duplicates

    return near_duplicates(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector the twenty others with the largest inner product."""
    from chitwise.llm.vector_search import largest_products

    rows = table(spark, root, "embeddings")
    found = largest_products(rows, rows.filter("vec_id % 20 = 0"), "vec_id", "embedding", k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its links of cosine 0.95 or more and the component they form."""
    from chitwise.llm.vector_duplicates import near_duplicate_vectors

    return near_duplicate_vectors(table(spark, root, "embeddings"), "vec_id", "embedding")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    from chitwise.llm.repeated_passages import without_repeats

    left = without_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    from chitwise.llm.warc import read_archives, write_archives
    from chitwise.session import scratch_path

    index = write_archives(table(spark, root, "pages"), scratch_path(spark, "archives"))
    return read_archives(index, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text rebuilt from that."""
    from chitwise.llm.infilling import infilled, restored

    moved = infilled(table(spark, root, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        "infilled.n",
        "infilled.form",
        "infilled.prefix_chars",
        "infilled.middle_chars",
        F.sha2("infilled.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("infilled.output"), F.col("infilled.form")), 256).alias("restored_sha256"),
    )
