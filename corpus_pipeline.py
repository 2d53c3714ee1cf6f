"""From raw documents to training tokens: a pipeline of five stages.

Every stage takes the session, the documents its predecessor kept, and the folder with the
tables, and returns the documents it keeps with the same columns; the last one returns
tokens.  ``run`` writes each result as Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chitwise.llm.byte_bpe import decoded_sha256, encode
from chitwise.llm.mixing import learn_domains, mixed, repeated, tempered
from chitwise.llm.near_duplicates import near_duplicates
from chitwise.llm.secret_scan import redacted, secret_spans
from chitwise.llm.toxicity import learn_toxic_words, toxicity
from chitwise.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity(docs, learn_toxic_words(docs, labels)).filter("toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near copies, and all documents without a text.

    A doc_id may repeat or be missing, so documents are told apart by it and their text;
    of those that have both in common, one stays.
    """
    text = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text")
    named = docs.withColumn("__name", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", text))
    classes = stored(near_duplicates(named, "__name"), "classes")
    copies = classes.filter("not kept").select("__name")
    same = classes.filter("kept and __name.text is not null").groupBy("__name").count().filter("count > 1").select("__name")
    single = named.join(copies.union(same), "__name", "left_anti")
    first = named.join(same, "__name", "left_semi").dropDuplicates(["__name"])
    return single.union(first).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced by their kind."""
    masked = secret_spans(docs).withColumn("text", redacted("text", "secrets"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of rarer languages repeated until the languages' tokens meet
    weights between their own shares and even ones."""
    weights = tempered(docs, "lang", 0.7)
    rated = mixed(docs, learn_domains(docs, "lang", list(weights)), weights, least=1.0)
    return repeated(rated).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the checksum of the text they decode to."""
    encoded = encode(docs, "doc_id", digests={"text_sha256": decoded_sha256()})
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "text_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", balance_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
