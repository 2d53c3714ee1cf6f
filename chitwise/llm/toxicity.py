"""Toxic texts and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, each with a probability of
being toxic, and the document is toxic unless all of them are clean (noisy-or).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chitwise.llm.labelled import training_texts
from chitwise.llm.textbytes import find_words, slices, span_hashes

BITS = 18
FEATURES = 1 << BITS
STOPS = np.frombuffer(b".!?", np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Bags:
    """Hashed word features, grouped into sentences, and those into texts.  A long word
    also counts by its first four, five and six bytes, so that its other forms are known
    too."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        small = LOWER[data]
        words = find_words(small, offsets, trim=b".,!?;:")
        # A sentence ends after a word with a closing mark, at a line end, or with the text.
        new = np.ones(len(words.doc), bool)
        if len(new):
            line = np.cumsum(data == 10)[words.start]
            closing = np.isin(data[words.end - 1], STOPS)
            new[1:] = closing[:-1] | (line[1:] != line[:-1]) | (words.doc[1:] != words.doc[:-1])
        first = np.flatnonzero(new)
        self.doc, self.start = words.doc[first], words.start[first]
        self.end = words.end[np.r_[first[1:], len(new)] - 1] if len(first) else self.start
        sentence, codes = np.cumsum(new) - 1, [words.code]
        member = [sentence]
        for size in (4, 5, 6):
            long = np.flatnonzero(words.end - words.start > size)
            codes.append(span_hashes(small, words.start[long], words.start[long] + size))
            member.append(sentence[long])
        self.feature = (np.concatenate(codes) >> np.uint64(64 - BITS)).astype(np.int32)
        self.sentence = np.concatenate(member).astype(np.int32)

    def keep(self, known: np.ndarray) -> None:
        """Forget the features that are not known."""
        kept = known[self.feature]
        self.feature, self.sentence = self.feature[kept], self.sentence[kept]

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """The probability that each sentence is toxic; the last weight is the bias."""
        total = np.bincount(self.sentence, weights[self.feature], len(self.doc)) + weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def noisy_or(chance: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    return -np.expm1(np.bincount(doc, np.log1p(-np.minimum(chance, 1 - 1e-12)), docs))


def fit(texts: pa.Array, labels: np.ndarray, weight: np.ndarray, rounds: int = 150, rate: float = 0.3, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the features, by gradient ascent on the likelihood of the document
    labels.  Features of fewer than three texts get none."""
    parts = [(first, last, Bags(data, offsets)) for first, last, data, offsets in slices(texts)]
    spread = np.zeros(FEATURES, np.int64)
    for _, _, bags in parts:
        pairs = np.unique(bags.doc[bags.sentence].astype(np.int64) * FEATURES + bags.feature)
        spread += np.bincount(pairs % FEATURES, minlength=FEATURES)
    for _, _, bags in parts:
        bags.keep(spread >= 3)
    weight = weight / max(weight.mean(), 1e-9)
    weights, speed = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    weights[-1] = -5.0
    for _ in range(rounds):
        slope = -penalty * len(labels) * weights
        slope[-1] = 0
        for first, last, bags in parts:
            chance = bags.chances(weights)
            toxic = np.maximum(noisy_or(chance, bags.doc, last - first), 1e-9)[bags.doc]
            pull = weight[first:last][bags.doc] * chance * np.where(labels[first:last][bags.doc] == 1, (1 - toxic) / toxic, -1.0)
            slope[:-1] += np.bincount(bags.feature, pull[bags.sentence], FEATURES)
            slope[-1] += pull.sum()
        speed += slope**2
        weights += rate * slope / np.sqrt(speed)
    return weights


def learn_toxic_words(docs: DataFrame, labels: DataFrame, rows: int = 8_000, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Fit the word weights on a sample of at most ``rows`` labelled texts, in one task.
    Without any labelled text the weights call everything clean."""
    sample = training_texts(docs, labels, "toxic", rows, key, text)

    def train(table: pa.Table) -> pa.Table:
        found = fit(table.column("text").combine_chunks(), table.column("label").to_numpy(), table.column("weight").to_numpy())
        return pa.table({"weights": pa.array([found.astype(np.float32).tobytes()], pa.binary())})

    row = sample.groupBy(F.lit("all")).applyInArrow(train, "weights binary").first()
    if row is None:
        return np.r_[np.zeros(FEATURES), -30.0]
    return np.frombuffer(row.weights, np.float32).astype(np.float64)


def toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) of the whole text and ``offending``: the sentences more
    likely toxic than not, as (start, end, score) in bytes of the UTF-8 text.

    Null and empty texts score 0 and have no sentences.  Earlier columns of these names
    are replaced.  There is no shuffle.
    """
    small = weights.astype(np.float32)
    spans = T.ArrayType(T.StructType().add("start", "long").add("end", "long").add("score", "double"))

    @F.arrow_udf(T.StructType().add("score", "double").add("spans", spans))
    def judge(texts: pa.Array) -> pa.Array:
        scores, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, last, data, offsets in slices(texts):
            bags = Bags(data, offsets)
            chance = bags.chances(small)
            scores[first:last] = noisy_or(chance, bags.doc, last - first)
            for s in np.flatnonzero(chance >= 0.5):
                begin = offsets[bags.doc[s]]
                found[first + bags.doc[s]].append(
                    {"start": int(bags.start[s] - begin), "end": int(bags.end[s] - begin), "score": float(chance[s])}
                )
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(found, kind)], ["score", "spans"])

    judged = docs.withColumn("__judged", judge(text))
    return judged.withColumn("toxicity", F.col("__judged.score")).withColumn("offending", F.col("__judged.spans")).drop("__judged")
