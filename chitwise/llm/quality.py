"""A quality classifier: naive Bayes features in a support vector machine.

Every n-gram that occurs in a text counts once, scaled by the log-count ratio of the n-gram
between the two classes; a linear hinge-loss model is fitted on top by dual coordinate
descent.  N-grams are taken of bytes and of word shapes, which catch shouting, markup
debris and endless repetition in any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chitwise.llm.labelled import training_texts
from chitwise.llm.textbytes import find_words, slices

BITS = 16
FEATURES = 1 << BITS
SHAPE = np.zeros(256, np.uint32)  # lower, upper, digit, other
SHAPE[65:91], SHAPE[48:58] = 1, 2
SHAPE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3


def _hashed(values: np.ndarray, seed: int) -> np.ndarray:
    return ((values.astype(np.uint32) + np.uint32(seed)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text the distinct hashed n-grams: three bytes in a row, and up to three
    word shapes in a row (first and last byte's kind, length, same as the word before)."""
    wide = data.astype(np.uint32)
    grams = _hashed(wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:], 1) if len(data) > 2 else wide[:0]
    words = find_words(data, offsets)
    same = np.r_[False, words.code[1:] == words.code[:-1]] if len(words.code) else np.zeros(0, bool)
    size = np.minimum(words.end - words.start, 15).astype(np.uint32) // 4
    shape = (SHAPE[data[words.start]] << 5 | SHAPE[data[words.end - 1]] << 3 | size << 1 | same) if len(data) else wide
    cuts = np.searchsorted(words.doc, np.arange(len(offsets)))
    present, out = np.zeros(FEATURES, bool), []
    for i in range(len(offsets) - 1):
        own = shape[cuts[i] : cuts[i + 1]]
        seen = [
            grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)],
            _hashed(own, 1 << 25),
            _hashed(own[:-1] << 7 | own[1:], 1 << 26),
            _hashed(own[:-2] << 14 | own[1:-1] << 7 | own[2:], 1 << 27),
        ]
        for part in seen:
            present[part] = True
        out.append(np.flatnonzero(present))
        present[out[-1]] = False
    return out


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """The weight of each n-gram, then the slope and shift that turn margins into
    probabilities; these are fitted on a fifth of the rows that the weights have not seen."""
    sign = np.where(labels == 1, 1.0, -1.0)
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels):
        counts[int(label == 1), row] += 1
    totals = counts.sum(axis=1)
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    norms = np.array([np.sqrt((ratio[r] ** 2).sum()) or 1.0 for r in rows])

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    learned, checked = order[len(rows) // 5 :], order[: len(rows) // 5]
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    # Squared hinge loss: each dual variable has its optimum in closed form; the bias is
    # the weight of a feature that every row has.
    for _ in range(rounds):
        for i in rng.permutation(learned):
            x = ratio[rows[i]] / norms[i]
            slope = sign[i] * (weights[rows[i]] @ x + bias) - 1 + dual[i] / (2 * cost)
            change = max(dual[i] - slope / (2.0 + 1 / (2 * cost)), 0.0) - dual[i]
            if change:
                dual[i] += change
                weights[rows[i]] += change * sign[i] * x
                bias += change * sign[i]
    final = weights * ratio

    def margin(i: int) -> float:
        return final[rows[i]].sum() / norms[i] + bias

    checked = checked if len(checked) > 20 else order
    margins, truth = np.array([margin(i) for i in checked]), (labels[checked] == 1).astype(float)
    slope, shift = 1.0, 0.0
    for _ in range(2000):
        off = 1 / (1 + np.exp(-(slope * margins + shift))) - truth
        slope -= 0.5 * ((off * margins).mean() + 1e-3 * (slope - 1))
        shift -= 0.5 * off.mean()
    return np.r_[final, ratio**2, bias, slope, shift]


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 8_000, key: str = "doc_id", text: str = "text") -> np.ndarray | None:
    """Fit the model on a sample of at most ``rows`` labelled texts: n-grams are taken in
    parallel, the model in one task.  None if the sample lacks one of the classes."""
    sample = training_texts(docs, labels, "quality", rows, key, text)

    @F.arrow_udf(T.BinaryType())
    def grams(texts: pa.Array) -> pa.Array:
        found = [f.astype(np.uint16).tobytes() for _, _, data, offsets in slices(texts) for f in features(data, offsets)]
        return pa.array(found, pa.binary())

    def train(table: pa.Table) -> pa.Table:
        labels = table.column("label").to_numpy()
        found = [np.frombuffer(r, np.uint16).astype(np.int64) for r in table.column("grams").to_pylist()]
        model = [] if len(set(labels)) < 2 else [fit(found, labels).tobytes()]
        return pa.table({"model": pa.array(model, pa.binary())})

    row = sample.select(grams("text").alias("grams"), "label").groupBy(F.lit("all")).applyInArrow(train, "model binary").first()
    return None if row is None else np.frombuffer(row.model)


def quality(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> DataFrame:
    """Add ``quality``: the probability that the whole text is good.

    Null and empty texts are scored like any text, by the model's bias.  Without a model
    every score is 1/2.  An earlier column ``quality`` is replaced.  There is no shuffle.
    """
    if model is None:
        return docs.withColumn("quality", F.lit(0.5))
    final, squares, (bias, slope, shift) = model[:FEATURES], model[FEATURES : 2 * FEATURES], model[2 * FEATURES :]

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        margins = [
            final[f].sum() / (np.sqrt(squares[f].sum()) or 1.0) + bias
            for _, _, data, offsets in slices(texts)
            for f in features(data, offsets)
        ]
        return pa.array(1 / (1 + np.exp(-(slope * np.array(margins, float) + shift))))

    return docs.withColumn("quality", score(text))
