"""Mix documents to target weights of domains that are known only by likelihood.

A classifier learned from a labelled table gives every document a share in each domain.
Document rates are then fitted so that the expected tokens of each domain meet its target.
Everything runs on built-in column functions.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chitwise.session import stored

BUCKETS = 4096
SLACK = 1e-5


class Rates(NamedTuple):
    """A document's rate is one less its shares' part of ``pull``, a number per domain, but
    not below ``least``.  ``miss`` is the largest relative miss of a target."""

    pull: list[float]
    least: float
    miss: float


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _numbers(values: list[float]) -> Column:
    """A constant array that the planner folds into a single literal."""
    return F.split(F.lit(",".join(f"{v:.5g}" for v in values)), ",").cast("array<double>")


def learn_domains(labelled: DataFrame, domain: str, domains: list[str], text: str = "text", rows: int = 10_000) -> dict[str, list[float]]:
    """Log-likelihood of each hashed word in each domain, from at most about ``rows``
    labelled texts: naive Bayes with add-one smoothing over ``BUCKETS`` word buckets.

    Rows with a null or other domain are left out; a domain without labelled text gets
    even likelihoods.
    """
    usable = labelled.filter(F.col(domain).isin(domains)).select(F.col(domain).alias("domain"), F.col(text).alias("text"))
    share = min(1.0, rows / max(usable.count(), 1))
    picked = usable.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = picked.select("domain", F.explode(_words(F.col("text"))).alias("word")).groupBy("domain", _bucket(F.col("word")).alias("bucket")).count()
    model = {d: [1.0] * BUCKETS for d in domains}
    for row in counts.collect():  # domains x BUCKETS rows at most
        model[row["domain"]][row["bucket"]] += row["count"]
    return {d: [math.log(c / sum(counts)) for c in counts] for d, counts in model.items()}


def domain_shares(docs: DataFrame, model: dict[str, list[float]], text: str = "text") -> DataFrame:
    """Add ``tokens``, the number of words, and ``shares``, the probability of each domain
    in the order of the model, which sum to 1.

    Words are not independent, so their summed log-likelihoods are divided by the square
    root of their number; that keeps the membership soft.  A text without words has even
    shares.  Earlier columns of these names are replaced.
    """
    scored = docs.withColumn("__buckets", F.transform(_words(F.col(text)), _bucket)).withColumn("tokens", F.size("__buckets").cast("long"))
    names = []
    for i, likelihoods in enumerate(model.values()):
        table = _numbers(likelihoods)
        total = F.aggregate("__buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
        scored = scored.withColumn(f"__log{i}", total / F.sqrt(F.greatest("tokens", F.lit(1))))
        names.append(f"__log{i}")
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    scored = scored.withColumn("__odds", F.array(*[F.exp(F.col(n) - top) for n in names])).drop("__buckets", *names)
    whole = F.aggregate("__odds", F.lit(0.0), lambda sum_, x: sum_ + x)
    return scored.withColumn("shares", F.transform("__odds", lambda x: x / whole)).drop("__odds")


def _free_rate(pull: list[float]) -> Column:
    """The rate of a row with ``shares`` before the floor."""
    return reduce(lambda rate, i: rate - F.lit(float(pull[i])) * F.col("shares")[i], range(len(pull)), F.lit(1.0))


def fit_rates(scored: DataFrame, targets: list[float], least: float = 0.0, tolerance: float = 2e-3) -> Rates:
    """Fit document rates of at least ``least`` whose expected domain tokens match
    ``targets``: of all such rates those closest to 1, weighted by tokens.

    They follow from one number per domain, the minimum of a convex function that Newton
    steps find in a few rounds, also for domains that are hard to tell apart.  Each round is
    one aggregate over ``scored``, of which only sums per domain and pair of domains come
    back.  It ends when every target is met within ``tolerance``, or at the minimum: as the
    floor can put targets out of reach, ``SLACK`` trades the distance from 1 for the misses.
    """
    size = len(targets)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    goal = np.array(targets)

    def measured(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The function without its slack, the expected tokens, and their change with the pull."""
        share, free = [F.col("shares")[i] for i in range(size)], F.col("__free")
        rated = scored.select("tokens", "shares", _free_rate(list(pull)).alias("__free")).withColumn("__rate", F.greatest(F.lit(float(least)), free))
        moving = F.when(free >= least - 1e-12, F.col("tokens")).otherwise(0)
        sums = [F.sum(F.col("tokens") * F.col("__rate") * (free - F.col("__rate") / 2))]
        sums += [F.sum(F.col("tokens") * F.col("__rate") * s) for s in share]
        sums += [F.sum(moving * share[i] * share[j]) for i, j in pairs]
        cost, *rest = [value or 0.0 for value in rated.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        curve = np.zeros((size, size))
        for (i, j), value in zip(pairs, rest[size:]):
            curve[i, j] = curve[j, i] = value
        return cost + float(goal @ pull), np.array(rest[:size]), curve

    pull = np.full(size, min(0.0, 1.0 - least))
    cost, now, curve = measured(pull)
    scale = np.maximum(now, 1e-9 * max(now.sum(), 1.0))
    cost += SLACK / 2 * float(scale @ pull**2)
    while True:
        miss = float(max(abs(n - t) / t if t else n / max(scale.sum(), 1.0) for n, t in zip(now, targets)))
        slope = goal - now + SLACK * scale * pull
        step = -np.linalg.solve(curve + np.diag(SLACK * scale), slope)
        fall = float(slope @ step)
        if miss <= tolerance or -fall <= 1e-9 * max(scale.sum(), abs(cost)):
            return Rates(pull.tolist(), least, miss)
        part = 1.0
        while True:
            moved = pull + part * step
            after, now, curve = measured(moved)
            after += SLACK / 2 * float(scale @ moved**2)
            if after <= cost + 1e-4 * part * fall:
                break
            if -part * fall <= 1e-12 * abs(cost):  # no more than rounding is left to gain
                return Rates(pull.tolist(), least, miss)
            # Where the slope along the step would vanish if it changed evenly.
            end = max(0.0, float((goal - now + SLACK * scale * moved) @ step))
            part *= min(0.5, max(0.01, fall / (fall - end)))
        pull, cost = moved, after


def rate_of(rates: Rates) -> Column:
    """The fitted rate of a row with ``shares``."""
    return F.greatest(F.lit(float(rates.least)), _free_rate(rates.pull))


def mixed(docs: DataFrame, model: dict[str, list[float]], weights: dict[str, float], text: str = "text", least: float = 0.0, total: float | None = None) -> DataFrame:
    """Add ``tokens``, ``shares`` and ``rate``: how often each document is to be used so
    that the domains' tokens stand in the ratio of ``weights``; and ``miss``, the same for
    all rows: by which part of it a domain's tokens miss their target at most.

    With ``total`` None, the mixture has as many tokens as the documents, or with a
    ``least`` rate as many as it takes to cut no domain below it.  The scored documents
    are stored once, so pass only the columns to be carried along.  Without any domain
    every rate is 1.
    """
    if not model:
        return docs.withColumns({"tokens": F.size(_words(F.col(text))).cast("long"), "shares": F.array().cast("array<double>"), "rate": F.lit(1.0), "miss": F.lit(0.0)})
    scored = stored(domain_shares(docs, model, text), "shares")
    goal = [weights[d] / sum(weights.values()) for d in model]
    have = scored.agg(*[F.sum(F.col("tokens") * F.col("shares")[i]).alias(f"d{i}") for i in range(len(goal))]).first()
    if total is None:
        have = [h or 0.0 for h in have]
        total = max(sum(have), *[least * h / g for h, g in zip(have, goal) if g])
    rates = fit_rates(scored, [total * g for g in goal], least)
    return scored.withColumns({"rate": rate_of(rates), "miss": F.lit(float(rates.miss))})


def tempered(docs: DataFrame, domain: str, power: float) -> dict[str, float]:
    """Target weights between the domains' own shares of rows (power 1) and even ones
    (power 0).  Null domains have none."""
    rows = docs.filter(F.col(domain).isNotNull()).groupBy(domain).count().collect()  # one row per domain
    return {r[domain]: float(r["count"]) ** power for r in sorted(rows, key=lambda r: r[domain])}


def repeated(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Use each row ``rate`` times: the whole part always, one more with the chance of the
    fraction, decided by a hash of the row's text and seed."""
    chance = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c not in ("shares", "rate", "tokens", "miss")]), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    return docs.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("__copy")
