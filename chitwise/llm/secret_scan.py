"""Find credentials in texts with one automaton made of all rules.

It passes over every byte once, from the last to the first, and so tells where a match of
which rule begins.  From there the rule's own automaton finds the match's end.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chitwise.llm.automaton import compile_patterns
from chitwise.llm.textbytes import slices


class Rule(NamedTuple):
    """A kind of secret: what a match looks like, and the least number of bytes after the
    match's ``lead``; shorter matches are dropped."""

    kind: str
    pattern: str
    least: int = 1
    lead: str = ""
    ignore_case: bool = False


ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", ASSIGN + r"[A-Za-z0-9+/_.=\-]+", least=6, lead=ASSIGN, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosted_git", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", least=60),
)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
LANE, RUN_UP = 512, 32
BETWEEN = 0xFF  # stands between texts; UTF-8 never has it and no rule takes it


class Scanner:
    """All rules compiled into one automaton, and each rule's own for the ends of matches."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        whole = compile_patterns([(r.pattern, r.ignore_case) for r in rules], anywhere=True, backwards=True)
        self.moves, self.start, self.ending = np.array(whole.moves, np.int32), whole.start, whole.ending
        self.ends = np.zeros(len(self.moves) // 256, np.int64)
        self.ends[np.array(list(whole.ends)) // 256] = list(whole.ends.values())
        self.exact = [compile_patterns([(r.pattern, r.ignore_case)], anywhere=False) for r in rules]
        self.lead = [compile_patterns([(r.lead, r.ignore_case)], anywhere=False) if r.lead else None for r in rules]

    def begins(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where matches begin, ascending, and a bit for every rule with one there.

        The bytes are laid out in lanes that move through the automaton side by side, each
        after a short run-up.  Where that did not bring a lane to the state in which the
        lane before it ended, the lane is followed again from there until both agree."""
        lanes = -(-len(data) // LANE)
        padded = np.full(RUN_UP + lanes * LANE, BETWEEN, np.uint8)
        padded[RUN_UP : RUN_UP + len(data)] = data[::-1]
        columns = np.ascontiguousarray(sliding_window_view(padded, RUN_UP + LANE)[::LANE].T)
        states = np.empty((LANE + 1, lanes), np.int32)
        state = np.full(lanes, self.start, np.int32)
        for place, column in enumerate(columns, 1 - RUN_UP):
            if place == 1:
                states[0] = state
            state = self.moves[state + column]
            if place > 0:
                states[place] = state
        for lane in np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1:
            while lane < lanes and states[0, lane] != states[-1, lane - 1]:
                now = states[0, lane] = states[-1, lane - 1]
                for place, byte in enumerate(columns[RUN_UP:, lane].tolist(), 1):
                    now = self.moves[now + byte]
                    if now == states[place, lane]:
                        break
                    states[place, lane] = now
                lane += 1
        flat = states[1:].T.ravel()[: len(data)][::-1]
        found = np.flatnonzero(flat >= self.ending)
        return found, self.ends[flat[found] // 256]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """For each text with secrets ``(start, rule, end)`` in bytes, in order: for each
        rule its leftmost longest matches without overlap, less the short ones."""
        places, rules = self.begins(np.insert(data, offsets[1:], BETWEEN))
        owner = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), places, "right")
        spans: dict[int, list[tuple[int, int, int]]] = {}
        text, whole, done = -1, b"", []
        for at, own, bits in zip((places - offsets[owner] - owner).tolist(), owner.tolist(), rules.tolist()):
            if own != text:
                text, whole, done = own, data[offsets[own] : offsets[own + 1]].tobytes(), [0] * len(self.rules)
            for i, rule in enumerate(self.rules):
                if bits >> i & 1 and at >= done[i]:
                    done[i] = self.exact[i].longest(whole, at)
                    if done[i] - (self.lead[i].longest(whole, at) if self.lead[i] else at) >= rule.least:
                        spans.setdefault(own, []).append((at, i, done[i]))
        return spans


@lru_cache(4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once for a session; tasks get the finished tables."""
    return Scanner(rules)


def secret_spans(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add ``name``: the secrets in each whole text as an array of (kind, start, end), in
    code points with the end exclusive, ordered by start.

    Null and empty texts have an empty array.  An earlier column ``name`` is replaced.
    Texts stay where they are: there is no shuffle, and one text is held at a time.
    """
    scanner = _scanner(rules)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, _, data, offsets in slices(texts):
            for i, found in scanner.scan(data, offsets).items():
                whole = data[offsets[i] : offsets[i + 1]]
                # A code point has one byte that does not continue another.
                points = np.r_[0, np.cumsum((whole & 0xC0) != 0x80)]
                out[first + i] = [{"kind": rules[r].kind, "start": int(points[s]), "end": int(points[e])} for s, r, e in found]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn(name, spans(text))


def redacted(text: Column | str, spans: Column | str) -> Column:
    """The text with every secret replaced by its kind in angle brackets; of overlapping
    secrets the first is named and all their characters go."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = F.concat(state["done"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= state["at"], fresh).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    )
