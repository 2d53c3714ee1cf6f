"""The trie of conversation prefixes against one built turn by turn; chats are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from chitwise.llm import prefix_trie as module
from chitwise.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(sequences: dict[int, tuple]) -> collections.Counter:
    members = collections.defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    rows = collections.Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows[min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def turns_of(sequences: dict[int, tuple]) -> list[tuple]:
    return [(conv, at, role, text, "") for conv, turns in sequences.items() for at, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("chunk_bits", [10, 2])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(module, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(module, "LIST_IDS", 16)
    rng = random.Random(chunk_bits)
    sequences = {}
    for conv in [*range(-20, 120), 10**12]:
        length = 70 if conv == 3 else rng.choice([1, 2, 3, 5, 8, 17])
        sequences[conv] = tuple((rng.choice("ua"), "x" * rng.choice([0, 1, 1, 1, 2])) for _ in range(length))
    sequences |= {conv: sequences[3][: conv - 100] for conv in range(200, 271, 7)}
    sequences |= {conv: (("u", "hello"),) for conv in range(300, 360)}
    rows = spark.createDataFrame(turns_of(sequences), SCHEMA)
    silent = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    got = collections.Counter(map(tuple, prefix_trie(numbered_turns(rows), silent).collect()))
    assert got == brute_force(sequences | {500: (), 501: ()})


def test_turns_are_numbered_with_nulls_first_and_ties_by_their_parts(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, None), (1, 2, "u", "a"), (1, 2, "u", "a"), (None, 1, "u", "x"), (2, 5, "a", None)]
    numbered = numbered_turns(spark.createDataFrame([(*r, "") for r in rows], SCHEMA))
    assert sorted(map(tuple, numbered.collect())) == [(1, 1, "", ""), (1, 2, "u", "a"), (1, 3, "u", "a"), (1, 4, "u", "b"), (2, 1, "a", "")]


def test_no_conversations_have_no_trie(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(numbered_turns(none)).count() == 0
    only_silent = prefix_trie(numbered_turns(none), spark.createDataFrame([(4,)], "conv_id long"))
    assert [tuple(r) for r in only_silent.collect()] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
