"""One deterministic automaton for many byte patterns.

The patterns are compiled together: parsed into a nondeterministic automaton, made
deterministic by subset construction, and minimised.  The result is a flat transition
table and, per state, the set of patterns that end there.

Supported syntax: literals, ``\\xHH`` and escaped characters, classes, groups, ``|`` and
the repeats ``? * + {n} {n,}``.
"""

from __future__ import annotations

from typing import NamedTuple


class Automaton(NamedTuple):
    """States are multiples of 256, so ``moves[state + byte]`` is the next state.  From
    ``ending`` on, states complete a pattern: ``ends[state]`` has a bit for each.  No
    match can follow from the state ``dead``."""

    moves: list[int]
    ends: dict[int, int]
    start: int
    ending: int
    dead: int

    def longest(self, data: bytes, at: int) -> int:
        """Where the longest match that begins at ``at`` ends, or -1."""
        state, best = self.start, -1
        for place in range(at, len(data)):
            state = self.moves[state + data[place]]
            if state >= self.ending:
                best = place + 1
            elif state == self.dead:
                break
        return best


class _Graph:
    """A nondeterministic automaton: byte moves and free moves between numbered nodes."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.free) - 1

    def closure(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)


class _Parser:
    """Recursive descent over one pattern; every method returns the node it ends at."""

    def __init__(self, graph: _Graph, pattern: str, ignore_case: bool) -> None:
        self.graph, self.text, self.at, self.fold = graph, pattern, 0, ignore_case

    def choice(self, begin: int) -> int:
        end = self.graph.node()
        while True:
            here = self.graph.node()
            self.graph.free[begin].append(here)
            while self.at < len(self.text) and self.text[self.at] not in "|)":
                here = self.repeated(here)
            self.graph.free[here].append(end)
            if self.text[self.at : self.at + 1] != "|":
                return end
            self.at += 1

    def repeated(self, begin: int) -> int:
        origin = self.at
        end = self.atom(begin)
        mark = self.text[self.at : self.at + 1]
        low, open_ended = 1, False
        if mark == "{":
            stop = self.text.index("}", self.at)
            count, comma, _ = self.text[self.at + 1 : stop].partition(",")
            low, open_ended, self.at = int(count), bool(comma), stop + 1
        elif mark and mark in "?*+":
            self.at += 1
            if mark in "?*":
                self.graph.free[begin].append(end)
            if mark in "*+":
                self.graph.free[end].append(begin)
            after = self.graph.node()
            self.graph.free[end].append(after)
            return after
        resume = self.at
        for _ in range(low - 1):
            begin, self.at = end, origin
            end = self.atom(begin)
        self.at = resume
        if open_ended:
            self.graph.free[end].append(begin)
        after = self.graph.node()
        self.graph.free[end].append(after)
        return after

    def atom(self, begin: int) -> int:
        inner = self.graph.node()
        self.graph.free[begin].append(inner)
        if self.text[self.at] == "(":
            self.at += 1
            end = self.choice(inner)
            self.at += 1
            return end
        allowed = self.one_of() if self.text[self.at] == "[" else {self.character()}
        if self.fold:
            allowed |= {b ^ 0x20 for b in allowed if chr(b).isalpha() and b < 128}
        end = self.graph.node()
        self.graph.moves[inner] = (frozenset(allowed), end)
        return end

    def character(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.text[self.at]
        self.at += 1
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def one_of(self) -> set[int]:
        self.at += 1
        allowed: set[int] = set()
        while self.text[self.at] != "]":
            low = high = self.character()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.character()
            allowed.update(range(low, high + 1))
        self.at += 1
        return allowed


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool, backwards: bool = False) -> Automaton:
    """Compile ``(pattern, ignore case)`` pairs into one minimal automaton.  With
    ``anywhere`` a match may begin at any byte, otherwise only at the first.  With
    ``backwards`` it reads from the last byte to the first, so what it completes at a byte
    are the patterns with a match that begins there."""
    graph = _Graph()
    begins = [graph.node() for _ in patterns]
    ends_at = [_Parser(graph, pattern, ignore_case).choice(begin) for begin, (pattern, ignore_case) in zip(begins, patterns)]
    moves: list[list[tuple[frozenset[int], int]]] = [[move] if move else [] for move in graph.moves]
    if backwards:
        begins, ends_at = ends_at, begins
        moves, free = [[] for _ in moves], [[] for _ in moves]
        for node, move in enumerate(graph.moves):
            if move:
                moves[move[1]].append((move[0], node))
            for to in graph.free[node]:
                free[to].append(node)
        graph.free = free
    final = {node: 1 << i for i, node in enumerate(ends_at)}

    # Bytes that no pattern tells apart share a column.
    sets = {allowed for out in moves for allowed, _ in out}
    column = {sign: i for i, sign in enumerate(dict.fromkeys(tuple(b in s for s in sets) for b in range(256)))}
    kind = [column[tuple(b in s for s in sets)] for b in range(256)]
    kinds = {allowed: {kind[b] for b in allowed} for allowed in sets}
    alone = [graph.closure([node]) for node in range(len(moves))]

    # Subset construction: a state is the set of nodes that can be active together.  Only
    # nodes with a move or an end tell states apart.
    telling = frozenset(node for node, out in enumerate(moves) if out or node in final)
    first = graph.closure(begins) & telling
    numbers, todo = {frozenset(): 0, first: 1}, [first]
    rows, ends = [[0] * len(column), [0] * len(column)], [0, 0]
    while todo:
        state = todo.pop()
        row = rows[numbers[state]]
        ends[numbers[state]] = sum({final[n] for n in state if n in final})
        targets: list[set[int]] = [set() for _ in column]
        for n in state | (first if anywhere else frozenset()):
            for allowed, to in moves[n]:
                for c in kinds[allowed]:
                    targets[c].add(to)
        for c, nodes in enumerate(targets):
            reached = frozenset().union(*[alone[n] for n in nodes]) & telling
            if anywhere and not reached:
                reached = first
            if reached not in numbers:
                numbers[reached] = len(rows)
                rows.append([0] * len(column))
                ends.append(0)
                todo.append(reached)
            row[c] = numbers[reached]

    # Minimisation: split the states by what they accept, then by where they lead.
    block = {e: i for i, e in enumerate(dict.fromkeys(ends))}
    group = [block[e] for e in ends]
    while True:
        signs = [(group[s], *(group[t] for t in rows[s])) for s in range(len(rows))]
        block = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
        split = [block[sign] for sign in signs]
        if len(block) == len(set(group)):
            break
        group = split
    # States that complete a pattern come last, so one comparison tells them.
    accepts = dict(zip(split, ends))
    order = sorted(range(len(block)), key=lambda g: (accepts[g] > 0, g))
    number = {g: 256 * i for i, g in enumerate(order)}
    sample = dict(zip(split, rows))
    return Automaton(
        moves=[number[split[sample[g][c]]] for g in order for c in kind],
        ends={number[g]: accepts[g] for g in order},
        start=number[split[1]],
        ending=256 * sum(not accepts[g] for g in order),
        dead=number[split[0]],
    )
