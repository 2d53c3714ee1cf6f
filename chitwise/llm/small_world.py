"""A hierarchical navigable small-world graph, built and searched in batches."""

from __future__ import annotations

import numpy as np

LINKS = 16
BATCH = 512


class SmallWorld:
    """Layers of links between unit vectors, from few nodes at the top to all at the
    bottom.  A search walks down the layers and widens to a beam at the bottom."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 3) -> None:
        self.vectors = vectors
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")  # higher nodes come first in every layer
        self.layers: list[np.ndarray] = []
        for level in range(height.max(initial=0), -1, -1):
            members = order[: int((height >= level).sum())]
            self.layers.append(np.full((len(vectors), 2 * LINKS), -1))
            at = min(len(members), 2 * LINKS)
            self._join(members[:at], members[None, :at].repeat(at, axis=0))
            self.entry = members[0]
            while at < len(members):
                new = members[at : at + min(at, BATCH)]
                self._join(new, self.search(vectors[new], beam)[0])
                at += len(new)

    def _join(self, nodes: np.ndarray, near: np.ndarray) -> None:
        """Link nodes with the best of those near them, in both directions."""
        layer = self.layers[-1]
        closest = self._best(nodes, near, LINKS)
        layer[nodes, :LINKS] = closest
        source, target = np.repeat(nodes, LINKS), closest.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        touched, first, count = np.unique(target[order], return_index=True, return_counts=True)
        back = np.full((len(touched), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(touched)), count), np.arange(len(order)) - np.repeat(first, count)] = source[order]
        layer[touched] = self._best(touched, np.hstack([layer[touched], back]), 2 * LINKS)

    def _best(self, nodes: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """The closest of each node's candidates, without itself and repeats; a quarter of
        the places goes to far ones, which keep the graph navigable."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        alike = np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[nodes])
        alike[near < 0] = -np.inf
        order = np.argsort(-alike, axis=1)
        near = np.take_along_axis(near, order, axis=1)
        if near.shape[1] > keep:
            far = keep // 4
            spread = np.linspace(keep - far, near.shape[1] - 1, far).astype(int)
            near = np.hstack([near[:, : keep - far], near[:, spread]])
        out = np.full((len(nodes), keep), -1)
        out[:, : near.shape[1]] = near
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the nodes in its beam, best first, and their cosines; places
        that stay empty hold -1."""
        start = np.full((len(queries), 1), self.entry)
        for layer in self.layers[:-1]:
            start = self._walk(layer, queries, start, 4)[0]
        return self._walk(self.layers[-1], queries, start, beam)

    def _walk(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows, follow = np.arange(len(queries))[:, None], max(2, beam // 16)
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for -1
        seen[:, -1] = True

        def cosines(nodes: np.ndarray, who: np.ndarray) -> np.ndarray:
            return np.where(nodes < 0, -np.inf, np.einsum("nkd,nd->nk", self.vectors[nodes], queries[who]))

        nodes = np.full((len(queries), beam), -1)
        nodes[:, : min(beam, start.shape[1])] = start[:, :beam]
        seen[rows, nodes] = True
        alike = cosines(nodes, rows[:, 0])
        open_ = nodes >= 0
        active = rows[:, 0]
        while len(active):
            # Follow the best unexplored nodes of every beam that has any: two, or more in a
            # wide beam, which takes long to put in order.
            rank = np.where(open_[active], alike[active], -np.inf)
            pick = np.argpartition(-rank, min(follow, beam) - 1, axis=1)[:, :follow]
            chosen = np.where(np.take_along_axis(rank, pick, axis=1) > -np.inf, np.take_along_axis(nodes[active], pick, axis=1), -1)
            open_[active[:, None], pick] = False
            next_ = np.where(chosen[:, :, None] < 0, -1, layer[chosen]).reshape(len(active), -1)
            next_ = np.sort(next_, axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            next_[seen[active[:, None], next_]] = -1
            seen[active[:, None], next_] = True
            all_nodes = np.hstack([nodes[active], next_])
            all_alike = np.hstack([alike[active], cosines(next_, active)])
            all_open = np.hstack([open_[active], next_ >= 0])
            best = np.argpartition(-all_alike, beam - 1, axis=1)[:, :beam]
            nodes[active], alike[active], open_[active] = (np.take_along_axis(x, best, axis=1) for x in (all_nodes, all_alike, all_open))
            active = active[open_[active].any(axis=1)]
        order = np.argsort(-alike, axis=1)
        return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(alike, order, axis=1)
