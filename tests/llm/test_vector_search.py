"""A block of vectors searched for many queries at once, against all products (made-up vectors)."""

from __future__ import annotations

import numpy as np
import pytest

from chitwise.llm.vector_search import search_block


@pytest.mark.parametrize("rows", [3, 20, 2000])
def test_a_block_gives_each_query_its_largest_products(rows):
    vectors = np.random.default_rng(3).standard_normal((rows, 12))
    vectors[rows // 2 :] = vectors[: rows - rows // 2]  # copies: the smaller id comes first
    ids, asked = np.arange(rows) * 7, np.arange(0, rows, 3)
    longest = float(np.sqrt((vectors**2).sum(axis=1)).max())
    parts = list(search_block(ids, vectors, ids[asked], vectors[asked], longest, 20, 1e-9))
    query, found, score = (np.concatenate(column) for column in zip(*parts))
    for q in asked:
        exact = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -exact)) if i != q][:20]
        mine = query == ids[q]
        assert found[mine].tolist() == ids[order].tolist() and score[mine].tolist() == exact[order].tolist()
