"""Nearest vectors. The vectors are random."""

import numpy as np
import pyarrow as pa

from gamepulse.llm import vector_search


def test_few_candidates_need_an_exact_product(monkeypatch):
    vectors = np.random.default_rng(1).standard_normal((4_000, 64))
    table = pa.table({"vec_id": np.arange(4_000), "vector": pa.array(list(vectors))})
    table = table.append_column("code", vector_search.codes(table["vector"].combine_chunks()))
    queries = pa.table({"query_id": np.arange(0, 4_000, 100), "vector": pa.array(list(vectors[::100]))})
    compared = []
    exact = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, left, right: compared.append(len(left)) or exact(how, left, right))
    found = vector_search.best_in_block(queries, table, 10).to_pydict()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(40), np.arange(0, 4_000, 100)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean(np.array(found["vec_id"]).reshape(40, 10) == nearest) > 0.95
    assert sum(compared) < 0.5 * scores.size
