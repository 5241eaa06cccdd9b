"""Best matches against the scores of all pairs."""

from __future__ import annotations

import math

import numpy as np

from stockflow.llm import vector_search


def test_matches_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 50)
    monkeypatch.setattr(vector_search, "CELLS_AT_ONCE", 64)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(vector_search, "FIRST_READ", 1)
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=8) * (10 if i % 11 == 0 else 1)).astype(np.float32).tolist() for i in range(400)}
    vectors |= {i: vectors[5] for i in range(400, 430)}  # ties
    vectors |= {500: None, 501: [1.0, None] * 4, 502: [math.nan] * 8, 503: [math.inf] * 8, 504: [0.0] * 8, 505: [9.0, 9.0]}
    table = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], "vec_id bigint, embedding array<float>, score string").repartition(3)
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (k for k in whole if k % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)]
    found = vector_search.top_k(table, table.where("vec_id % 5 = 0")).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(expected)
    read = {r.query_id: r.vectors_read for r in found}
    assert sum(read.values()) < len(read) * len(whole) / 4  # most vectors are ruled out by their cells


def test_few_candidates_and_empty_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    table = spark.createDataFrame([(1, [1.0, -1.0]), (2, [-1.0, 0.5]), (None, [1.0, 1.0])], schema)
    assert {tuple(r)[:4] for r in vector_search.top_k(table, table).collect()} == {(1, 1, 2, -98304), (2, 1, 1, -98304)}
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0
    assert vector_search.top_k(table.limit(0), table).count() == 0
