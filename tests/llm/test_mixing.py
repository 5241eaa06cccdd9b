"""Mixtures: every document is read, and sources reach the tokens that their weights ask for."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import mixing


@pytest.fixture(scope="module")
def sources(spark):
    sizes = {"large": 900, "middle": 300, "small": 60, None: 30}
    rows = [(i, "word " * (5 + i % 9), s, "x") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], "doc_id bigint, text string, source string, block string")


@pytest.mark.parametrize("max_repeats", [1.0, 2.0, 3.5])
def test_sources_reach_their_budgets(sources, tokenizer_path, max_repeats, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 400)
    mixed = mixing.mixture(sources, tokenizer_path, max_repeats=max_repeats)
    assert mixed.columns == ["doc_id", "text", "source", "pass", "block", "mix_order"]
    rows = mixed.collect()
    size = Tokenizer.from_file(tokenizer_path).encode
    tokens, read, passes = Counter(), Counter(), defaultdict(Counter)
    for r in sources.collect():
        tokens[r.source] += len(size(r.text))
    for r in rows:
        read[r.source] += len(size(r.text))
        passes[r["pass"]][r.doc_id] += 1
    assert len(passes[1]) == sources.count()
    assert all(set(p.values()) == {1} for p in passes.values())
    exponent, largest = mixing.found_exponent(mixing.token_shares(sources.withColumn("n_tokens", F.size(F.split("text", " ")))), max_repeats, 1.0)
    for source, n in tokens.items():
        wanted = n * (n / largest) ** (exponent - 1)
        assert wanted - 14 <= read[source] <= wanted + 1
    assert max(read[s] / tokens[s] for s in tokens) == pytest.approx(max_repeats, rel=0.06)


def test_entropy_target_limits_the_exponent(sources):
    shares = mixing.token_shares(sources.withColumn("n_tokens", F.lit(7)))
    exponent, _ = mixing.found_exponent(shares, 1e9, 0.9)
    p = [n**exponent for n in (900, 300, 60, 30)]
    entropy = -sum(x / sum(p) * math.log(x / sum(p)) for x in p) / math.log(4)
    assert entropy == pytest.approx(0.9, abs=1e-4)
    assert mixing.found_exponent(shares, 1e9, 1.0)[0] == 0


def test_texts_without_spaces_weigh_by_their_tokens(spark, tokenizer_path):
    rows = [(i, "今天天气很好" * 20 if i % 2 else "two words", "unspaced" if i % 2 else "spaced") for i in range(200)]
    mixed = mixing.mixture(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), tokenizer_path)
    rows = Counter(r.source for r in mixed.collect())
    assert rows["unspaced"] == 100
    assert 199 <= rows["spaced"] <= 200  # the last document may not fit


def test_odd_rows_stay(documents, no_documents, tokenizer_path):
    first = mixing.mixture(documents, tokenizer_path).where("pass = 1")
    assert first.count() == documents.count()
    assert mixing.mixture(no_documents, tokenizer_path).count() == 0
