"""Packing: least padding against all choices of bounds, whole texts and full batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from stockflow.llm import length_buckets
from stockflow.llm.length_buckets import best_bounds, packed_documents


def padded(counts: dict, bounds) -> int:
    return sum(n * min(b for b in bounds if b >= length) for length, n in counts.items())


@pytest.mark.parametrize("seed", range(5))
def test_bounds_pad_least(seed):
    rng = random.Random(seed)
    counts = {rng.randint(0, 60): rng.randint(1, 50) for _ in range(9)}
    bounds = best_bounds(counts, 3)
    assert padded(counts, bounds) == min(padded(counts, [*some, max(counts)]) for some in combinations(counts, 2))
    assert best_bounds(counts, 50) == sorted(counts)
    assert best_bounds({}, 3) == []


def test_sequences_hold_whole_texts_in_full_batches(documents, tokenizer_path, monkeypatch):
    monkeypatch.setattr(length_buckets, "SLICE_TOKENS", 2000)
    rows = packed_documents(documents, tokenizer_path, max_tokens=100, buckets=4, batch_tokens=500).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces, batches = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(tokenizer.encode(r.text).ids) == r.n_tokens <= r.bucket_tokens <= 100
        pieces[r.doc_id][r.piece] = r.text
        batches[r.bucket_tokens, r.batch].append(r.place)
    copies = Counter(r.doc_id for r in documents.collect())
    assert Counter(r.doc_id for r in rows if r.piece == 0) == copies
    for r in documents.collect():
        assert "".join(pieces[r.doc_id][i] for i in range(len(pieces[r.doc_id]))) == (r.text or "")
    for (bound, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) * bound <= 500
    assert len(batches) < len(rows)


def test_texts_without_spaces_are_split_between_characters(spark, tokenizer_path):
    text = "今天天气很好😀" * 100
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    rows = sorted(packed_documents(docs, tokenizer_path, max_tokens=50).collect(), key=lambda r: r.piece)
    assert "".join(r.text for r in rows) == text
    assert sum(r.n_tokens for r in rows) == len(Tokenizer.from_file(tokenizer_path).encode(text).ids)
    assert all(47 <= r.n_tokens <= 50 for r in rows[:-1]) and len(rows) > 10


def test_empty_table(no_documents, tokenizer_path):
    assert packed_documents(no_documents, tokenizer_path).count() == 0
