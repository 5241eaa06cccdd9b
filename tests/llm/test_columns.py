"""Columns of the documents that are named like an operator's own pass through unchanged."""

from __future__ import annotations

import pytest

from stockflow.llm import host_quality, length_buckets, mixing, periodic, repeats, sharding, simhash

NAMES = ["_id", "_text", "_last", "_bucket", "_draw", "_source", "_place", "_first", "_part", "_plan", "_measures", "_good_host", "_slice", "_number", "_BLOCK"]
TEXT = "one of many made up words that go on and on without saying anything at all number"


@pytest.fixture(scope="module")
def marked(spark):
    rows = [(i, f"{TEXT} {i}" if i % 5 else TEXT, f"s{i % 2}", *[f"{name} {i}" for name in NAMES]) for i in range(40)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" if c != "doc_id" else "doc_id bigint" for c in ["doc_id", "text", "source", *NAMES]))


@pytest.mark.parametrize("name", ["quality", "near", "repeats", "mixing", "shards", "periodic"])
def test_clashing_columns_stay(marked, name, tokenizer_path, tmp_path):
    apply = {
        "quality": host_quality.keep_good_documents,
        "near": simhash.drop_near_duplicates,
        "repeats": repeats.cut_repeats,
        "mixing": lambda docs: mixing.mixture(docs, tokenizer_path),
        "shards": lambda docs: sharding.write_shards(docs, str(tmp_path / "shards"), 3),
        "periodic": periodic.collapse_runs,
    }[name]
    rows = apply(marked).collect()
    assert rows
    for r in rows:
        assert [r[c] for c in NAMES] == [f"{c} {r.doc_id}" for c in NAMES]


def test_packing_ignores_other_columns(marked, tokenizer_path):
    assert length_buckets.packed_documents(marked, tokenizer_path).count() == marked.count()
