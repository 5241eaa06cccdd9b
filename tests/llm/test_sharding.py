"""Shards: all rows, equal counts, gapless slots, and the same order for the same seed."""

from __future__ import annotations

from collections import Counter

from stockflow.llm import sharding


def test_shards_hold_all_rows_in_a_repeatable_order(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    runs = [sharding.write_shards(docs, str(tmp_path / str(i)), 4, seed) for i, (docs, seed) in enumerate([(documents, 1), (documents.repartition(3), 1), (documents, 2)])]
    assert set(runs[0].columns) == {*documents.columns, "slot", "shard"}
    orders = [{(r.shard, r.slot): r.doc_id for r in run.collect()} for run in runs]
    assert orders[0] == orders[1] != orders[2]
    assert Counter(tuple(r) for r in runs[0].select(documents.columns).collect()) == Counter(tuple(r) for r in documents.collect())
    counts = Counter(shard for shard, _ in orders[0])
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all({slot for s, slot in orders[0] if s == shard} == set(range(n)) for shard, n in counts.items())


def test_empty_table(no_documents, tmp_path):
    assert sharding.write_shards(no_documents, str(tmp_path / "none"), 4).count() == 0
