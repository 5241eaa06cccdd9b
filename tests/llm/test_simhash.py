"""Near-duplicate groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from stockflow.llm.simhash import drop_near_duplicates, simhash_components, trie_labels


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(values: dict) -> dict:
    """The smallest key reachable over pairs of values that differ in three bits at most."""
    label = {k: k for k in values}
    while True:
        new = {k: min(label[j] for j in values if (values[j] ^ values[k]).bit_count() <= 3) for k in values}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("group_rows", [8, 1 << 14])
def test_groups_equal_those_of_all_pairs(documents, group_rows):
    values = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    expected = groups(values)
    rows = simhash_components(documents, group_rows=group_rows).collect()
    assert len(rows) == documents.count()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == {(k, v, expected[k]) for k, v in values.items()}


def test_tries_link_what_all_pairs_link():
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s for s in seeds}
    for s in seeds:
        for _ in range(20):
            values.add(s := s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    ordered = sorted(values)
    labels = trie_labels(np.array(ordered, np.uint64), np.array([0]), 3)
    expected = groups(dict(enumerate(ordered)))
    assert labels.tolist() == [expected[i] for i in range(len(ordered))]


def test_one_document_of_each_group_stays(documents):
    expected = groups({r.doc_id: plain_fingerprint(r.text) for r in documents.collect()})
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_different_texts_without_or_under_one_id_all_stay(spark):
    texts = ["some lonely words stand here", "other words are found there", "a third text is about something else"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, "nothing of this is like the others"), (8, texts[2]), (None, texts[2])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_rows_without_id_and_empty_tables(spark, no_documents):
    rows = spark.createDataFrame([(None, "some lonely words stand here"), (4, "other words are found there")], "doc_id bigint, text string")
    assert drop_near_duplicates(rows).count() == 2
    assert simhash_components(no_documents).count() == 0
    assert drop_near_duplicates(no_documents).count() == 0
