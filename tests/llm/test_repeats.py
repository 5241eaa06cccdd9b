"""Repeated passages against a search of all windows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from stockflow.llm import repeats


def plain_cuts(texts: dict, size: int) -> dict:
    """For each document its words and the positions of those that a smaller document's window covers."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    first: dict = {}
    for k in sorted(words):
        for p in range(len(words[k]) - size + 1):
            first.setdefault(tuple(words[k][p : p + size]), k)
    gone = {k: {q for p in range(len(w) - size + 1) if first[tuple(w[p : p + size])] < k for q in range(p, p + size)} for k, w in words.items()}
    return {k: (len(w), len(gone[k]), [x for i, x in enumerate(w) if i not in gone[k]]) for k, w in words.items()}


@pytest.mark.parametrize("size", [1, 5, 13])
def test_cuts_equal_those_of_all_windows(documents, size, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", 500)
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", 3000)
    monkeypatch.setattr(repeats, "CUT_BYTES", 50_000)
    expected = plain_cuts({r.doc_id: r.text for r in documents.collect()}, size)
    rows = repeats.cut_repeats(documents, size).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == expected[r.doc_id]


def test_kept_text_keeps_its_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, f"first {passage} end"), (2, f"  second\n{passage}\tlast \n"), (None, passage), (4, None), (5, passage)]
    cut = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "  second\tlast \n", None: passage, 4: None, 5: ""}


def test_empty_table(no_documents):
    cut = repeats.cut_repeats(no_documents)
    assert cut.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    assert cut.count() == 0


def test_numbers_survive_packing():
    values = np.array([5, 5, 9, 2**40, 2**62], np.int64)
    assert repeats.unpacked(repeats.packed(values)).tolist() == values.tolist()
