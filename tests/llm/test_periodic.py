"""Periodic runs against a search over all periods, and collapsed texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from stockflow.llm import periodic

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words, min_length: int) -> list[tuple[int, int, int]]:
    """Every stretch in which words of some distance are equal; of equal stretches that with the smallest distance."""
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if i - start >= period and length >= min_length:
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng) -> list[int]:
    """Random words over a small vocabulary with planted repetitions, some of them nested."""
    words = rng.integers(1, rng.integers(2, 30), rng.integers(0, 60)).tolist()
    for _ in range(rng.integers(0, 6)):
        part = rng.integers(1, rng.integers(2, 50), rng.integers(1, 40)).tolist()
        repeated = part * int(rng.integers(2, 7)) + part[: rng.integers(0, len(part) + 1)]
        at = rng.integers(0, len(words) + 1)
        words[at:at] = repeated
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_those_of_all_periods(seed, monkeypatch):
    monkeypatch.setattr(periodic, "NUMBERS_AT_ONCE", [1 << 18, 50][seed % 2])
    monkeypatch.setattr(periodic, "LARGEST", [1 << 18, 4, 8][seed % 3])
    rng = np.random.default_rng(seed)
    for _ in range(40):
        words = made_up_words(rng)
        for min_length in (5, 12):
            found = periodic.periodic_runs(np.array(words, np.int64), min_length)
            assert [tuple(r) for r in found.tolist()] == plain_runs(words, min_length)


def test_long_stretch_of_one_word():
    words = np.full(60_000, 7)
    assert periodic.periodic_runs(words, 12).tolist() == [[0, 60_000, 1]]
    words[30_000] = 8
    assert periodic.periodic_runs(words, 12).tolist() == [[0, 30_000, 1], [30_001, 29_999, 1]]


@pytest.mark.parametrize("size", [8, 64, 512, 8192])
def test_convolution_is_exact(size):
    a, b = np.random.default_rng(size).integers(0, periodic.PRIME, (2, size, 2))
    found = periodic.convolved(a.astype(float), b.astype(float))
    for at in (0, 1, size - 1):
        expected = (a.astype(object) * b[(at - np.arange(size)) % size]).sum(axis=0) % periodic.PRIME
        assert found[at].tolist() == expected.tolist()


def test_collapsed_texts(documents, monkeypatch):
    monkeypatch.setattr(periodic, "TEXT_BYTES", 3000)
    rows = periodic.collapse_runs(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(rows) == documents.count() and any(r.runs for r in rows)
    for r in rows:
        words = re.findall(WORD, texts[r.doc_id] or "")
        runs = plain_runs(words, 12) if len(words) < 2000 else [tuple(x) for x in r.runs]
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert re.findall(WORD, r.text or "") == [w for i, w in enumerate(words) if i not in gone]
        assert (r.text is None) == (texts[r.doc_id] is None)
        if not runs:
            assert r.text == texts[r.doc_id]


def test_white_space_stays_and_runs_end_with_their_text(spark):
    line = "a b\tc "
    rows = [(1, "x\n" + line * 4 + "end \n", "r"), (2, "a b c a b c", "r"), (3, "a b c a b c", "r")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(1)
    found = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in periodic.collapse_runs(docs).collect()}
    assert found == {1: ("x\na b\tc end \n", [(1, 12, 3)]), 2: (rows[1][1], []), 3: (rows[2][1], [])}


def test_empty_table(no_documents):
    assert periodic.collapse_runs(no_documents).columns == ["doc_id", "text", "source", "n_words", "runs"]
    assert periodic.collapse_runs(no_documents).count() == 0
