"""Piece counts against greedy matching that builds the pieces."""

from __future__ import annotations

import os
import random

import pytest

from stockflow.llm.piece_counts import PieceCounter, piece_counts, read_vocabulary


def greedy(word: bytes, starting: set, continuing: set) -> int:
    at, pieces, known = 0, 0, starting
    while at < len(word):
        end = next((e for e in range(len(word), at - 1, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        at, pieces, known = end, pieces + 1, continuing
    return pieces


@pytest.mark.parametrize("space", [[], [b""]])
def test_counts_equal_greedy_matching(space):
    rng = random.Random(5)
    for _ in range(60):
        starting, continuing = ({bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))} for _ in range(2))
        starting.update(space)
        counter = PieceCounter(sorted(starting), sorted(continuing))
        for _ in range(200):
            word = bytes(rng.choices(b"abcd" if rng.random() < 0.1 else b"abc", k=rng.randint(1, 12)))
            assert counter[word] == greedy(word, starting, continuing), (word, starting, continuing)


@pytest.mark.parametrize("word", ["今天天气很好", "한국어", "ประเทศไทย"])
def test_words_without_a_starting_piece_are_spelled(word):
    starting, continuing = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = PieceCounter(starting, continuing)[word.encode()]
    assert pieces == greedy(word.encode(), set(starting), set(continuing)) > 1


def test_documents_sum_their_words(documents, no_documents):
    pieces = ([b"the", b"h", b"g"], [bytes([b]) for b in range(256)] + [b"ouse"])
    counter = PieceCounter(*pieces)
    texts = {r.doc_id: (r.text or "").encode().split() for r in documents.collect()}
    rows = piece_counts(documents, pieces).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert (r.n_words, r.n_pieces) == (len(texts[r.doc_id]), sum(counter.count(w) for w in texts[r.doc_id]))
    assert piece_counts(no_documents, pieces).count() == 0
