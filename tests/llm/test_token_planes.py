"""Token files: ids equal those of the tokenizer, and files survive a round trip."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import token_planes
from stockflow.llm.files import read_file


def test_documents_are_found_at_their_ids(documents, tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    index = token_planes.write_token_files(documents, str(tmp_path / "ids"), tokenizer_path, 2)
    rows = sorted(tuple(r) for r in token_planes.read_token_files(index).collect())
    expected, start = [], 0
    for doc_id, text in sorted(((r.doc_id, r.text or "") for r in documents.collect())):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows == expected


@pytest.mark.parametrize("text", ["", " ", "a", " a  b", "a \n b\t c ", "It's we'll 12 34,5. (x) --", "naïve. café, 東京 ", "end <|endoftext|> of", " a  b\x1c c", "Word.\nNext, 'tis", "a b.\nC\nd, e\n\nf g\n h <|endoftext|>\nx é.\né"])
def test_cut_texts_have_the_same_ids(text, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = np.frombuffer(token_planes.WordIds(tokenizer).of_text(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_blocks_can_be_read_from_any_block_on(tmp_path, monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 100)
    ids = np.random.default_rng(1).integers(0, 2**32, 1234, dtype=np.uint32)
    writer = token_planes.PlaneWriter(str(tmp_path / "x.planes"))
    writer.add(7, ids[:500].tobytes())
    writer.add(8, b"")
    writer.add(9, ids[500:].tobytes())
    writer.close()
    with read_file(str(tmp_path / "x.planes")) as file:
        footer = token_planes.read_footer(file)
        assert (footer["docs"].tolist(), footer["counts"].tolist()) == ([7, 8, 9], [500, 0, 734])
        assert b"".join(token_planes.read_blocks(file, footer, 5)) == ids[500:].tobytes()


def test_empty_table(no_documents, tokenizer_path, tmp_path):
    index = token_planes.write_token_files(no_documents, str(tmp_path / "ids"), tokenizer_path, 2)
    assert token_planes.read_token_files(index).count() == 0
