"""Text inside tasks: UTF-8 bytes and their words.

A word is a run of bytes other than the space and the control characters tab
to carriage return. `bytes.split()` cuts at exactly these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
#: A word with the white space before it.
PIECE = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def utf8_rows(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    for text in texts.cast(kind):
        yield text.as_py() or b""


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of a batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as they are and the rest from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sized_slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `size` bytes in a column of texts, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(lengths) - 1) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield batch.slice(a, b - a)


def joined_pieces(text: bytes, kept: np.ndarray) -> bytes:
    """The text without the words that aren't kept and the white space before them."""
    return b"".join(compress(PIECE.findall(text), kept)) + text[len(text.rstrip()) :]
