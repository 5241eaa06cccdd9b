"""Packing into length buckets whose bounds minimise padding.

A batch is padded to the upper bound of its bucket. The bounds come from the
lengths of all documents: a histogram, and dynamic programming over it for the
set of bounds with the fewest padded tokens in total. Documents longer than a
sequence are split, so the histogram has a fixed size. In each bucket, batches
take as many sequences as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.token_planes import WordIds
from stockflow.llm.tokens import token_widths
from stockflow.llm.words import small_batches, utf8_rows
from stockflow.runtime import stored

#: Tokens that are numbered together on average; only their last batch can be smaller than its budget.
SLICE_TOKENS = 1 << 22
#: What a row counts for there besides its tokens, so that empty texts are spread too.
ROW_TOKENS = 16
PIECES = "doc_id bigint, piece int, n_tokens int, text string"
#: A character has up to four bytes, each of which can be a token.
LEAST_TOKENS = 4


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds, ascending, of at most `buckets` buckets that pad the given lengths least."""
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    rows = np.append(0, np.cumsum([counts[n] for n in lengths.tolist()]))
    # cost[i]: tokens, padding included, of the i shortest lengths. A new bucket takes the lengths i to j - 1.
    cost, choices = np.append(0.0, np.full(len(lengths), np.inf)), []
    for _ in range(min(buckets, len(lengths))):
        padded = cost[:-1, None] + lengths[None, :] * (rows[None, 1:] - rows[:-1, None]).astype(np.float64)
        padded[np.tril_indices(len(lengths), -1)] = np.inf
        choices.append(np.append(0, padded.argmin(axis=0)))
        cost = np.append(0.0, padded.min(axis=0))
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return bounds[::-1]


def pieces_of(text: bytes, widths: np.ndarray, max_tokens: int) -> Iterator[tuple[int, bytes]]:
    """(tokens, bytes) of a text cut after every `max_tokens` tokens, or up to three fewer where that is inside a character.

    `widths` are the bytes of each of its tokens.
    """
    ends, at = np.append(0, np.cumsum(widths)), 0
    while at < len(widths):
        end = min(at + max_tokens, len(widths))
        while end < len(widths) and text[ends[end]] & 0xC0 == 0x80:
            end -= 1
        yield end - at, text[ends[at] : ends[end]]
        at = end


def sequences(docs: DataFrame, tokenizer_path: str, max_tokens: int) -> DataFrame:
    """(doc_id, piece, n_tokens, text): texts in pieces of at most `max_tokens` tokens, which together are the whole text."""
    with open(tokenizer_path, encoding="utf-8") as f:
        data = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((data, token_widths(Tokenizer.from_str(data))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, widths = shared.value
        ids = WordIds(Tokenizer.from_str(data))
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_rows(batch.column("text")), strict=True):
                tokens = np.frombuffer(ids.of_text(text.decode(errors="replace")), "<u4")
                if len(tokens) <= max_tokens:
                    rows.append((doc_id, 0, len(tokens), text))
                else:
                    rows += [(doc_id, i, *piece) for i, piece in enumerate(pieces_of(text, widths[tokens], max_tokens))]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.record_batch([*arrays[:3], arrays[3].cast(pa.string())], ["doc_id", "piece", "n_tokens", "text"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(split, PIECES)


def by_bound(bounds: list[int], values: dict[int, int]) -> Column:
    """The value of the first bound that isn't below n_tokens."""
    chosen = F.lit(None).cast("bigint")
    for bound in reversed(bounds):
        chosen = F.when(F.col("n_tokens") <= bound, F.lit(values[bound]).cast("bigint")).otherwise(chosen)
    return chosen


def packed_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 42) -> DataFrame:
    """(doc_id, piece, n_tokens, text, bucket_tokens, batch, place): every sequence with its place in a batch.

    Tokens are those of the whole text's encoding. A batch is named by bucket_tokens, the length that its
    sequences are padded to, and batch; it has at most `batch_tokens` tokens
    with padding, or one sequence. Order is random but repeatable. Null and
    empty texts are sequences of length 0. Repeated rows are packed as
    often as they occur. Other columns are left out.
    """
    if max_tokens < LEAST_TOKENS:
        raise ValueError(f"max_tokens must be at least {LEAST_TOKENS}")
    pieces = stored(sequences(docs, tokenizer_path, max_tokens), "sequences")
    counts = {r[0]: r[1] for r in pieces.groupBy("n_tokens").count().collect()}  # at most max_tokens + 1 lengths
    bounds = best_bounds(counts, buckets)
    rows = {b: sum(n for length, n in counts.items() if a < length <= b) for a, b in zip([-1, *bounds], bounds, strict=False)}
    slices = {b: n * (b + ROW_TOKENS) // SLICE_TOKENS + 1 for b, n in rows.items()}
    draw = F.xxhash64(F.lit(seed), "doc_id", "piece", "text")
    pieces = pieces.withColumns({"bucket_tokens": by_bound(bounds, {b: b for b in bounds}), "_draw": draw})
    pieces = pieces.withColumn("_slice", F.pmod("_draw", by_bound(bounds, slices)))
    number = F.row_number().over(Window.partitionBy("bucket_tokens", "_slice").orderBy("_draw", "doc_id", "piece")) - 1
    in_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))))
    batch = F.shiftleft("_slice", 32) + F.floor(F.col("_number") / in_batch)
    return pieces.withColumn("_number", number).select("doc_id", "piece", "n_tokens", "text", "bucket_tokens", batch.alias("batch"), (F.col("_number") % in_batch).alias("place"))
