"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

Every word starts a suffix of its document. Suffixes are dealt into groups that
fit into a task's memory: the first word picks a range of groups, sized by how
many suffixes start with such words, and where one group isn't enough a longer
prefix picks the group in that range. Only the tree's node at the depth of the
shortest repeat that counts is needed from each suffix, so a suffix is kept as
the 64-bit hash of that many words with its place. In a group, sorting brings
the suffixes below each node together; a node that several documents share is
internal, and all its places but those in the smallest doc_id are repeats.
Neighbouring repeats join into maximal repeated passages when texts are cut.

Nodes are told apart by hash: among n windows about n * n / 2**65 pairs of
different windows are taken for equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.columns import unused
from stockflow.llm.words import joined_pieces, utf8_rows

#: Slots of the histogram of first words: a fixed number, whatever the vocabulary.
SLOTS = 1 << 16
#: Suffixes in a group, and words that a task gathers before it sends them to their groups.
GROUP_SUFFIXES = 1 << 19
WORDS_AT_ONCE = 1 << 19
#: Distinct words whose hashes a task remembers.
REMEMBERED = 1 << 17
#: Bytes of text that are cut together.
CUT_BYTES = 1 << 23
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each word, computed once; emptied when it holds very many words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MULTIPLIER
    return values ^ values >> np.uint64(29)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words, from the hashes of runs of half the length."""
    if size == 1:
        return words
    half = window_hashes(words, size // 2)
    n = len(words) - size + 1
    both = mixed(half[:n]) + half[size // 2 : size // 2 + n]
    return mixed(both) + words[size - 1 :] if size % 2 else mixed(both)


def first_word_counts(docs: DataFrame) -> np.ndarray:
    """How many words fall into each slot of the histogram, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in utf8_rows(batch.column("text")):
                counts += np.bincount((word_hashes(text, known) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    total = np.zeros(SLOTS, np.int64)
    rows = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    for slot, n in rows.collect():  # one row for each slot at most
        total[slot] = n
    return total


def packed(values: np.ndarray) -> bytes:
    """Ascending or small numbers: differences, byte by byte in planes, compressed."""
    steps = np.diff(values, prepend=0).astype(np.int64)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents and word positions that `packed_places` has packed."""
    n = 8 + int.from_bytes(data[:8], "little")
    return unpacked(data[8:n]), unpacked(data[n:])


def packed_places(owners: np.ndarray, starts: np.ndarray) -> bytes:
    head = packed(owners)
    return len(head).to_bytes(8, "little") + head + packed(starts)


def repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each suffix's node is in a smaller document too. `docs` ascend."""
    order = np.argsort(hashes, kind="stable")  # so each node starts with its smallest document
    ordered = hashes[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    smallest = docs[order[first]][np.cumsum(first) - 1]
    flags = np.empty(len(hashes), bool)
    flags[order] = docs[order] > smallest
    return flags


def dealt(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the places that have it, in their order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(keys[part[0]]), part


def repeat_places(docs: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """(_bucket, places): starts of windows that repeat from a smaller document, by bucket of documents."""
    counts = first_word_counts(docs)
    before = (np.cumsum(counts) - counts).astype(np.float64)

    def bucket_rows(doc_ids: np.ndarray, starts: np.ndarray) -> list[tuple[int, bytes]]:
        out = []
        for bucket, part in dealt(np.mod(doc_ids, buckets)):
            part = part[np.lexsort((starts[part], doc_ids[part]))]
            out.append((bucket, packed_places(doc_ids[part], starts[part])))
        return out

    def batch_of(decided: list[tuple[int, bytes]], groups: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        """Decided places travel beside the groups, under negative numbers."""
        rows = [(-1 - b, None, x) for b, x in decided] + groups
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["group", "hashes", "places"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        ids: list[int] = []
        texts: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            order = np.argsort(np.array(ids, np.int64), kind="stable")
            windows, owners, starts, slots = [], [], [], []
            for k in order:
                windows.append(window_hashes(texts[k], min_words))
                n = len(windows[-1])
                owners.append(np.full(n, ids[k], np.int64))
                starts.append(np.arange(n, dtype=np.int64))
                slots.append((texts[k][:n] % np.uint64(SLOTS)).astype(np.int64))
            hashes, owner, start, slot = map(np.concatenate, (windows, owners, starts, slots))
            flags = repeated(hashes, owner)
            left = ~flags
            share = mixed(hashes[left]).astype(np.float64) / 2.0**64
            group = ((before[slot[left]] + share * counts[slot[left]]) / GROUP_SUFFIXES).astype(np.int64)
            hashes_left, owner_left, start_left = hashes[left], owner[left], start[left]
            groups = []
            for g, part in dealt(group):
                groups.append((g, hashes_left[part].tobytes(), packed_places(owner_left[part], start_left[part])))
            return batch_of(bucket_rows(owner[flags], start[flags]), groups)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_rows(batch.column("text")), strict=True):
                words = word_hashes(text, known) if doc_id is not None else []
                if len(words) >= min_words:
                    ids.append(doc_id)
                    texts.append(words)
                    held += len(words)
                if held >= WORDS_AT_ONCE:
                    yield sent()
                    ids, texts, held = [], [], 0
        if ids:
            yield sent()

    def trees(rows: pa.Table) -> pa.Table:
        group, data = rows.column("group")[0].as_py(), rows.column("places").to_pylist()
        if group < 0:
            found = [(-1 - group, x) for x in data]
        else:
            owner, start = map(np.concatenate, zip(*map(places, data), strict=True))
            hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()])
            order = np.argsort(owner, kind="stable")
            hashes, owner, start = hashes[order], owner[order], start[order]
            flags = repeated(hashes, owner)
            found = bucket_rows(owner[flags], start[flags])
        return pa.table({"_bucket": pa.array([b for b, _ in found], pa.int64()), "places": pa.array([x for _, x in found], pa.binary())})

    sent = docs.select("doc_id", "text").mapInArrow(suffixes, "group bigint, hashes binary, places binary")
    return sent.groupBy("group").applyInArrow(trees, "_bucket bigint, places binary")


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Flags of the words that the windows at `starts` cover."""
    starts = starts[starts <= n_words - size]
    steps = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + size, minlength=n_words + 1)
    return np.cumsum(steps)[:n_words] > 0


def cut_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """`docs` with every passage removed that a smaller doc_id has too, and the columns n_words and n_removed.

    A passage is `min_words` or more consecutive words. It stays in the
    document with the smallest doc_id that has it, also where it repeats
    there. What is kept keeps its white space; a removed word goes with the
    white space before it. A null text stays null, and a text that is removed
    as a whole becomes empty or blank; no row goes. Rows without a doc_id have
    no place in that order: they stay as they are and nothing is removed for
    them. Rows that share a doc_id are taken as copies of one document.
    Columns named n_words and n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // CUT_BYTES + 1
    while any(buckets % d == 0 for d in range(2, math.isqrt(buckets) + 1)):  # a prime, so that ids in even steps reach every bucket
        buckets += 1
    dealt_to = unused(docs, "_bucket")[0]
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        found = [places(x) for x in marks.column("places").to_pylist()]
        owners, starts = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in range(2))
        order = np.argsort(owners, kind="stable")
        owners, starts = owners[order], starts[order]
        ids = texts.column("doc_id").fill_null(0).to_numpy()
        first = np.searchsorted(owners, ids)
        last = np.where(texts.column("doc_id").is_valid().to_numpy(), np.searchsorted(owners, ids, "right"), first)
        kept, n_words, n_removed = [], [], []
        for text, known, a, b in zip(utf8_rows(texts.column("text")), texts.column("text").is_valid().to_pylist(), first, last, strict=True):
            gone = 0
            total = len(text.split())
            if a < b:
                flags = covered(starts[a:b], min_words, total)
                gone = int(flags.sum())
                text = joined_pieces(text, ~flags)
            kept.append(text if known else None)
            n_words.append(total)
            n_removed.append(gone)
        at = names.index("text")
        texts = texts.select(names).set_column(at, "text", pa.array(kept, pa.binary()).cast(pa.string()))
        return texts.append_column("n_words", pa.array(n_words, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64()))

    bucket = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(buckets)).cast("bigint")
    marks = repeat_places(docs, min_words, buckets).groupBy("_bucket")
    return docs.withColumn(dealt_to, bucket).groupBy(dealt_to).cogroup(marks).applyInArrow(cut, schema)
