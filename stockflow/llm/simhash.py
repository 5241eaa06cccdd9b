"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

Every document gets a 64-bit fingerprint. Two fingerprints within the Hamming
budget of `max_bits` agree on at least one of `max_bits + 1` blocks of bits, so
fingerprints are grouped once per block by that block's value. Within a group,
pairs of trie nodes are walked down together from the root: a pair adds up the
bits in which its paths differ and is dropped as soon as the sum exceeds the
budget. Groups above a set size are cut again by further blocks of the bits
that are still free, so no group depends on the number of documents.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import unused
from stockflow.llm.words import utf8_rows
from stockflow.operators.components import connected_components
from stockflow.runtime import stored

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Hashes whose bits are counted at once; bounds the memory that a long text takes.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints that one trie holds at most, and that one task call takes on average.
GROUP_ROWS = 1 << 14
#: Node pairs with so few fingerprint pairs below them are compared directly.
LEAF_PAIRS = 32
NODE_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        some = hashes[i : i + HASHES_AT_ONCE]
        set_bits += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(len(some), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8_rows(texts)], pa.int64())

    return of_texts(text)


def narrower_masks(mask: int, max_bits: int) -> list[int]:
    """`mask` with one more block of bits each; two values within `max_bits` agree on a block."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [i * len(free) // (max_bits + 1) for i in range(max_bits + 2)]
    return [mask | sum(1 << b for b in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def candidate_groups(values: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """(fingerprint, mask, shared): fingerprints that agree on the bits of a mask, in groups of bounded size."""
    masks, ready = narrower_masks(0, max_bits), None
    rows = values.select("fingerprint", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    while True:
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("_rows"))
        large = stored(sizes.where(F.col("_rows") > group_rows).drop("_rows"), "large-groups")
        if large.isEmpty():
            return rows if ready is None else ready.unionByName(rows)
        small = rows.join(large, ["mask", "shared"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        narrower = {m: narrower_masks(m, max_bits) for m in masks}
        table = [(signed(m), [signed(x) for x in new]) for m, new in narrower.items()]
        table = values.sparkSession.createDataFrame(table, "mask bigint, _narrower array<bigint>")
        rows = rows.join(large, ["mask", "shared"], "left_semi").join(F.broadcast(table), "mask")
        rows = stored(rows.select("fingerprint", F.explode("_narrower").alias("mask")), "large-group-rows")
        masks = sorted({m for new in narrower.values() for m in new})


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """`labels` (each item's smallest known companion) after linking items i with items j."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels = shorter


def trie_labels(values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value the position of one that it is linked to within its group, itself if none.

    `values` are distinct in a group and ascending there; `starts` has the
    groups' first positions. A trie node is a range of values that share their
    upper bits.
    """
    n = len(values)
    labels = np.arange(n)
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    a, a_end = starts[many], ends[many]
    ones: dict[int, np.ndarray] = {}
    todo = [(63, np.stack([a, a_end, a, a_end, np.zeros_like(a)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > NODE_PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        below = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        leaf = below <= LEAF_PAIRS if bit >= 0 else np.ones(len(below), bool)
        if leaf.any():
            a, _, b, b_end, _ = pairs[:, leaf]
            count, width = below[leaf], b_end - b
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i, j = np.repeat(a, count) + nth // np.repeat(width, count), np.repeat(b, count) + nth % np.repeat(width, count)
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            labels = join_labels(labels, i[near], j[near])
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64))
        a, a_end, b, b_end, differing = pairs
        a_cut, b_cut = a_end - (ones[bit][a_end] - ones[bit][a]), b_end - (ones[bit][b_end] - ones[bit][b])
        apart = a != b
        children = np.concatenate(
            [
                np.stack([a, a_cut, b, b_cut, differing]),
                np.stack([a_cut, a_end, b_cut, b_end, differing]),
                np.stack([a, a_cut, b_cut, b_end, differing + 1]),
                np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, apart],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differing = children
        alive = (a < a_end) & (b < b_end) & (differing <= max_bits) & ((a != b) | (a_end - a > 1))
        if alive.any():
            todo.append((bit - 1, children[:, alive]))
    return labels


def near_links(groups: DataFrame, buckets: int, max_bits: int) -> DataFrame:
    """(a, b): links that join all fingerprints of a group that are linked there, one for each at most."""

    def join_tries(table: pa.Table) -> pa.Table:
        values, mask, shared = (table.column(c).to_numpy() for c in ("fingerprint", "mask", "shared"))
        values = values.view(np.uint64)
        order = np.lexsort((values, shared, mask))
        values, mask, shared = values[order], mask[order], shared[order]
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])))
        labels = trie_labels(values, starts, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[labels[linked]].view(np.int64)})

    bucket = F.pmod(F.xxhash64("mask", "shared"), F.lit(buckets)).alias("_bucket")
    return groups.select("*", bucket).groupBy("_bucket").applyInArrow(join_tries, "a bigint, b bigint")


def first_of_groups(marked: DataFrame, first: Column | str, max_bits: int, group_rows: int) -> DataFrame:
    """(fingerprint, first): for each fingerprint the smallest `first` of all rows that it is linked to."""
    if group_rows < 1 << max_bits:
        raise ValueError("group_rows must be at least 2 to the power of max_bits")
    values = stored(marked.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    buckets = values.count() * (max_bits + 1) // group_rows + 1
    links = near_links(candidate_groups(values.select("fingerprint"), max_bits, group_rows), buckets, max_bits)
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = values.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return stored(named.drop("first").join(smallest, "component").select("fingerprint", "first"), "components")


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits; `component_id` is the smallest doc_id reachable over links. A null,
    empty or blank text has fingerprint 0, which is linked like any other. A
    text with fewer words than a shingle is one shingle. Repeated rows give
    repeated results. A null doc_id counts as larger than any other. Other
    columns are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    firsts = first_of_groups(marked, "doc_id", max_bits, group_rows).withColumnRenamed("first", "component_id")
    return marked.join(firsts, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """`docs` with one document of each group of near duplicates: that with the smallest doc_id.

    Groups are those of `simhash_components`. Rows without a doc_id come last
    in their group. Rows are told apart by doc_id and text, so different texts
    under one doc_id, or without any, are judged each on its own; of rows that
    agree in both, one stays.
    """
    # Plain keys, so that the join and the removal of repeated rows share one shuffle.
    number, content = unused(docs, "_id", "_text")
    keys = {number: F.coalesce("doc_id", F.lit(0)), content: F.xxhash64(F.col("doc_id").isNull(), "text")}
    keyed = docs.withColumns(keys)
    found = fingerprint_column("text", shingle_words).alias("fingerprint")
    marked = keyed.select(F.col("doc_id").isNull().alias("last"), F.col(number).alias("id"), F.col(content).alias("text"), found)
    firsts = first_of_groups(stored(marked, "fingerprints"), F.struct("last", "id", "text"), max_bits, group_rows)
    kept = firsts.select(F.col("first.id").alias(number), F.col("first.text").alias(content)).distinct()
    return keyed.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select(docs.columns)
