"""Exact top-k search by inner product with a vector-approximation file.

The approximation of a vector is a cell: each component without its low bits, in one
byte. The scan reads cells only. With a cell, a query has a smallest and a largest
possible score, so vectors whose largest possible score is below the k-th smallest possible
one are out. Of the rest, exact vectors are read in the order of their largest possible scores: first a few
for each query, then those that can still reach the query's k-th exact score. The result is exact.

The stated queries go to the tasks in blocks of a fixed size, one block after
another; each scans all cells once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.vectors import integer_vectors, matrix
from stockflow.runtime import stored

#: Bits of a component's cell, its sign included.
CELL_BITS = 8
#: Queries that are sent to the tasks at once: 8 MB of vectors of 64 components.
QUERY_BLOCK = 1 << 14
#: Cells and queries that are compared at once in a task.
CELLS_AT_ONCE = 1 << 12
QUERIES_AT_ONCE = 1 << 10
#: Exact vectors that are read for each query before its k-th score is looked at, as a multiple of k.
FIRST_READ = 3
CANDIDATES = "query_id bigint, vec_id bigint, most bigint"


def cell_table(vectors: DataFrame, low_bits: int) -> DataFrame:
    """(vec_id, cell): components without their low bits, a byte each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = matrix(batch.column("v"), 0, np.int64) >> low_bits
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cell": pa.array([c.tobytes() for c in cells.astype(np.int8)], pa.binary())})

    return vectors.mapInArrow(cut, "vec_id bigint, cell binary")


def cell_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Cells as rows of `width` numbers, filled up with zeros."""
    return np.stack([np.frombuffer(c.ljust(width, b"\0"), np.int8) for c in column.to_pylist()]).astype(np.float64)


def candidates(cells: DataFrame, query_ids: np.ndarray, queries: np.ndarray, low_bits: int, k: int) -> DataFrame:
    """(query_id, vec_id, most): the vectors of each task that can be among a query's best k, with their largest possible scores."""
    shared = cells.sparkSession.sparkContext.broadcast((query_ids, queries))
    rest = (1 << low_bits) - 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        # By how much the low bits can lower or raise a score.
        lower, raised = rest * np.minimum(queries, 0).sum(axis=1)[:, None], rest * np.maximum(queries, 0).sum(axis=1)[:, None]
        sure = np.full((len(queries), k), -np.inf)  # the k largest of the smallest possible scores, ascending
        found = [np.zeros((3, 0))]
        for batch in batches:
            for start in range(0, len(batch), CELLS_AT_ONCE):
                part = batch.slice(start, CELLS_AT_ONCE)
                cell, ids = cell_matrix(part.column("cell"), queries.shape[1]), part.column("vec_id").to_numpy()
                for q in range(0, len(queries), QUERIES_AT_ONCE):
                    some = slice(q, q + QUERIES_AT_ONCE)
                    scores = (queries[some] @ cell.T) * (1 << low_bits)
                    scores[query_ids[some, None] == ids] = -np.inf
                    sure[some] = np.partition(np.hstack([sure[some], scores + lower[some]]), -k, axis=1)[:, -k:]
                    row, column = np.nonzero(np.isfinite(scores) & (scores + raised[some] >= sure[some].min(axis=1)[:, None]))
                    found.append(np.stack([row + q, ids[column], (scores + raised[some])[row, column]]))
            row, ids, most = np.concatenate(found, axis=1)
            found = [np.stack([row, ids, most])[:, most >= sure.min(axis=1)[row.astype(np.int64)]]]
        row, ids, most = found[0].astype(np.int64)
        yield pa.record_batch({"query_id": query_ids[row], "vec_id": ids, "most": most})

    return cells.mapInArrow(scan, CANDIDATES)


def read_exact(pairs: DataFrame, exact: DataFrame, asked: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) for pairs of a query and a vector."""
    queries = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("bigint"), lambda total, x: total + x)
    return pairs.select("query_id", "vec_id").distinct().join(exact, "vec_id").join(queries, "query_id").select("query_id", "vec_id", product.alias("score"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score, vectors_read): each query's k vectors with the highest inner product, ties to the smaller vec_id.

    Both tables have vec_id and embedding. Components are floor(scale * x). A
    query never finds vectors of its own vec_id. Vectors that are null,
    have no vec_id or have a null or non-finite component take no part;
    shorter vectors count as filled up with zeros. Of repeated rows each is a
    candidate. With fewer than k candidates all are returned. `vectors_read` counts the exact vectors
    that were read for the query.
    """
    spark = vectors.sparkSession
    exact = stored(integer_vectors(vectors.where(F.col("vec_id").isNotNull()), scale), "integer-vectors")
    asked = stored(integer_vectors(queries.where(F.col("vec_id").isNotNull()), scale).dropDuplicates(["vec_id"]), "queries")
    largest, width = exact.agg(F.max(F.array_max(F.transform("v", F.abs))), F.max(F.size("v"))).first()
    low_bits = max(0, int(largest or 0).bit_length() + 1 - CELL_BITS)
    cells = stored(cell_table(exact, low_bits), "cells")
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    found = []
    for number in range(blocks):
        block = asked.where(F.col("block") == number).drop("block")
        table = block.toArrow()  # one block: bounded
        if len(table) and width:
            near = stored(candidates(cells, table.column("vec_id").to_numpy(), matrix(table.column("v"), width)[:, :width], low_bits, k), "candidates")
            found.append(stored(nearest(near, exact, block, k), "nearest-vectors"))
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint, vectors_read bigint")
    return reduce(DataFrame.unionByName, found)


def nearest(near: DataFrame, exact: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best k of the candidates, from exact vectors that are read in two steps."""
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id")
    near = stored(near.withColumn("place", F.row_number().over(by_bound)), "ordered-candidates")
    first = stored(read_exact(near.where(F.col("place") <= FIRST_READ * k), exact, asked), "first-scores")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    later = near.where(F.col("place") > FIRST_READ * k).join(kth, "query_id", "left").where(F.col("kth").isNull() | (F.col("most") >= F.col("kth")))
    later = later.join(first.select("query_id", "vec_id").distinct(), ["query_id", "vec_id"], "left_anti")
    scores = first.unionByName(read_exact(later, exact, asked))
    ranked = scores.withColumn("rank", F.row_number().over(best)).withColumn("vectors_read", F.count(F.lit(1)).over(Window.partitionBy("query_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "vectors_read")
