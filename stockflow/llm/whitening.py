"""Whitening of vectors by their principal components, with eigenvalues from an exact polynomial.

Components become integers, so the scatter matrix of the distinct vectors is
exact. Its characteristic polynomial is found modulo many primes, in tasks, and
put together by the Chinese remainder theorem. The real roots are isolated by
counting changes of sign and refined to far more digits than a double has. Each
root gives its component by inverse iteration: the matrix less the root is
nearly singular, and solving with it leaves the vector that it sends to zero.

What reaches the driver has the size of the matrix, not of the table. The polynomial has
as many coefficients as vectors have components, each of thousands of bits,
so this is for vectors of up to a few hundred components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.polynomials import coefficient_bits, combined, polynomial_modulo, primes_below, refined_root, root_intervals
from stockflow.llm.vectors import integer_vectors, matrix
from stockflow.runtime import stored

#: Digits of the inverse iteration, and bits of the roots that it starts from.
DIGITS = 90
ROOT_BITS = 200
#: Digits in base 2**24, so that products of two have room to be summed in a double.
PART_BITS = 24
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double"


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The transposed rows times the rows, as Python integers."""
    parts, rest = [], rows
    while rest.any():
        low = (rest + (1 << PART_BITS - 1) & (1 << PART_BITS) - 1) - (1 << PART_BITS - 1)
        parts.append(low.astype(np.float64))
        rest = rest - low >> PART_BITS
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            together = max(1, int(2**53 // max(1, np.abs(a).max() * np.abs(b).max())))
            for k in range(0, len(rows), together):
                exact = (a[k : k + together].T @ b[k : k + together]).astype(np.int64)
                total += exact.astype(object) << PART_BITS * (i + j)
    return total


def summed(table: DataFrame, per_batch, shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum over a table's batches of `per_batch`, a matrix of fixed shape. `kind` is its SQL type."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(per_batch, batches))
        if isinstance(total, np.ndarray):
            i, j = np.nonzero(total)
            values = [Decimal(x) for x in total[i, j]] if total.dtype == object else total[i, j]
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array(values, None if total.dtype != object else pa.decimal128(38, 0))], ["i", "j", "v"])

    out = np.zeros(shape, object if kind.startswith("decimal") else np.float64)
    for i, j, v in table.mapInArrow(add, f"i bigint, j bigint, v {kind}").groupBy("i", "j").agg(F.sum("v")).collect():  # one row for each entry
        out[i, j] = int(v) if out.dtype == object else v
    return out


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """That of an integer matrix without negative eigenvalues; each task takes some of the primes."""
    bits = coefficient_bits(len(scatter), int(scatter.trace()))
    primes = [(p,) for p in islice(primes_below(1 << 31), bits // 30 + 1)]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(scatter, p) for p in batch.column("prime").to_pylist()]
            yield pa.record_batch({"prime": batch.column("prime"), "residues": pa.array(found, pa.list_(pa.int64()))})

    rows = spark.createDataFrame(primes, "prime bigint").mapInArrow(reduce, "prime bigint, residues array<bigint>").collect()
    return combined({r.prime: r.residues for r in rows})


def solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The solution of a x = b in decimals, by elimination with the largest pivots."""
    a, b = a.copy(), b.copy()
    size = len(a)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] or Decimal(10) ** -DIGITS
        factors = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:]
        b[k + 1 :] -= factors[:, None] * b[k]
    for k in range(size - 1, -1, -1):
        b[k] = (b[k] - a[k, k + 1 :] @ b[k + 1 :]) / a[k, k]
    return b


def null_space(scatter: np.ndarray, root: Decimal, count: int) -> np.ndarray:
    """`count` orthonormal rows that the matrix less `root` sends to zero, each with a positive largest entry."""
    decimals = np.vectorize(Decimal, otypes=[object])
    found = decimals(np.random.default_rng(count).integers(1, 1000, (len(scatter), count)).astype(object))
    shifted = decimals(scatter)
    shifted[np.diag_indices(len(scatter))] -= root
    for _ in range(3):
        found = solved(shifted, found)
        for k in range(count):
            for _ in range(2):  # once more for what rounding leaves
                found[:, k] -= found[:, :k] @ (found[:, :k].T @ found[:, k])
                found[:, k] /= (found[:, k] @ found[:, k]).sqrt()
    out = found.T.astype(np.float64)
    return out * np.sign(np.take_along_axis(out, np.abs(out).argmax(axis=1)[:, None], 1))


def principal_components(spark: SparkSession, scatter: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows. Each task takes some of the roots."""
    polynomial = characteristic_polynomial(spark, scatter)
    intervals = root_intervals(polynomial, wanted, ROOT_BITS)
    rows = [(i, str(a), shift, count, above) for i, (a, shift, count, above) in enumerate(intervals)]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, a, shift, count, above in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numerator = int(a)
                if count == 1:
                    numerator, shift = refined_root(polynomial, numerator, shift, above, ROOT_BITS)
                with localcontext(prec=DIGITS):
                    root = Decimal(2 * numerator + 1) / Decimal(2) ** (shift + 1)
                    vectors = null_space(scatter, root, count)
                yield pa.record_batch({"i": pa.array([i] * count), "value": pa.array([float(root)] * count), "vector": pa.array(vectors.tolist())})

    if not rows:
        return np.zeros(0), np.zeros((0, len(scatter)))
    table = spark.createDataFrame(rows, "i bigint, a string, shift bigint, count bigint, above bigint")
    found = sorted(table.mapInArrow(solve, "i bigint, value double, vector array<double>").collect(), key=lambda r: r.i)[:wanted]
    return np.array([r.value for r in found]), np.array([r.vector for r in found])


def whitened(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Vectors (vec_id, embedding) become integers x = floor(scale * component).
    The covariance is that of the n distinct x. `component` counts from 1 in
    the order of falling variance, `whitened` is the distance from the mean along it in
    standard deviations and `explained` its share of the variance. `deviation` is the exact sum of the squares of n * x less the sum of all
    x; it raises an error beyond 64 bits. `identity_error` is the largest difference between the covariance of `whitened`
    over the distinct x and the identity.

    Vectors that are null or have a null or non-finite component take no part; shorter
    ones count as filled up with zeros. Repeated rows give repeated results. Directions without
    variance are no components, so a table with fewer than two distinct vectors gives no rows. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    whole = stored(integer_vectors(vectors, scale), "integer-vectors")
    width = whole.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v")
    fit = stored(whole.select(filled).distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2 or not width:
        return spark.createDataFrame([], WHITENED + ", identity_error double")
    sums = summed(fit, lambda b: matrix(b.column("v"), width, np.int64).astype(object).sum(axis=0)[None], (1, width), "decimal(38,0)")[0]
    near = np.array([s // n for s in sums], np.int64)  # products about this point are small, and give the same scatter
    products = summed(fit, lambda b: exact_products(matrix(b.column("v"), width, np.int64) - near), (width, width), "decimal(38,0)")
    rest = sums - n * near.astype(object)
    scatter = n * products - np.outer(rest, rest)
    values, axes = principal_components(spark, scatter, components)
    explained = values / float(scatter.trace() or 1)

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        return n * (matrix(batch.column("v"), width, np.int64) - near) - rest.astype(np.int64)

    def along(batch: pa.RecordBatch) -> np.ndarray:
        return deviations(batch) @ axes.T / np.sqrt(values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, count = deviations(batch), len(values)
            exact = np.abs(apart).max(initial=0) ** 2.0 * width < 2**63
            squares = (apart**2).sum(axis=1) if exact else [int(x) for x in (apart.astype(object) ** 2).sum(axis=1)]
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            columns = {
                "vec_id": batch.column("vec_id").take(each),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": pa.array(squares, pa.int64()).take(each),
                "whitened": pa.array(along(batch).ravel()),
                "explained": pa.array(np.tile(explained, len(batch))),
            }
            yield pa.record_batch(columns)

    size = len(values)
    means = summed(fit, lambda b: along(b).sum(axis=0)[None], (1, size), "double") / n
    covariance = summed(fit, lambda b: (along(b) - means).T @ (along(b) - means), (size, size), "double") / n
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))
    return whole.mapInArrow(rows, WHITENED).withColumn("identity_error", F.lit(error))
