"""Whitening against floating-point eigenvectors and exact sums; polynomials against known roots."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from stockflow.llm import polynomials, whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def test_polynomial_of_a_matrix_with_known_eigenvalues(spark):
    rng = np.random.default_rng(1)
    factor = rng.integers(-50, 50, (7, 7)).astype(object)
    scatter = factor.T @ factor
    polynomial = whitening.characteristic_polynomial(spark, scatter)
    assert polynomial[-1] == 1 and polynomial[-2] == -scatter.trace()
    power, total = np.eye(7, dtype=int).astype(object), np.zeros((7, 7), object)
    for c in polynomial:  # a matrix is a root of its own polynomial
        total, power = total + c * power, power @ scatter
    assert not total.any()


def test_primes():
    assert list(polynomials.primes_below(30)) == [29, 23, 19, 17, 13, 11, 7, 5, 3]


def test_roots_are_isolated_and_refined():
    roots = [0, 3, 3, Fraction(7, 2), 10**9, 10**9 + 1, 10**9 + 1]
    polynomial = [1]
    for r in map(Fraction, roots):
        shifted, scaled = [0, *(r.denominator * c for c in polynomial)], [r.numerator * c for c in polynomial] + [0]
        polynomial = [a - b for a, b in zip(shifted, scaled, strict=True)]
    found = []
    for a, shift, count, above in polynomials.root_intervals(polynomial, 99, 100):
        if count == 1:
            a, shift = polynomials.refined_root(polynomial, a, shift, above, 100)
        assert a.bit_length() >= 100
        found += [float(Fraction(a) / Fraction(2) ** shift)] * count
    assert found == pytest.approx(sorted(roots[1:], reverse=True), rel=1e-15)


def test_products_are_exact():
    rows = np.random.default_rng(2).integers(-(2**40), 2**40, (300, 3))
    assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def table(spark, vectors):
    rows = [(i, v and [x if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitened_vectors_have_unit_covariance(spark, offset):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(200, 6)) * [9, 5, 5, 2, 1, 0.1] + offset).tolist()
    data += data[:60] + [data[0]] * 100 + [None, [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6]
    rows = whitening.whitened(table(spark, data), components=4, scale=8).collect()
    whole = np.array([[math.floor(8 * c) for c in v] for v in data[:-4]])
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * len(whole)
    got = np.zeros((len(whole), 4))
    for r in rows:
        x = whole[r.vec_id].tolist()
        assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        got[r.vec_id, r.component - 1] = r.whitened
    expected = (whole - distinct.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, signs * expected, atol=1e-6)


def test_equal_variances_give_orthogonal_components(spark):
    rows = whitening.whitened(table(spark, [[1, 0, 0, 5], [0, 1, 0, 5], [0, 0, 1, 5], [-1, 0, 0, 5], [0, -1, 0, 5], [0, 0, -1, 5], [2, 0], [2.0]]), scale=1).collect()
    assert {(r.n, r.identity_error < 1e-12) for r in rows} == {(7, True)}  # the last two are one vector
    rows = whitening.whitened(table(spark, [[1.0, 0], [0, 1.0], [-1.0, 0], [0, -1.0]]), scale=1).collect()
    assert {(r.component, round(r.explained, 12)) for r in rows} == {(1, 0.5), (2, 0.5)}
    assert {r.identity_error < 1e-12 for r in rows} == {True}


def test_tables_without_variance(spark):
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whitened(table(spark, []).limit(0)).count() == 0
