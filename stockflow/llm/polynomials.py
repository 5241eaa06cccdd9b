"""Exact eigenvalues of integer matrices: characteristic polynomials and their real roots.

A polynomial is the list of its integer coefficients, the constant one first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes in falling order, by trial division."""
    small = [n for n in range(3, math.isqrt(limit) + 1, 2) if all(n % d for d in range(3, math.isqrt(n) + 1, 2))]
    for n in range(limit - 1 | 1, 2, -2):
        if n < limit and all(n % d for d in small if d < n):
            yield n


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2**31, by reduction to Hessenberg form."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pair, swapped = [k + 1, k + 1 + pivots[0]], [k + 1 + pivots[0], k + 1]
        h[pair] = h[swapped]
        h[:, pair] = h[:, swapped]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Row k has the polynomial of the first k rows and columns.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        weights, below = [int(h[k, k])], 1
        for i in range(k, 0, -1):
            below = below * int(h[i, i - 1]) % prime
            weights.append(below * int(h[i - 1, k]) % prime)
        lower = (np.array(weights)[:, None] * found[k::-1] % prime).sum(axis=0)
        found[k + 1] = (np.append(0, found[k, :-1]) - lower) % prime
    return found[size].tolist()


def combined(residues: dict[int, list[int]]) -> list[int]:
    """The numbers nearest to zero that have these residues, by prime."""
    product = math.prod(residues)
    shares = {p: product // p * pow(product // p, -1, p) for p in residues}
    found = [sum(shares[p] * r for p, r in zip(residues, column, strict=True)) % product for column in zip(*residues.values(), strict=True)]
    return [x - product if 2 * x > product else x for x in found]


def coefficient_bits(size: int, trace: int) -> int:
    """Bits that hold each coefficient of a matrix with no negative eigenvalue: means bound products of eigenvalues."""
    mean = math.log2(max(trace / size, 1))
    return int(max(math.log2(math.comb(size, k)) + k * mean for k in range(size + 1))) + 3


def roots_above(polynomial: list[int], numerator: int, shift: int) -> int:
    """How many roots are above numerator / 2**shift, if all roots are real: the changes of sign after moving the origin there."""
    degree = len(polynomial) - 1
    moved = [c << shift * (degree - k) if shift > 0 else c for k, c in enumerate(polynomial)]
    at = numerator << max(-shift, 0)
    for i in range(degree):
        for k in range(degree - 1, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def root_intervals(polynomial: list[int], wanted: int, bits: int) -> list[tuple[int, int, int, int]]:
    """(a, shift, roots, above) from the largest root down, until `wanted` positive roots are found.

    An interval goes from a / 2**shift, itself not included, to (a + 1) / 2**shift;
    `above` counts the roots over it. It has one root, or several that
    agree in their first `bits` bits. All roots have to be real and none negative, so none exceeds their sum.
    """
    size = (-polynomial[-2] // polynomial[-1]).bit_length() + 1
    found, todo = [], [(0, -size, roots_above(polynomial, 0, 0), 0)]
    while todo and sum(f[2] for f in found) < wanted:
        a, shift, over_low, over_high = todo.pop()
        inside = over_low - over_high
        if inside == 1 or (inside and a.bit_length() >= bits):
            found.append((a, shift, inside, over_high))
        elif inside:
            middle = roots_above(polynomial, 2 * a + 1, shift + 1)
            todo += [(2 * a, shift + 1, over_low, middle), (2 * a + 1, shift + 1, middle, over_high)]
    return found


def refined_root(polynomial: list[int], a: int, shift: int, above: int, bits: int) -> tuple[int, int]:
    """(numerator, shift) of the one root in an interval, to so many bits. The leading coefficient is positive."""
    while a.bit_length() < bits:
        a, shift = 2 * a + 1, shift + 1
        value, scale = 0, 1
        for c in reversed(polynomial):  # the value at a / 2**shift times a power of two
            value = (value * a if shift > 0 else value * (a << -shift)) + c * scale
            scale <<= max(shift, 0)
        # The sign tells whether an odd number of roots is larger.
        if not value or (value < 0) == (above % 2 == 1):
            a -= 1
    return a, shift
