"""Periodic runs: stretches of text that say the same few words over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that has at least two periods and that no neighbouring word extends.

Runs are found by block convolution at dyadic scales. At each scale the words
are cut into blocks, and each block is compared with all places that start two to four block lengths
after it: words are numbers, and the sum of squared differences
between the block and each place comes from one convolution, by a
number-theoretic transform, so without rounding. Where the sum is zero, the
distance is a period of the words there. Neighbouring blocks with one distance are
joined, and the stretch is extended word by word to where it ends. A run's period is at most its
length less the period, so every run holds a whole block of the scale that fits its period.

Blocks that can't match are left out before: a block needs each of its words again within the
window, and in a run that is known already, only multiples of its period match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from stockflow.llm.words import joined_pieces, sized_slices, utf8_rows

#: 7 * 2**20 + 1 is prime, and 3 generates its units: transforms have up to 2**20 places. Sums of 64 products are exact in doubles.
PRIME, GENERATOR, MATRIX = 7 * 2**20 + 1, 3, 64
#: The longest block that is compared; its window has to fit into a transform.
LARGEST = 1 << 18
#: Bytes of text whose words are searched together, and numbers that are transformed together.
TEXT_BYTES = 1 << 21
NUMBERS_AT_ONCE = 1 << 18
#: The smallest block. Its window starts one word on, so that it covers all shorter periods too.
SMALLEST = 2
LEAST_LENGTH = 5
#: The distance to a word's next place, where it has none.
NEVER = 1 << 62
RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))


def modulo(x: np.ndarray) -> np.ndarray:
    """Remainders of whole numbers below 2**53, for which the rounded quotient has the right floor."""
    return x - np.floor(x / PRIME) * PRIME


@lru_cache(128)
def powers(root: int, rows: int, columns: int) -> np.ndarray:
    """root**(i * j) in row i and column j, modulo the prime."""
    each = [1]
    for _ in range(rows * columns - 1):
        each.append(each[-1] * root % PRIME)
    return np.array(each, np.float64)[np.outer(np.arange(rows), np.arange(columns))]


def transformed(x: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each column. `root` is a root of unity of the column's length.

    Short transforms are products with a matrix of powers; longer ones are put together from these.
    """
    size, columns = x.shape
    if size <= MATRIX:
        return modulo(powers(root, size, size) @ x)
    rest = size // MATRIX
    parts = modulo(powers(pow(root, rest, PRIME), MATRIX, MATRIX) @ x.reshape(MATRIX, -1)).reshape(MATRIX, rest, columns)
    turned = modulo(parts * powers(root, MATRIX, rest)[:, :, None]).transpose(1, 0, 2).reshape(rest, -1)
    return transformed(turned, pow(root, MATRIX, PRIME)).reshape(size, columns)


def convolved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cyclic convolution of columns whose length is a power of two, modulo the prime."""
    root = pow(GENERATOR, (PRIME - 1) // len(a), PRIME)
    products = modulo(transformed(a, root) * transformed(b, root))
    return modulo(transformed(products, pow(root, -1, PRIME)) * pow(len(a), -1, PRIME))


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each column the sum of squared differences, modulo the prime, between a block and each place in its window."""
    size, places = len(blocks), len(windows) - len(blocks) + 1
    turned = np.zeros((1 << (len(windows) - 1).bit_length(), blocks.shape[1]))
    padded = np.zeros_like(turned)
    turned[-np.arange(size) % len(turned)] = blocks
    padded[: len(windows)] = windows
    sums = np.cumsum(np.vstack([np.zeros_like(windows[:1]), modulo(windows**2)]), axis=0)
    return modulo(modulo(blocks**2).sum(axis=0) + sums[size:] - sums[:places] - 2 * convolved(turned, padded)[:places])


def occurrences(words: np.ndarray, starts: np.ndarray, size: int, low: int, high: int, decided: Callable) -> np.ndarray:
    """Two rows, start and distance, of each block and place in its window, `low` to `high` - 1 words on, that agree in all `size` words.

    Pairs that are `decided` without comparing words are left out.
    """
    found = []
    at_once = max(1, NUMBERS_AT_ONCE // (4 * size))
    for i in range(0, len(starts), at_once):
        some = starts[i : i + at_once]
        blocks = modulo(words[np.arange(size)[:, None] + some].astype(np.float64))
        windows = modulo(words.take(np.arange(low, high + size - 1)[:, None] + some, mode="clip").astype(np.float64))
        distance, block = np.nonzero(squared_differences(blocks, windows) == 0)
        start, distance = some[block], distance + low
        found.append(np.stack([start, distance])[:, ~decided(start, distance)])
    start, distance = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    same = agreement(words, start, start + distance, 1, size) >= size  # a sum can be a multiple of the prime
    return np.stack([start[same], distance[same]])


def agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, enough: int | None = None) -> np.ndarray:
    """How many words agree from positions a and b on, forwards or backwards by `step`. At `enough` words it may stop."""
    length, left, width = np.zeros(len(a), np.int64), np.arange(len(a)), 4
    while len(left):
        going = []
        at_once = NUMBERS_AT_ONCE // width + 1
        for i in range(0, len(left), at_once):
            some = left[i : i + at_once]
            offsets = step * (length[some, None] + np.arange(width))
            same = words.take(a[some, None] + offsets, mode="clip") == words.take(b[some, None] + offsets, mode="clip")
            whole = same.all(axis=1)
            length[some] += np.where(whole, width, same.argmin(axis=1))
            going.append(some[whole & (length[some] < (enough or len(words)))])
        left, width = np.concatenate(going), min(2 * width, 1 << 12)
    return length


def periodic_runs(words: np.ndarray, min_length: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `min_length` words, by start and period. Words are numbers from 1 on."""
    n = len(words)
    words = np.concatenate([[0], words, [0]])  # so that every stretch ends
    order = np.argsort(words, kind="stable")
    again = np.full(n + 2, NEVER)
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], order[1:] - order[:-1], NEVER)
    found, size = np.zeros((0, 3), np.int64), SMALLEST
    farthest = again[1 : 1 + n // size * size].reshape(-1, size).max(axis=1)
    while len(farthest):
        low, high = (1 if size == SMALLEST else 2 * size), 4 * size
        starts = 1 + size * np.flatnonzero(farthest < high)
        block = min(size, LARGEST)
        known = found[2 * found[:, 2] <= block]
        known = np.concatenate([np.zeros((1, 3), np.int64), known[np.argsort(known[:, 0])]])
        ends = known[:, 0] + known[:, 1]
        farther = np.maximum.accumulate(np.where(ends >= np.maximum.accumulate(ends), np.arange(len(ends)), 0))

        def holding(start: np.ndarray, known=known, ends=ends, farther=farther) -> tuple[np.ndarray, np.ndarray]:
            """Where the known run begins and ends that begins by `start` and goes on farthest."""
            run = farther[np.searchsorted(known[:, 0], start, "right") - 1]
            return known[run, 0], ends[run]

        def decided(start: np.ndarray, distance: np.ndarray, block=block, holding=holding) -> np.ndarray:
            """Whether known runs show that two equal blocks aren't in a new run.

            Either one run holds both, or the runs that hold them begin and end apart, so that words differ there, before one distance is full.
            """
            (a, a_end), (b, b_end) = holding(start), holding(start + distance)
            one, b, b_end = a_end >= start + distance + block, b - distance, b_end - distance
            held = np.minimum(a_end, b_end) >= start + block
            short = np.minimum(a_end, b_end) - np.maximum(a, b) < distance
            return one | held & short & (a != b) & (a_end != b_end)

        starts = starts[holding(starts)[1] < starts + high - 1 + block]
        # Windows wider than a transform are searched in parts.
        parts = [(low, high)] if size == block else [(w, w + 2 * block) for w in range(low, high, 2 * block)]
        start, distance = np.concatenate([occurrences(words, starts, block, a, b, decided) for a, b in parts], axis=1)
        if len(start):
            order = np.lexsort((start, distance))
            start, distance = start[order], distance[order]
            first = np.append(True, (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + block))
            last = np.append(first[1:], True)
            begin, end, period = start[first], start[last] + block, distance[first]
            begin = begin - agreement(words, begin - 1, begin - 1 + period, -1)
            end = end + agreement(words, end, end + period, 1)
            twice = end - begin >= period
            found = np.concatenate([found, np.stack([begin, end - begin + period, period], axis=1)[twice]])
        size *= 2
        farthest = farthest[: len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]  # multiples of a period have the same stretch
    found = found[smallest & (found[:, 1] >= min_length)]
    return found[np.lexsort((found[:, 2], found[:, 0]))] - [1, 0, 0]


class Numbers(dict):
    """Numbers keys from 1 on as they are first asked for."""

    def __missing__(self, key: bytes | int) -> int:
        self[key] = number = len(self) + 1
        return number


def numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, one after another with a number of its own after each text; and where each text starts."""
    known = Numbers()
    numbers, starts = [], [0]
    for i, text in enumerate(texts):
        words = [*text.split(), i]
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        starts.append(starts[-1] + len(words))
    return np.concatenate([np.zeros(0, np.int64), *numbers]), np.array(starts)


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """`docs` with each periodic run cut down to its first period, and the column runs: (start, length, period) of each run.

    Runs have at least `min_length` words and two periods; words are numbered
    from 0. A word stays unless some run has it after that run's first period. Kept words keep the white
    space before them. A null text stays null and has no runs, like an empty one. Repeated rows give repeated
    results. A column named runs is replaced.
    """
    if min_length < LEAST_LENGTH:
        raise ValueError(f"min_length must be at least {LEAST_LENGTH}")
    docs = docs.drop("runs")
    at = docs.columns.index("text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text", TEXT_BYTES):
            texts = list(utf8_rows(batch.column("text")))
            words, starts = numbered(texts)
            runs = periodic_runs(words, min_length)
            begin, length, period = runs.T
            steps = np.bincount(begin + period, minlength=len(words) + 1) - np.bincount(begin + length, minlength=len(words) + 1)
            gone = np.cumsum(steps) > 0
            owner = np.searchsorted(starts, begin, "right") - 1
            for i in np.unique(owner):
                texts[i] = joined_pieces(texts[i], ~gone[starts[i] : starts[i + 1] - 1])
            kept = pa.array(texts, pa.binary(), mask=np.array(batch.column("text").is_null())).cast(pa.string())
            fields = [pa.array(x) for x in (begin - starts[owner], length, period)]
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, [f.name for f in RUNS.elementType]))
            yield batch.set_column(at, "text", kept).append_column("runs", lists)

    return docs.mapInArrow(collapse, StructType([*docs.schema, StructField("runs", RUNS)]))
