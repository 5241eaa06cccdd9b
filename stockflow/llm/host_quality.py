"""Quality rules for documents, with a verdict for each host.

A document fails on its own if it has very few words or repeats itself a lot.
A host whose documents mostly break the rules is rejected as a whole: its rate
of failures is shrunk towards that of all hosts with a beta prior fitted to the
hosts, so a few bad documents don't condemn a small host.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.columns import unused
from stockflow.llm.words import WHITE_SPACE, utf8_rows
from stockflow.runtime import stored

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
REPEAT_WORDS = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINES_PERCENT = 30
#: Hosts are rejected if more than this share of their documents breaks a rule.
MAX_HOST_RATE = 0.5
#: Bounds of the correlation within hosts: the prior weighs as much as 9 to 999 documents.
CORRELATION = (0.001, 0.1)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeat_words(words: list[bytes]) -> int:
    """Words in windows of five that occur more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WORDS)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    found = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WORDS):
        covered[i : i + len(found)] |= found
    return int(covered.sum())


def measures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    chars = len(text.translate(None, WHITE_SPACE + CONTINUATION))
    lines = [x for x in text.split(b"\n") if x.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeat_words(words)


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    rows = [measures(t) for t in utf8_rows(texts)]
    columns = np.array(rows, np.int64).reshape(len(rows), len(MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], list(MEASURES))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rule_broken(m: Column) -> Column:
    """Any of the rules that count against a host."""
    symbols = 100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"]
    lines = 100 * m["n_dup_lines"] > MAX_DUPLICATE_LINES_PERCENT * m["n_lines"]
    return base_failed(m) | symbols | lines


def host_verdicts(rows: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host, host_kept, host_rate) from (host, broken): one row for each host, null included.

    The beta prior has the mean of all documents. Its weight follows from how
    much hosts differ beyond chance, by the analysis-of-variance estimate of
    the correlation within hosts.
    """
    hosts = stored(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("broken").cast("bigint")).alias("failed")), "hosts")
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"), F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("f2"),
    ).first()
    mean, correlation = (total["failed"] / total["n"] if total["n"] else 0.0), 0.0
    between = total["hosts"] - 1
    chance = mean * (1 - mean)
    if between > 0 and chance > 0:
        spread = total["f2"] - total["n"] * mean**2
        correlation = (spread - between * chance) / ((total["n"] - total["n2"] / total["n"] - between) * chance or 1.0)
    correlation = min(max(correlation, CORRELATION[0]), CORRELATION[1])
    weight = 1 / correlation - 1
    rate = (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select("host", (rate <= max_rate).alias("host_kept"), rate.alias("host_rate"))


def judged_documents(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(doc_id, host, n_words, ..., base_failed, host_rate, kept) for every document.

    A null text has no words and fails. Documents without a host are judged
    together as one host. Repeated rows count as often as they occur. Other
    columns are ignored.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), text_measures("text").alias("m"))
    measured = stored(measured, "text-measures")
    verdicts = host_verdicts(measured.select("host", rule_broken(F.col("m")).alias("broken")), max_host_rate)
    failed = base_failed(F.col("m"))
    joined = measured.join(verdicts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
    return joined.select("doc_id", "host", "m.*", failed.alias("base_failed"), "host_rate", (~failed & F.col("host_kept")).alias("kept"))


def keep_good_documents(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of `docs` that pass, with their columns; texts are measured in place, not shuffled."""
    m = text_measures("text")
    verdicts = host_verdicts(docs.select(F.col(host).alias("host"), m.alias("m")).select("host", rule_broken(F.col("m")).alias("broken")), max_host_rate)
    measured, good_host = unused(docs, "_measures", "_good_host")
    good = verdicts.where("host_kept").select(F.col("host").alias(good_host))
    passed = docs.withColumn(measured, m).where(~base_failed(F.col(measured))).drop(measured)
    return passed.join(good, F.col(host).eqNullSafe(F.col(good_host)), "left_semi")
