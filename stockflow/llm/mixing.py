"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are), normalised. The exponent is
found by bisection: the smallest at which no source repeats more often than
allowed and the weights' entropy isn't above its target. The total is such that
the source which repeats least is read exactly once, so no document is lost.

The weights are realised as passes over each source. Whole passes take every
document; the last one takes blocks of documents in a seeded random order until
the source's budget is used up, and of its last block as many documents as fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import unused
from stockflow.llm.tokens import token_counter
from stockflow.runtime import stored

#: Tokens in a block on average.
BLOCK_TOKENS = 1_000_000
#: Exponents tried in one pass over the sources, and passes: the exponent is exact to 16**-5.
TRIED = 15
PASSES = 5


def token_shares(sized: DataFrame) -> DataFrame:
    """(source, tokens, blocks): every source has a block."""
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    return sources.withColumn("blocks", F.greatest(F.ceil(F.col("tokens") / BLOCK_TOKENS), F.lit(1)))


def found_exponent(sources: DataFrame, max_repeats: float, max_entropy: float) -> tuple[float, float]:
    """The exponent, and the tokens of the largest source.

    `max_entropy` is a share of the largest possible entropy, that of equal weights.
    """
    first = sources.agg(F.count(F.lit(1)), F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    count, total, largest, smallest = first
    if not count:
        return 1.0, 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(total))
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(TRIED + 1)]
        sums = [f(F.pow(share, F.lit(t))) for t in tried for f in (F.sum, lambda p: F.sum(p * F.log(share)))]
        row = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        fits = []
        for t, weight, logs in zip(tried, row[::2], row[1::2], strict=True):
            entropy = math.log(weight) - t * logs / weight
            fits.append((largest / smallest) ** (1 - t) <= max_repeats and entropy <= max_entropy * math.log(count) + 1e-12)
        at = fits.index(True) if True in fits else len(tried)
        if at == 0:
            return low, float(largest)
        low, high = tried[at - 1], tried[at] if at < len(tried) else high
    return high, float(largest)


def block_rank(seed: int, number: Column) -> Column:
    """Where a block stands in its source's last pass."""
    return F.xxhash64(F.lit(seed), F.lit("block"), number)


def mixture(docs: DataFrame, tokenizer_path: str, source: str = "source", max_repeats: float = 2.0, max_entropy: float = 1.0, seed: int = 42) -> DataFrame:
    """`docs` once for each time that a document is read, with the columns pass (from 1), block and mix_order.

    Rows of equal mix_order belong to one block, and sorting by it mixes the sources in proportion to their weights. Every document is
    in pass 1. Rows without a source form a source. Null and empty texts have
    no tokens and stay with their pass. Equal rows stay together. Columns named
    pass, block and mix_order are replaced. A source without any token has no weight and is read once.
    """
    docs = docs.drop("pass", "block", "mix_order")
    drawn_by, part_of, planned = unused(docs, "_draw", "_part", "_plan")
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "text")])
    part = F.shiftrightunsigned(draw, 11) / F.lit(float(2**53))
    n_tokens = token_counter(docs.sparkSession, tokenizer_path)
    sized = stored(docs.select(F.col(source).alias("source"), draw.alias("draw"), part.alias("part"), n_tokens("text").alias("n_tokens")), "sized-documents")
    sources = stored(token_shares(sized), "sources")
    exponent, largest = found_exponent(sources.where("tokens > 0"), max_repeats, max_entropy)
    repeats = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(largest), F.lit(exponent - 1))).otherwise(1.0)
    plan = sources.select("source", "blocks", F.floor(repeats + 1e-9).alias("whole"), F.floor((repeats - F.floor(repeats + 1e-9)) * F.col("tokens")).alias("budget"))

    # The last pass ends in the block with which the source's budget is used up.
    blocks = F.floor(F.col("part") * F.col("blocks"))
    dealt = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(plan["source"], "draw", "n_tokens", "budget", blocks.alias("block"))
    sums = dealt.groupBy("source", "budget", "block").agg(F.sum("n_tokens").alias("n_tokens")).withColumn("rank", block_rank(seed, F.col("block")))
    before = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("rank")) - F.col("n_tokens")
    last = sums.withColumn("before", before).where(F.col("before") <= F.col("budget")).groupBy("source").agg(F.max_by(F.struct("block", "rank", "before"), "rank").alias("last"))
    last = stored(last.select("source", "last.*"), "last-blocks")
    inside = dealt.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")) & (dealt["block"] == last["block"]))
    used = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("draw")) + F.col("before")
    final = inside.withColumn("used", used).where(F.col("used") <= F.col("budget")).groupBy("source").agg(F.max("draw").alias("last_draw"))
    ends = last.join(final.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select(F.col("source").alias("_source"), "rank", "last_draw")
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(F.struct("source", "blocks", "whole", "rank", "last_draw").alias(planned))
    plan = stored(plan, "mixture-plan")

    drawn = docs.withColumns({drawn_by: draw, part_of: part}).join(plan, F.col(source).eqNullSafe(F.col(planned)["source"]))
    found = F.col(planned)
    drawn = drawn.withColumn("block", F.floor(F.col(part_of) * found["blocks"]))
    rank = block_rank(seed, F.col("block"))
    again = (rank < found["rank"]) | ((rank == found["rank"]) & (F.col(drawn_by) <= found["last_draw"]))
    passes = F.sequence(F.lit(1), (found["whole"] + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))
    drawn = drawn.withColumn("pass", F.explode(passes))
    order = F.xxhash64(F.lit(seed), "pass", "block", source).alias("mix_order")
    return drawn.select(*docs.columns, "pass", "block", order)
