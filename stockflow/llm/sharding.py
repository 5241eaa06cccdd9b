"""Shuffled shards of a corpus, by an external shuffle in two passes.

The first pass scatters documents uniformly, by a seeded hash, into buckets
that fit into a task's memory. The second permutes each bucket with a seeded
Fisher-Yates shuffle. The buckets one after another are then a random order of
the whole corpus, and its rows go to the shards in turn, so that row counts
differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.columns import unused
from stockflow.runtime import stored

#: Bytes of text in a bucket on average.
BUCKET_BYTES = 1 << 24


def text_size(text: str = "text"):
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 42) -> DataFrame:
    """Write `docs` in random order to `shards` shards as Parquet under `folder` and read them back.

    Adds the columns shard (from 0) and slot, the row's place in its shard,
    without gaps. The order depends on the rows and the seed only. Null and
    empty texts are rows like any other, and repeated rows are all kept.
    Columns named shard and slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    drawn, dealt_to, place_in, first_of = unused(docs, "_draw", "_bucket", "_place", "_first")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    draws = stored(docs.select(draw.alias("draw"), text_size().alias("size")), "draws")
    buckets = (draws.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1
    bucket = F.pmod("draw", F.lit(buckets)).alias(dealt_to)
    counts = draws.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy(dealt_to).rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select(dealt_to, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(first_of)), "buckets")

    names = docs.columns

    def permute(rows: pa.Table) -> pa.Table:
        draws, ids = rows.column(drawn).to_numpy(), rows.column("doc_id").fill_null(0).to_numpy()
        order = np.lexsort((ids, draws))  # rows arrive in any order after a lost task
        order = order[np.random.default_rng([seed, len(order), int(draws.view(np.uint64).min())]).permutation(len(order))]
        return rows.take(pa.array(order)).select([*names, dealt_to]).append_column(place_in, pa.array(np.arange(len(order))))

    schema = StructType([*docs.schema, StructField(dealt_to, LongType()), StructField(place_in, LongType())])
    dealt = docs.withColumn(drawn, draw).withColumn(dealt_to, F.pmod(drawn, F.lit(buckets)))
    shuffled = dealt.groupBy(dealt_to).applyInArrow(permute, schema).join(firsts, dealt_to)
    place = F.col(first_of) + F.col(place_in)
    placed = shuffled.withColumns({"shard": (place % shards).cast("int"), "slot": F.floor(place / shards)}).drop(dealt_to, first_of, place_in)
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
