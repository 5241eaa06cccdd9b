"""From raw documents to training batches: filter, de-duplicate, mix and pack.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import host_quality, length_buckets, mixing, repeats, simhash
from stockflow.llm.tokens import tokenizer_file
from stockflow.runtime import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that mostly do."""
    return host_quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; n_chars follows the text."""
    cut = repeats.cut_repeats(docs, min_words=13)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of small sources up to twice."""
    return mixing.mixture(docs, tokenizer_file(), max_repeats=2.0).select(docs.columns)


def packed_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences in batches of like length."""
    return length_buckets.packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("length buckets", packed_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
