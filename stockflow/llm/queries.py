"""The operators applied to whole tables of a folder, each with production parameters.

Functions take a session and the folder of tables, or the table itself, and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    chat,
    host_quality,
    length_buckets,
    mixing,
    periodic,
    piece_counts,
    repeats,
    sharding,
    simhash,
    token_planes,
    vector_search,
    warc,
    whitening,
)
from stockflow.llm.tokens import tokenizer_file
from stockflow.runtime import scratch_path, stored

END_ID = 2
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _one_spaced(text: str) -> Column:
    """The words of a text joined by single spaces; a null text has none."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as files of compressed id planes; per document, where its ids are and their checksum."""
    index = token_planes.write_token_files(_table(spark, folder, "documents"), scratch_path(spark, "token-planes"), tokenizer_file(), END_ID)
    return token_planes.read_token_files(index)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product among all embeddings, for every fiftieth of them."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are read in which pass so that small sources weigh more, up to twice their size."""
    return mixing.mixture(_table(spark, folder, "documents"), tokenizer_file()).select("doc_id", "source", "pass", "block", "mix_order")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as batches of sequences of like length, with the least padding."""
    return length_buckets.packed_documents(_table(spark, folder, "documents"), tokenizer_file())


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to eight shuffled shards of equal row counts; per document, where it is."""
    shards = sharding.write_shards(_table(spark, folder, "documents"), scratch_path(spark, "shards"), SHARDS)
    return shards.select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many word pieces each document has, under greedy longest match."""
    return piece_counts.piece_counts(_table(spark, folder, "documents"), piece_counts.read_vocabulary(tokenizer_file()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, by its own text and by its host."""
    judged = host_quality.judged_documents(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "host", "host_rate")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it is in."""
    found = simhash.simhash_components(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are in passages that earlier documents have, and a digest of the rest."""
    cut = repeats.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), min_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_one_spaced("text"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads them back; per page, its payload's digest and kind of record."""
    manifest = warc.write_archives(_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(manifest)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back; per conversation, digests of its turns and of what the loss covers."""
    back = chat.read_conversations(stored(chat.format_conversations(turns), "formatted-conversations"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: the longest one, and digests of all of them and of the text without their repetitions."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), _one_spaced("text").alias("words"))
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("words", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Every embedding along the sixteen components with the largest variance, in standard deviations."""
    return whitening.whitened(vectors, components=16, scale=scale)
