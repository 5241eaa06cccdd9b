"""Token counts of texts, as the tokenizer gives them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from stockflow.llm.token_planes import WordCounts
from stockflow.llm.words import utf8_rows


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[str], Column]:
    """A function of a text column that counts each text's tokens; a null text has none."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = WordCounts(Tokenizer.from_str(shared.value))
        for texts in batches:
            yield pa.array([counts.of_text(t.decode(errors="replace")) for t in utf8_rows(texts)], pa.int64())

    return count


def token_widths(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer stands for."""
    widths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for piece, i in tokenizer.get_vocab(with_added_tokens=False).items():
        widths[i] = len(piece)  # one character for each byte
    for i, added in tokenizer.get_added_tokens_decoder().items():
        widths[i] = len(added.content.encode())
    return widths
