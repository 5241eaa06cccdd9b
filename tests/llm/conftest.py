"""Small tables with odd rows, made up for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of and river stone winter light a house letter green moved under café 東京 over, said. quick old".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))


def odd_texts() -> list[str | None]:
    shared = prose(1, 40)
    texts = [prose(i, 20 + 7 * i) for i in range(12)]
    return [
        None,
        "",
        " \t\n",
        "one",
        shared,
        shared,
        *texts,
        texts[3],
        texts[3],
        texts[5] + " tail",
        texts[6] + "\n" + shared,
        shared + "  " + texts[7],
        prose(99, 30_000),
        "again and again " * 60,
        "x" * 5000,
        "a b  c\r\nd  e",
    ]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """doc_id, text and more; every tenth row twice, and one without an id."""
    rows = [(3 * i, t, f"src{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(odd_texts())]
    rows += rows[::10]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string, n_words string")
