"""Conversations as training text, with the stretches that a loss covers.

The rows of a conversation are collected and sorted by turn, and adjacent turns
of one role are merged into one block:

    <turn user>
    first text
    <turn>
    second text
    </turn>

A block's first line names its role, percent-encoded. `<turn>` on a line of its own parts
merged texts. Where a text itself has `<turn` or `</turn`, one backslash goes
before it and the backslashes that stand there already, so every text can be
read back as it was. All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END, NEXT = "\n</turn>\n", "\n<turn>\n"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn)", r"\\$1")


def unescaped(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn)", "$1")


def head(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def merged_turns(turns: Column | str) -> Column:
    """Blocks (role, texts) of sorted turns (role, text): neighbours of one role share a block."""
    blocks = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(done: Column, turn: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = F.coalesce(last["role"] == turn["role"], F.lit(False))
        return F.when(same, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(turns, blocks, add)


def loss_spans(blocks: Column | str) -> Column:
    """(start, length) in characters of each text of the learned role in the formatted blocks."""

    def parts(block: Column) -> Column:
        opening = F.length(head(block["role"]))
        return F.transform(
            block["texts"],
            lambda text, i: F.struct(
                F.when(i == 0, opening).otherwise(len(NEXT)).alias("before"),
                F.length(text).alias("length"),
                F.when(i == F.size(block["texts"]) - 1, len(END)).otherwise(0).alias("after"),
                (block["role"] == LEARNED).alias("learned"),
            ),
        )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["before"]
        span = F.array(F.struct(start.alias("start"), part["length"].alias("length")))
        spans = F.when(part["learned"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((start + part["length"] + part["after"]).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(F.flatten(F.transform(blocks, parts)), none, add)["spans"]


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of `turns` (conv_id, turn, role, text).

    `loss_spans` are the places (start, length), in characters from 0, of the
    assistant's texts. A null text is empty and a null role has the empty name.
    Turns of equal number are ordered by role and text, and those without one come
    first. Repeated rows are turns like any other. A row without a conv_id is a
    conversation of its own. Other columns are ignored. A conversation is one
    value, so it has to fit into one.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    rows = turns.select("conv_id", alone, "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    collected = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    safe = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text")))
    blocks = collected.select("conv_id", merged_turns(safe).alias("blocks"))
    formatted = F.transform("blocks", lambda b: F.concat(head(b["role"]), F.array_join(b["texts"], NEXT), F.lit(END)))
    return blocks.select("conv_id", F.array_join(formatted, "").alias("formatted"), loss_spans("blocks").alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_texts, chars) from the result of `format_conversations`.

    `turns` are structs (role, text), one for each row that was formatted;
    `loss_texts` are the texts at the loss spans, and `chars` is the length of the formatted text.
    """

    def texts_of(block: Column) -> Column:
        line = F.substring_index(block, ">\n", 1)
        role = F.url_decode(F.substring(line, len("<turn ") + 1, F.length(line)))
        texts = F.split(F.substring(block, F.length(line) + len(">\n") + 1, F.length(block)), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.split("formatted", END)
    turns = F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), texts_of))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.select("conv_id", turns.alias("turns"), learned.alias("loss_texts"), F.length("formatted").cast("bigint").alias("chars"))
