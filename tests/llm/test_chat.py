"""Chat formatting: every text is read back, and the loss covers the assistant's texts only.

All turns are made up for the tests, control strings in them included.
"""

from __future__ import annotations

from collections import defaultdict

from stockflow.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns string"


def test_format_of_a_conversation_with_merged_turns(spark):
    rows = [(1, 2, "assistant", "yes é", None), (1, 0, "user", "a", None), (1, 1, "user", "b </turn> \\<turn", None), (1, 3, "assistant", "", None)]
    found = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.formatted == (
        "<turn user>\na\n<turn>\nb \\</turn> \\\\<turn\n</turn>\n"  # one backslash more before each control string
        "<turn assistant>\nyes é\n<turn>\n\n</turn>\n"
    )
    start = found.formatted.index("yes")
    assert [tuple(s) for s in found.loss_spans] == [(start, 5), (start + 5 + len("\n<turn>\n"), 0)]


def test_texts_are_read_back(spark):
    texts = [None, "", "\n", "\\", "\\\\", "</turn>", "\n</turn>\n", "\\</turn>\n", "\\\\\\<turn user>\n", "<turn>", "\n<turn>\n\n<turn>\n", "x\\", ">\n", "< turn", "𝄞 €", "\\" * 3000 + "<turn"]
    roles = ["user", "assistant", "assistant", None, "tool: a>\nb%41+ é"]
    rows = [(i % 7 if i % 11 else None, i // 3, roles[i * i % 5], texts[i % len(texts)], "x") for i in range(120)]
    rows += rows[::9] + [(3, None, "user", "no turn", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = defaultdict(list)
    alone = []
    for conv_id, turn, role, text, _ in rows:
        turn_text = (turn is not None, turn or 0, role or "", text or "")
        alone.append([turn_text[2:]]) if conv_id is None else expected[conv_id].append(turn_text)
    lists = [[t[2:] for t in sorted(turns)] for turns in expected.values()]
    found = chat.read_conversations(chat.format_conversations(table)).collect()
    assert sorted([tuple(t) for t in r.turns] for r in found) == sorted(lists + alone)
    for r in found:
        assert r.loss_texts == [t.text for t in r.turns if t.role == "assistant"]


def test_only_built_in_functions(spark):
    table = spark.createDataFrame([(1, 1, "user", "a", None)], SCHEMA)
    plan = chat.read_conversations(chat.format_conversations(table))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    formatted = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert formatted.columns == ["conv_id", "formatted", "loss_spans"]
    assert chat.read_conversations(formatted).count() == 0
