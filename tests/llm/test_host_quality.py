"""Quality measures against plain counting, and verdicts on made-up hosts."""

from __future__ import annotations

import re

from stockflow.llm.host_quality import host_verdicts, judged_documents, keep_good_documents


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    places: dict = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed


def test_measures_equal_plain_counts(spark, documents):
    more = spark.createDataFrame([(900, "# a & b\n# a & b\n\n\n# a & b", None, None), (901, "é|é $5 <b> 100%", "x", None)], documents.schema)
    docs = documents.unionByName(more)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = judged_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_hosts_are_judged_by_shrunk_rates(spark):
    rows = [("bad", i < 190) for i in range(200)] + [("good", i < 10) for i in range(400)] + [(None, False)] * 50
    rows += [(f"small{k}", i < k % 2) for k in range(40) for i in range(4)] + [("unlucky", True)]
    found = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, broken boolean")).collect()}
    assert len(found) == 44
    assert [h for h, r in found.items() if not r.host_kept] == ["bad"]
    assert 0.5 < found["bad"].host_rate < 0.95
    assert found["unlucky"].host_rate < 1


def test_filter_keeps_the_rows_that_are_judged_good(documents, no_documents):
    good = {r.doc_id for r in judged_documents(documents).where("kept").collect()}
    kept = keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == good
    assert kept.count() == documents.where(documents.doc_id.isin(list(good))).count()
    assert keep_good_documents(no_documents).count() == 0
    assert judged_documents(no_documents).count() == 0
