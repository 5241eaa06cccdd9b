"""Web archives: a round trip, and the same files for the same pages."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from stockflow.llm import warc

PAGE = "<html>" + "made-up page " * 20 + "</html>"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(9, "http://a.example/x", PAGE), (4, "http://b.example/a b\r\n", PAGE), (7, None, None), (8, "http://c.example", ""), (5, "u", "short"), (6, "v", "short")]
    rows += [(i, f"http://d.example/{i}", "é" * (i * 37 % 300) + "\r\n\r\n" + str(i % 50)) for i in range(100, 260)] + [(12, "http://e.example", PAGE), (4, "http://b.example/again", PAGE)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, refers_to string")


def test_round_trip(pages, tmp_path):
    manifest = warc.write_archives(pages, str(tmp_path / "w"), file_bytes=3000)
    rows = warc.read_archives(manifest).collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for k in sorted(payloads):
        first.setdefault(payloads[k], k)
    assert len(rows) == pages.count()
    for r in rows:
        data = payloads[r.page_id]
        revisit = len(data) >= 100 and first[data] < r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[data]) if revisit else ("response", None))
    assert {r.record_type for r in rows} == {"revisit", "response"}
    files = manifest.collect()
    assert sum(f.records for f in files) == len(rows)
    assert all(Path(f.path).stat().st_size == f.bytes for f in files)
    assert all(gzip.decompress(Path(f.path).read_bytes()).startswith(b"WARC/1.1\r\n") for f in files)


def test_same_pages_give_same_files(pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "STRETCH_BYTES", 20_000)
    found = []
    for name, table in (("a", pages), ("b", pages.repartition(7)), ("c", pages.coalesce(1))):
        files = warc.write_archives(table, str(tmp_path / name), file_bytes=3000).collect()
        found.append({Path(f.path).name: Path(f.path).read_bytes() for f in files})
    assert found[0] == found[1] == found[2]
    assert len({name.split("-")[1] for name in found[0]}) > 2 and len(found[0]) > 5


def test_payloads_under_one_page_id_and_pages_without_one(spark, tmp_path):
    other = PAGE.replace("made-up", "another")
    rows = [(1, "u", PAGE), (2, "v", PAGE), (2, "v", other), (None, "w", PAGE), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = warc.read_archives(warc.write_archives(table, str(tmp_path / "w"))).collect()
    digest = {k: hashlib.sha256(k.encode()).hexdigest() for k in (PAGE, other, "")}
    expected = [(None, digest[""], "response", None), (None, digest[PAGE], "response", None), (1, digest[PAGE], "response", None), (2, digest[PAGE], "revisit", 1), (2, digest[other], "response", None)]
    assert {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in found} == set(expected)


def test_empty_table(pages, tmp_path):
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0
