"""What the single jobs write: tables and feeds of the hand-worked daily example, read back."""

from __future__ import annotations

import pytest

import golden
from stockflow import jobs
from stockflow.sinks.store import current_folder, read_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("outputs"))
    golden.write_tables(spark, path)
    return path


def test_consolidated_table_has_warehouse_columns_and_no_reason(spark, folder, tmp_path):
    out = f"{tmp_path}/table"
    assert jobs.consolidate_stock(spark, folder, golden.AS_OF, out).count() == 4
    table = read_table(spark, out)
    assert "motivo" not in table.columns
    assert {r["codigo"]: (r["ATE_disponible"], r["VES_disponible"]) for r in table.collect()} == {
        "A1": (5.0, 8.0), "B2": (0.0, 3.9), "C3": (-2.5, 0.0), "D4": (0.0, 0.0),
    }


def test_line_report_has_a_folder_per_line_in_display_order(spark, folder, tmp_path):
    out = f"{tmp_path}/lines"
    rows = jobs.line_report(spark, folder, golden.AS_OF, out).orderBy("orden_reporte").collect()
    assert [(r["linea"], r["orden_reporte"], r["codigo"]) for r in rows] == [("ESCRITURA", 1, "B2"), ("ESCRITURA", 2, "A1")]
    stored = spark.read.parquet(f"{current_folder(spark, out + '/table')}/linea=ESCRITURA").collect()
    assert [(r["codigo"], r["posicion"]) for r in stored] == [("B2", 1), ("A1", 1)]


def test_history_report_has_a_column_per_date_and_a_workbook(spark, folder, tmp_path):
    trend = jobs.history_report(spark, folder, str(tmp_path)).collect()
    assert {r["codigo"]: r["stock_ultimo"] for r in trend} == {"A1": 6.0, "B2": 0.0}
    table = read_table(spark, f"{tmp_path}/table")
    assert {r["codigo"]: (r["2024-01-01"], r["2024-01-02"]) for r in table.collect()} == {"A1": (20.0, 5.0), "B2": (0.0, 3.0)}
    assert list(tmp_path.glob("workbook/*.xlsx"))


def test_feeds_are_written_as_json(spark, folder, tmp_path):
    found = jobs.search_feed(spark, folder, golden.AS_OF, f"{tmp_path}/search").collect()
    assert {r["codigo"]: r["keywords"] for r in found} == {"A1": "775001 a1 azul lapiz", "B2": "1775002 775002 b2 borrador", "D4": "d4 regla"}
    assert read_table(spark, f"{tmp_path}/search", "json").count() == 3
    assert jobs.stock_feed(spark, folder, golden.AS_OF, f"{tmp_path}/stock").count() == 6
    assert {r["codigo"] for r in read_table(spark, f"{tmp_path}/stock", "json").collect()} == {"A1", "B2", "C3"}


def test_an_invalid_stock_feed_leaves_the_old_one(spark, folder, tmp_path, monkeypatch):
    out = f"{tmp_path}/stock"
    jobs.stock_feed(spark, folder, golden.AS_OF, out)
    monkeypatch.setattr(jobs.reports, "feed_violations", lambda records: records)
    jobs.stock_feed(spark, folder, golden.AS_OF.replace(day=7), out)
    assert read_table(spark, out, "json").where("codigo = 'A1'").first()["stock_referencial"] == 8


def test_quarantined_lines_have_their_own_table(spark, folder, tmp_path):
    jobs.stock_line_quarantine(spark, folder, f"{tmp_path}/bad")
    stored = read_table(spark, f"{tmp_path}/bad").collect()
    assert {r["sheet_row"]: r["reason"] for r in stored} == {4: "bad_predespacho", 6: "no_code"}


def test_stage_counts(spark, folder):
    counts = dict(jobs.stage_counts(spark, folder, golden.AS_OF).collect())
    assert counts == {
        "stock_lines": 7, "stock_kept": 6, "stock_products": 4, "master": 4, "general": 2,
        "special": 3, "lines": 1, "consolidated": 4, "history": 8,
    }
