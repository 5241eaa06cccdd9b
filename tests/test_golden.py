"""The hand-worked daily example: consolidation, reports, feeds, snapshot and trend."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from stockflow.plans import reports
from stockflow.plans.context import DailyContext
from stockflow.sinks.store import read_snapshot_store, read_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    golden.write_tables(spark, path)
    return path


@pytest.fixture(scope="module")
def ctx(spark, folder):
    return DailyContext(spark, folder, golden.AS_OF)


def test_consolidated(ctx):
    rows = {
        r["codigo"]: tuple(r)[1:]
        for r in ctx.consolidated.select(
            "codigo", "orden", "u_por_caja", "stock_referencial", "stock_ayer", "stock_hace_una_semana"
        ).collect()
    }
    assert rows == {
        "A1": (2, 12, 8, 6, 20),
        "B2": (0, 1, 3, 0, 0),
        "C3": (0, 1, 0, 0, 0),
        "D4": (0, 1, 0, 0, 0),
    }


def test_master_wins_and_flags_dropped(ctx):
    assert "flg_inactivo" not in ctx.master.columns
    b2 = ctx.master.where(F.col("codigo") == "B2").first()
    assert (b2["linea"], b2["ean"], b2["precio"]) == ("ESCRITURA", "775002", 0.0)


def test_line_report(ctx):
    rows = reports.line_report(ctx.consolidated, ctx.catalog, ctx.lines).orderBy("orden_reporte").collect()
    assert [(r["linea"], r["orden_reporte"], r["codigo"], r["ean"]) for r in rows] == [
        ("ESCRITURA", 1, "B2", "775002"),
        ("ESCRITURA", 2, "A1", "775001"),
    ]


def test_specials_report(ctx):
    rows = reports.specials_report(ctx.consolidated, ctx.catalog).orderBy("src_row").collect()
    got = [(r["codigo"], r["nombre"], r["u_por_caja"], r["motivo"], r["VES_disponible"], r["Diferencia_Hoy_Ayer"]) for r in rows]
    assert got == [
        ("A1", "Lapiz Azul lapiz", 12, "promo", 8, 2),
        ("C3", "Pelota", 1, "remate", 0, 0),
        ("Q7", None, 0, "nuevo", 0, 0),
    ]


def test_search_keywords(ctx):
    rows = {r["codigo"]: r["keywords"] for r in reports.search_feed(ctx.consolidated, ctx.lines).collect()}
    assert rows == {"A1": "775001 a1 azul lapiz", "B2": "1775002 775002 b2 borrador", "D4": "d4 regla"}


def test_stock_feed_map(ctx):
    records = reports.stock_feed_records(ctx.consolidated, ctx.catalog, ctx.lines, ctx.live_stock, ctx.warehouses())
    got = {r["codigo"]: {k: (v["total"], v["disponible"]) for k, v in r["almacenes"].items()} for r in records.collect()}
    assert got == {
        "A1": {"ATE": (5, 5), "VES": (10, 8)},
        "B2": {"ATE": (0, 0), "VES": (7, 3)},
        "C3": {"ATE": (4, -2), "VES": (0, 0)},
    }
    assert reports.feed_violations(records).isEmpty()
