"""Approximate and sampled answers stay within their stated bounds."""

from __future__ import annotations

import math

import pytest

from stockflow import jobs
from stockflow.plans.context import DailyContext


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {(r["report_id"], r["almacen"]): r["productos"] for r in jobs.warehouse_coverage(spark, folder).collect()}
    approx = {(r["report_id"], r["almacen"]): r["codigos_aprox"] for r in jobs.approx_distinct_codes(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_quantiles_within_rank_bounds(spark, folder):
    values = {}
    for r in jobs.consolidate_stock(spark, folder).where("linea IS NOT NULL").collect():
        values.setdefault(r["linea"], []).append(r["stock_referencial"])
    for r in jobs.approx_stock_quantiles(spark, folder).collect():
        xs = sorted(values[r["linea"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_audit_sample_is_reproducible_and_sized(spark, folder):
    first = {tuple(r) for r in jobs.count_audit_sample(spark, folder).collect()}
    again = {tuple(r) for r in jobs.count_audit_sample(spark, folder).collect()}
    assert first == again
    population = {}

    live = DailyContext(spark, folder, jobs.RUN_DATE).live_stock
    rows = {(r["codigo"], r["almacen"], r["stock_total"], r["predespacho"], r["disponible"]) for r in live.collect()}
    assert first <= rows
    for r in rows:
        population[r[1]] = population.get(r[1], 0) + 1
    for w, n in population.items():
        kept = sum(1 for r in first if r[1] == w)
        assert abs(kept - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1


def test_heavy_hitters_bounds(spark, folder):
    long = jobs.stock_report_long(spark, folder)
    total = long.count()
    exact = {r["codigo"]: r["count"] for r in long.groupBy("codigo").count().collect()}
    got = {r["codigo"]: r["lineas_aprox"] for r in jobs.heavy_hitter_codes(spark, folder).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total and abs(got[c] - exact[c]) <= 0.001 * total for c in got)
