"""Updates of the stock feed and stock periods on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from stockflow.operators.changes import warehouse_stock_periods
from stockflow.plans.feed_updates import changed_records, publish_updates

STOCK = "report_id long, captured_at timestamp, codigo string, almacen string, stock_total double, predespacho double, disponible double"
PRODUCTS = "codigo string, nombre string, linea string, ean string, ean_14 string, precio double, can_kg_um double, u_por_caja long"


def at(hour):
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def tables(spark, lines, hours):
    stock = spark.createDataFrame([(r, at(hours[r]), c, w, float(n), 0.0, float(n)) for r, c, w, n in lines], STOCK)
    return stock, spark.createDataFrame([(r, at(h)) for r, h in hours.items()], "report_id long, captured_at timestamp")


def test_only_changed_records_are_published(spark, tmp):
    lines = [(1, "K1", "VES", 5), (2, "K1", "VES", 5.9), (2, "X", "VES", 1), (3, "K1", "VES", 7), (4, "K1", "VES", 7), (4, "X", "SUR", 1)]
    stock, reports = tables(spark, lines, {1: 8, 2: 9, 3: 10, 4: 11})
    products = spark.createDataFrame([(c, name, "L", "", "", price, 0.0, 1) for c, name, price in (("K1", None, 1.0), ("K2", "Two", 2.0))], PRODUCTS)
    found = {tuple(r) for r in publish_updates(changed_records(products, stock, reports), f"{tmp}/feed").collect()}
    # Report 2 only changes fractions and another product; report 4 has a warehouse more, which changes all.
    assert found == {(1, "K1", 5, 1), (1, "K2", 0, 1), (3, "K1", 7, 1), (4, "K1", 7, 1), (4, "K2", 0, 1)}
    last = spark.read.json(f"{tmp}/feed/report_id=4").where("codigo = 'K1'").first()
    assert last["almacenes"].asDict(True) == {"SUR": {"total": 0, "disponible": 0}, "VES": {"total": 7, "disponible": 7}}


def test_an_invalid_record_blocks_its_report_only(spark, tmp):
    stock, reports = tables(spark, [(1, "K1", "VES", 5), (1, "K2", "VES", 5), (2, "K1", "VES", 6), (2, "K2", "VES", 5)], {1: 8, 2: 9})
    products = spark.createDataFrame([("K1", "One", "L", "", "", 1.0, 0.0, 1), ("K2", "Two", "L", "", "", float("nan"), 0.0, 1)], PRODUCTS)
    publish_updates(changed_records(products, stock, reports), f"{tmp}/feed")
    assert [tuple(r) for r in spark.read.json(f"{tmp}/feed").select("report_id", "codigo").collect()] == [(2, "K1")]


def test_a_report_without_the_pair_ends_its_period(spark):
    lines = [(1, "K1", "VES", 5), (2, "K1", "VES", 5), (4, "K1", "VES", 5), (5, "K1", "VES", 6), (9, "K1", "VES", 8)]
    stock, reports = tables(spark, lines, {1: 8, 2: 9, 3: 10, 4: 11, 5: 12, 9: 12})
    rows = warehouse_stock_periods(stock, reports).select("desde", "hasta", "disponible", "reportes").orderBy("desde").collect()
    expected = [(at(8), at(10), 5.0, 2), (at(11), at(12), 5.0, 1), (at(12), None, 8.0, 1)]
    assert [(r["desde"].timestamp(), r["hasta"] and r["hasta"].timestamp(), r[2], r[3]) for r in rows] == [(a.timestamp(), b and b.timestamp(), s, n) for a, b, s, n in expected]
