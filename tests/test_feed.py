"""Feed validation lists every violated field and blocks publication."""

from __future__ import annotations

import os

from stockflow.plans.reports import feed_violations
from stockflow.sinks.store import current_folder, publish_if_valid, read_table

# Made-up feed records for the tests.
SCHEMA = (
    "codigo string, nombre string, linea string, ean string, ean_14 string, precio double, can_kg_um double, "
    "u_por_caja double, stock_referencial bigint, almacenes map<string, struct<total: bigint, disponible: bigint>>"
)
GOOD = ("K1", "Uno", "L", "1", "", 1.0, 0.0, 12.0, 3, {"VES": (3, 3), "ATE": (0, 0)})
BAD = ("K2", None, "L", "2", "", float("nan"), 0.0, 1.5, None, {"VES": (1, None)})


def test_violations_one_row_per_field(spark):
    rows = feed_violations(spark.createDataFrame([GOOD, BAD], SCHEMA)).collect()
    assert sorted((r["codigo"], r["campo"]) for r in rows) == [
        ("K2", "almacenes.VES.disponible"),
        ("K2", "nombre"),
        ("K2", "precio"),
        ("K2", "stock_referencial"),
        ("K2", "u_por_caja"),
    ]


def test_clean_records_publish(spark, tmp):
    out = os.path.join(tmp, "feed")
    assert publish_if_valid(spark.createDataFrame([GOOD], SCHEMA), out, feed_violations)
    assert read_table(spark, out, "json").count() == 1


def test_one_bad_record_blocks_and_keeps_old_feed(spark, tmp):
    out = os.path.join(tmp, "feed")
    publish_if_valid(spark.createDataFrame([GOOD], SCHEMA), out, feed_violations)
    assert not publish_if_valid(spark.createDataFrame([GOOD, BAD], SCHEMA), out, feed_violations)
    assert [r["codigo"] for r in read_table(spark, out, "json").collect()] == ["K1"]


def test_json_keeps_non_ascii(spark, tmp):
    out = os.path.join(tmp, "feed")
    row = ("K3", "Ñandú", "L", "", "", 1.0, 0.0, 1.0, 0, {})
    publish_if_valid(spark.createDataFrame([row], SCHEMA), out, feed_violations)
    folder = current_folder(spark, out)
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.endswith(".json"))
    assert "Ñandú" in text
