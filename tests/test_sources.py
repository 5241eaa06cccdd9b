"""Readers of raw files and source headers: JSON snapshots, header maps, file listings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockflow import runtime
from stockflow.sources.catalogs import product_master_clean
from stockflow.sources.manifest import file_manifest
from stockflow.sources.snapshots import history_series, read_previous_stock_file, read_snapshot_files, scan_history, scan_snapshots


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_snapshot_files_keep_json_text_and_skip_bad_files(spark, tmp):
    # Made-up snapshot files: one good, one broken, one whose name holds no valid date.
    write(tmp, "stock_snapshot_2024-01-01.json", '{"K1": 17, "K2": "17", "K3": 17.7, "K4": "n/a", "K5": null, "K6 ": -3}')
    write(tmp, "stock_snapshot_2024-01-02.json", '{"K1": 5,')
    write(tmp, "stock_snapshot_2024-02-30.json", '{"K1": 1}')
    entries = read_snapshot_files(spark, tmp)
    got = {(r["file_name"], r["codigo"], r["stock"]) for r in entries.collect()}
    assert ("stock_snapshot_2024-01-01.json", "K2", '"17"') in got
    assert ("stock_snapshot_2024-01-01.json", "K5", "null") in got
    assert not any(f == "stock_snapshot_2024-01-02.json" for f, _, _ in got)
    rows = sorted((str(r["snapshot_date"]), r["codigo"], r["stock"]) for r in scan_snapshots(entries).collect())
    assert rows == [
        ("2024-01-01", "K1", 17),
        ("2024-01-01", "K2", 17),
        ("2024-01-01", "K3", 17),
        ("2024-01-01", "K6", -3),
    ]


def test_missing_previous_file_is_empty(spark, tmp):
    assert read_previous_stock_file(spark, os.path.join(tmp, "previous_stock.json")).count() == 0


def test_file_manifest_sizes_and_names(spark, tmp):
    os.makedirs(os.path.join(tmp, "a"))
    write(tmp, "top.txt", "")
    write(os.path.join(tmp, "a"), "inner.txt", "x" * 1536)
    write(os.path.join(tmp, "a"), "_50% off.txt", "x")
    rows = {r["name"]: r for r in file_manifest(spark, tmp).collect()}
    assert set(rows) == {"top.txt", "a/inner.txt", "a/_50% off.txt"}
    assert rows["a/_50% off.txt"]["md5"] == "9dd4e461268c8034f5c8564e155c67a6"
    assert (rows["top.txt"]["size"], rows["top.txt"]["tamano"]) == (0, "0B")
    assert (rows["a/inner.txt"]["size"], rows["a/inner.txt"]["tamano"]) == (1536, "1.50KB")
    assert rows["top.txt"]["md5"] == "d41d8cd98f00b204e9800998ecf8427e"


def test_long_histories_are_aggregated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2)
    entries = [("stock_snapshot_2024-01-01.json", f" K{i % 7}", str(i)) for i in range(20)]
    series = history_series(scan_history(spark.createDataFrame(entries, "file_name string, codigo string, stock string")))
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and ", 10)" in plan
    assert {r["codigo"]: r["stock"] for r in series.collect()}["K0"] == 7.0


def test_entries_of_a_history_are_placed_without_their_names(spark):
    """Made-up entries: a repeat, a code in two spellings, and a file name with a line break at its end."""
    day = "stock_snapshot_2024-01-01.json"
    rows = [(day, "K1", "1"), (day, "K1", "1"), (day, " K1", "1"), (f"{day}\n", "K1", "1"), ("other.json", "K1", "1")]
    history = scan_history(spark.createDataFrame(rows, "file_name string, codigo string, stock string"))
    assert [(str(r["snapshot_date"]), r["codigo"], r["stock"]) for r in history.collect()] == [("2024-01-01", "K1", 1)] * 3
    below = history._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1].splitlines()[1]
    assert "snapshot_date" in below and "file_name" not in below


def test_tasks_of_a_history_do_not_grow_with_it(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    entries = spark.createDataFrame([("stock_snapshot_2024-01-01.json", f"K{i}", "1") for i in range(20)], "file_name string, codigo string, stock string")
    assert scan_history(entries).rdd.getNumPartitions() == 2  # else partitions are joined until each core has one


def test_a_task_holds_few_entries_of_a_history(spark):
    entries = spark.range(350_000).select(F.lit("stock_snapshot_2024-01-01.json").alias("file_name"), F.concat(F.lit("K"), "id").alias("codigo"), F.lit("1").alias("stock"))
    sizes = [r["count"] for r in scan_history(entries).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 350_000 and max(sizes) < 120_000
