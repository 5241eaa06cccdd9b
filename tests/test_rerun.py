"""Runs after new data has landed, and over several days."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

from pyspark.sql import functions as F

import golden
from stockflow import jobs
from stockflow.operators.barcodes import connected_codes
from stockflow.plans.reports import specials_by_warehouse
from stockflow.sinks.store import read_table, replace_tables

DAY = dt.date(2024, 3, 1)


def test_line_report_shows_stock_that_landed_after_an_earlier_read(spark, data_dir, tmp):
    folder = f"{tmp}/tables"
    os.mkdir(folder)  # the data folder may be read-only, and a copied folder has its mode
    for file in (data_dir / "sf0.001").iterdir():
        shutil.copyfile(file, f"{folder}/{file.name}")
    before = {r["codigo"]: r["stock_referencial"] for r in jobs.line_report(spark, folder, DAY).collect()}
    rows = spark.read.parquet(f"{data_dir}/sf0.001/stock_report_rows.parquet").withColumn("disponible", F.lit("77"))
    rows.write.parquet(f"{tmp}/new")
    shutil.move(f"{folder}/stock_report_rows.parquet", f"{tmp}/old.parquet")
    shutil.move(f"{tmp}/new", f"{folder}/stock_report_rows.parquet")
    after = {r["codigo"]: r["stock_referencial"] for r in jobs.line_report(spark, folder, DAY).collect()}
    assert before.keys() == after.keys()
    assert set(after.values()) <= {0, 77} and set(after.values()) != set(before.values())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_second_day_sees_the_first_days_snapshot(spark, data_dir, tmp):
    folder, store = str(data_dir / "sf0.001"), f"{tmp}/snapshots"
    jobs.daily_run(spark, folder, DAY, f"{tmp}/1", store)
    jobs.daily_run(spark, folder, DAY + dt.timedelta(days=1), f"{tmp}/2", store)
    first = {r["codigo"]: r["stock_referencial"] for r in read_table(spark, f"{tmp}/1/consolidated").collect()}
    second = {r["codigo"]: r["stock_ayer"] for r in read_table(spark, f"{tmp}/2/consolidated").collect()}
    assert first == second and any(first.values())


def test_long_chains_of_codes_are_one_group(spark):
    links = [(f"K{i:03d}", f"k{j}") for i in range(300) for j in (i, i + 1)] + [("X", "alone")]
    groups = {r["codigo"]: r["grupo"] for r in connected_codes(spark.createDataFrame(links, "codigo string, key string")).collect()}
    assert {groups[f"K{i:03d}"] for i in range(300)} == {"K000"}
    assert groups["X"] == "X"


def test_one_write_replaces_the_tables_of_several_days(spark, tmp):
    def write(rows, kind):
        found = spark.createDataFrame(rows, "as_of date, linea string, n long")
        return replace_tables(found, "as_of", tmp, kind, kind, ["linea"] if kind == "parquet" else [])

    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    for kind in ("parquet", "json"):
        assert write([(one, "A", 1), (one, "B", 2), (two, "A", 3)], kind) == {"2024-01-01": 2, "2024-01-02": 1}
        assert write([(two, "A", 4)], kind) == {"2024-01-02": 1} and write([], kind) == {}
        found = {d: sorted(tuple(r) for r in read_table(spark, f"{tmp}/as_of=2024-01-0{d}/{kind}", kind).select("linea", "n").collect()) for d in (1, 2)}
        assert found == {1: [("A", 1), ("B", 2)], 2: [("A", 4)]}
