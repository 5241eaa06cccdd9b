"""Write-once snapshot store: first run wins, a crash leaves nothing, retries succeed."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from stockflow.sinks import store

DAY = dt.date(2024, 3, 1)


def snap(spark, rows):
    return spark.createDataFrame(rows, "codigo string, stock bigint")


def test_first_run_wins(spark, tmp):
    assert store.write_daily_snapshot(snap(spark, [("A", 1)]), tmp, DAY)
    assert not store.write_daily_snapshot(snap(spark, [("A", 9), ("B", 2)]), tmp, DAY)
    rows = {(r["codigo"], r["stock"]) for r in store.read_snapshot_store(spark, tmp).collect()}
    assert rows == {("A", 1)}


def test_crash_before_publish_leaves_no_partition(spark, tmp):
    def crash(staging):
        snap(spark, [("A", 1)]).write.parquet(staging)
        raise RuntimeError("simulated crash before publishing")

    try:
        store.publish_written(spark, crash, tmp, "snapshot_date", DAY.isoformat())
    except RuntimeError:
        pass
    assert store.partition_values(spark, tmp, "snapshot_date") == []
    assert store.read_snapshot_store(spark, tmp).count() == 0
    assert store.write_daily_snapshot(snap(spark, [("A", 2)]), tmp, DAY)
    assert [r["stock"] for r in store.read_snapshot_store(spark, tmp).collect()] == [2]


def test_publish_partitions_leaves_existing_days(spark, tmp):
    store.write_daily_snapshot(snap(spark, [("A", 1)]), tmp, DAY)
    rows = spark.createDataFrame(
        [(DAY, "A", 5), (dt.date(2024, 3, 2), "A", 7)], "snapshot_date date, codigo string, stock bigint"
    )
    assert store.publish_partitions(rows, tmp, "snapshot_date") == ["2024-03-02"]
    got = {(str(r["snapshot_date"]), r["stock"]) for r in store.read_snapshot_store(spark, tmp).collect()}
    assert got == {("2024-03-01", 1), ("2024-03-02", 7)}


def test_staging_is_hidden_from_readers(spark, tmp):
    store.write_daily_snapshot(snap(spark, [("A", 1)]), tmp, DAY)
    os.makedirs(os.path.join(tmp, store.STAGING, "leftover"), exist_ok=True)
    assert store.read_snapshot_store(spark, tmp).count() == 1


def test_a_crash_while_replacing_leaves_the_old_table(spark, tmp):
    path = f"{tmp}/table"
    store.overwrite_table(snap(spark, [("A", 1)]), path)

    def crash(folder):
        snap(spark, [("A", 2)]).write.parquet(folder)
        raise RuntimeError("simulated crash before the commit")

    with pytest.raises(RuntimeError):
        store.replace_table(spark, path, crash)
    assert [tuple(r) for r in store.read_table(spark, path).collect()] == [("A", 1)]
    os.mknod(f"{path}/{store.COMMITS}/{2:012d}")  # a commit that a crash left empty
    assert [tuple(r) for r in store.read_table(spark, path).collect()] == [("A", 1)]
    before = store.read_table(spark, path)
    store.overwrite_table(before.withColumn("stock", F.col("stock") + 5), path)  # from itself
    assert [tuple(r) for r in store.read_table(spark, path).collect()] == [("A", 6)]
    assert [tuple(r) for r in before.collect()] == [("A", 1)]


def test_each_commit_number_has_one_writer(spark, tmp):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: store._create_file(spark, f"{tmp}/commits/1", f"{i}\n"), range(8)))
    assert won.count(True) == 1


def test_plain_tables_can_be_read(spark, tmp):
    snap(spark, [("A", 1)]).write.parquet(f"{tmp}/plain")
    assert store.read_table(spark, f"{tmp}/plain").count() == 1
