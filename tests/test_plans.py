"""Physical plans: built-in expressions only, pushed-down filters, pruned scans."""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.plans.context import DailyContext

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "stock_report_long",
        "warehouse_stock",
        "reference_stock",
        "consolidate_stock",
        "line_report",
        "search_feed",
        "stock_feed",
        "stock_trend",
        "history_gaps",
        "stock_line_quarantine",
        "report_to_report_changes",
    ],
)
def test_no_python_in_core_plans(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_history_lookup_reaches_the_scan(spark, data_dir):
    plan = plan_of(DailyContext(spark, str(data_dir / "sf0.001"), jobs.RUN_DATE).consolidated)
    assert "PushedFilters: [In(file_name, [stock_snapshot_2024-02-23.json,stock_snapshot_2024-02-29.json])" in plan


def test_live_report_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(DailyContext(spark, str(data_dir / "sf0.001"), jobs.RUN_DATE).live_lines)
    assert "PushedFilters: [IsNotNull(captured_at), GreaterThanOrEqual(captured_at" in plan


def test_consolidation_reads_the_stored_live_stock_not_the_report(spark, data_dir):
    plan = plan_of(DailyContext(spark, str(data_dir / "sf0.001"), jobs.RUN_DATE).consolidated)
    assert "live-stock" in plan and "stock_report_rows" not in plan


def test_trend_is_one_aggregation_over_the_entries(spark, data_dir):
    plan = plan_of(jobs.stock_trend(spark, str(data_dir / "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "ExistingRDD" not in plan


def test_scan_reads_only_used_columns(spark, data_dir):
    plan = plan_of(jobs.reference_stock(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("nombre_articulo" not in line for line in scan)


def test_snapshot_lookup_prunes_date_partitions(spark, tmp):
    import datetime as dt

    from stockflow.sinks.store import read_snapshot_store, write_daily_snapshot
    from stockflow.sources.snapshots import snapshot_at

    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 2)):
        write_daily_snapshot(spark.createDataFrame([("A", day.day)], "codigo string, stock bigint"), tmp, day)
    df = snapshot_at(read_snapshot_store(spark, tmp), dt.date(2024, 3, 2))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan_of(df)
    assert [r["stock"] for r in df.collect()] == [2]
