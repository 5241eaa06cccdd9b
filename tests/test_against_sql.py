"""Every job with a DuckDB reference query returns exactly the reference rows.

Run over the smallest scale and over the odd tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

import compare
from stockflow import jobs
from stockflow.operators import barcodes_sql, changes_sql, consolidate_sql, history_sql, quality_sql, stock_sql
from stockflow.plans import backfill_sql, books_sql, daily_sql, feed_updates_sql, reports_sql
from stockflow.sources import catalogs_sql, snapshots_sql, stock_report_sql

MODULES = (
    stock_report_sql,
    stock_sql,
    catalogs_sql,
    snapshots_sql,
    consolidate_sql,
    history_sql,
    changes_sql,
    quality_sql,
    barcodes_sql,
    reports_sql,
    backfill_sql,
    books_sql,
    daily_sql,
    feed_updates_sql,
)

CASES = sorted(
    (name[: -len("_SQL")].lower(), sql)
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and isinstance(sql, str)
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    path = str(data_dir / folder)
    spark_cols, spark_rows = compare.rows_of_spark(getattr(jobs, name)(spark, path))
    duck_cols, duck_rows = compare.rows_of_duck(compare.duck(path), sql)
    assert spark_cols == duck_cols
    assert spark_rows == duck_rows, compare.diff(spark_rows, duck_rows)
