"""Figures that take in one day at a time equal those of the whole history, and read new days only."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.operators import rolling

SCHEMA = "codigo string, snapshot_date date, stock double"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def made_up_history() -> list[tuple]:
    """Products with gaps, one that ends early and one that starts late."""
    rows = [(f"K{k}", day(n), float((k * 7 + n * n) % 11 - 3)) for k in range(6) for n in range(0, 24, 2) if (k + n) % 5]
    return rows + [("OLD", day(0), 4.0), ("NEW", day(22), 2.0), ("NONE", day(4), 0.0)]


def by_code(df, *columns):
    return {r["codigo"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_nothing_merged_yet(spark, tmp):
    assert rolling.merge_days(spark, f"{tmp}/figures", spark.createDataFrame([], SCHEMA)) == []
    with pytest.raises(ValueError, match="no day"):
        rolling.rolling_figures(spark, f"{tmp}/figures")
