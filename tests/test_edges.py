"""Edge cases: required master columns, short and gappy histories."""

from __future__ import annotations

import datetime as dt

import pytest
from stockflow.sources.catalogs import MissingColumnError, product_master_clean


def test_master_without_line_is_rejected_by_name(spark):
    raw = spark.createDataFrame([(1, "K1", "Uno")], "src_row long, codigo string, nombre string")
    with pytest.raises(MissingColumnError, match="'linea'"):
        product_master_clean(raw)


def series(spark, rows):
    return spark.createDataFrame(
        [(c, dt.date(2024, 1, d), float(v)) for c, d, v in rows], "codigo string, snapshot_date date, stock double"
    )
