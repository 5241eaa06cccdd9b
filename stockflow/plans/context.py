"""The cleaned inputs of one daily run, built once and shared by every output.

Each property is a lazy DataFrame. Reusing the same object across outputs
lets Spark reuse exchanges inside one plan, and lets the daily run persist
the consolidated table once for all its reports.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import REFERENCE_WAREHOUSE
from stockflow.operators.consolidate import consolidate
from stockflow.operators.stock import live_report_lines, reference_of_warehouses, report_lines, warehouse_stock
from stockflow.runtime import stored
from stockflow.sinks.store import read_snapshot_store
from stockflow.sources.catalogs import active_lines, catalog_rows, general_codes, product_master_clean
from stockflow.sources.snapshots import previous_stock_clean, scan_snapshots, snapshot_file_name
from stockflow.sources.stock_report import typed_lines
from stockflow.sources.tables import Inputs


class DailyContext:
    """Cleaned inputs and the consolidated table for the run date `as_of`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: dt.date,
        warehouse: str = REFERENCE_WAREHOUSE,
        history: DataFrame | None = None,
        store: str | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.as_of = as_of
        self.warehouse = warehouse
        self._history = history
        self.store = store

    def with_own_snapshots(self, landed: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
        """`landed` history and the days of the run's own snapshot store that it doesn't have."""
        if self.store is None:
            return landed
        own = read_snapshot_store(self.spark, self.store)
        if days is not None:
            own = own.where(F.col("snapshot_date").isin(days))
        known = [r[0] for r in landed.select("snapshot_date").distinct().collect()]  # one row for each day
        return landed.select(own.columns).unionByName(own.where(~F.col("snapshot_date").isin(known)) if known else own)

    @cached_property
    def master(self) -> DataFrame:
        return product_master_clean(self.inputs.master)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_rows(self.inputs.general, self.inputs.special)

    @cached_property
    def general(self) -> DataFrame:
        return general_codes(self.catalog)

    @cached_property
    def lines(self) -> DataFrame:
        return active_lines(self.inputs.lines)

    @cached_property
    def history(self) -> DataFrame:
        return self._history if self._history is not None else scan_snapshots(self.inputs.snapshot_entries)

    @cached_property
    def recent_history(self) -> DataFrame:
        """History of the two days the consolidation looks up (yesterday, a week ago).

        A valid snapshot file's name is fixed by its date, so the lookup is a
        filter on `file_name` that reaches the Parquet scan instead of
        reading every day's entries.
        """
        if self._history is not None:
            return self._history
        days = [self.as_of - dt.timedelta(days=1), self.as_of - dt.timedelta(days=7)]
        names = [snapshot_file_name(d) for d in days]
        entries = self.inputs.snapshot_entries.where(F.col("file_name").isin(names))
        return self.with_own_snapshots(scan_snapshots(entries), days)

    @cached_property
    def previous(self) -> DataFrame:
        return previous_stock_clean(self.inputs.previous)

    @cached_property
    def live_lines(self) -> DataFrame:
        return typed_lines(live_report_lines(self.inputs.stock_rows, self.as_of))

    @cached_property
    def first_lines(self) -> DataFrame:
        return typed_lines(report_lines(self.inputs.stock_rows, self.as_of, latest=False))

    @cached_property
    def live_stock(self) -> DataFrame:
        """The live report's figures, stored: every output reads them instead of the report."""
        return stored(warehouse_stock(self.live_lines), "live-stock")

    @cached_property
    def live_reference(self) -> DataFrame:
        return reference_of_warehouses(self.live_stock, self.warehouse)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate(
            self.master, self.catalog, self.live_reference, self.recent_history, self.as_of, self.previous
        )

    def warehouses(self) -> list[str]:
        """Warehouses of the live report, sorted; they become columns and map keys."""
        if not hasattr(self, "_warehouses"):
            self._warehouses = sorted(r[0] for r in self.live_stock.select("almacen").distinct().collect())
        return self._warehouses
