"""Packaged jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler runs. Each reads the landed tables of
`folder` (see `stockflow.sources.tables`), runs one job for the run date
`RUN_DATE` unless told otherwise, and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import runtime
from stockflow.operators import barcodes, changes, history, quality, rolling, sketches, stock
from stockflow.plans import backfill, books, catch_up, daily, feed_updates, outputs, reports, valuation
from stockflow.sinks import store as sinks
from stockflow.plans.context import DailyContext
from stockflow.sources import catalogs, landing, snapshots, stock_report
from stockflow.sources import workbooks as source_books
from stockflow.sources.tables import Inputs

log = logging.getLogger(__name__)

# Run date of the packaged daily jobs; every job also accepts another one.
RUN_DATE = dt.date(2024, 3, 1)
# Date of the single-day snapshot lookup job.
SNAPSHOT_LOOKUP_DATE = dt.date(2024, 2, 23)
TREND_POINTS = 7
TOP_MOVERS = 20
# Warehouses shown by the wide per-report table, in column order.
WIDE_WAREHOUSES = ["VES", "NORTE", "SUR", "CENTRAL", "ALM_01"]


def _context(spark: SparkSession, folder: str, as_of: dt.date | None) -> DailyContext:
    return DailyContext(spark, folder, as_of or RUN_DATE)


def _stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stock_report.typed_lines(Inputs(spark, folder).stock_rows)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or runtime.scratch_path(spark, name)


# Stock report -------------------------------------------------------------


def stock_report_long(spark: SparkSession, folder: str) -> DataFrame:
    return stock_report.stock_report_long(Inputs(spark, folder).stock_rows)


def warehouse_stock(spark: SparkSession, folder: str) -> DataFrame:
    return stock.warehouse_stock(_stock_lines(spark, folder))


def reference_stock(spark: SparkSession, folder: str) -> DataFrame:
    return stock.reference_stock(_stock_lines(spark, folder)).select("report_id", "codigo", "stock_referencial")


def warehouse_stock_wide(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return stock.warehouse_stock_wide(ctx.live_stock, WIDE_WAREHOUSES)


def warehouse_list(spark: SparkSession, folder: str) -> DataFrame:
    return stock.warehouse_list(stock.warehouse_stock(_stock_lines(spark, folder)))


def warehouse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return stock.warehouse_coverage(stock.warehouse_stock(_stock_lines(spark, folder)))


def missing_reference_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return stock.missing_reference_warehouse(stock.warehouse_stock(_stock_lines(spark, folder)))


def negative_stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stock.negative_stock_lines(stock.warehouse_stock(_stock_lines(spark, folder)))


def stock_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write unusable report lines to their own table; returns it."""
    bad = stock_report.stock_line_quarantine(Inputs(spark, folder).stock_rows)
    out = _out(spark, out, "quarantine")
    sinks.overwrite_table(bad, out)
    return sinks.read_table(spark, out, schema=bad.schema)


def repeated_stock_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_stock_pairs(stock_report.stock_report_long(Inputs(spark, folder).stock_rows))


def duplicate_report_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_report_deliveries(Inputs(spark, folder).stock_rows)


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_reports(stock.reports(Inputs(spark, folder).stock_rows))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = Inputs(spark, folder).stock_rows
    lines = runtime.spread(stock_report.typed_lines(rows), rows.count(), *stock.WAREHOUSE_KEY)
    figures = runtime.stored(stock.warehouse_stock(lines), "warehouse-stock")
    return quality.report_summary(rows, figures, stock.reference_of_warehouses(figures))


def intraday_changes(spark: SparkSession, folder: str) -> DataFrame:
    rows = Inputs(spark, folder).stock_rows
    return changes.intraday_changes(stock.reference_stock(stock_report.typed_lines(rows)), stock.reports(rows))


def report_to_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    rows = Inputs(spark, folder).stock_rows
    return changes.report_to_report_changes(stock.reference_stock(stock_report.typed_lines(rows)), stock.reports(rows))


def warehouse_stock_periods(spark: SparkSession, folder: str) -> DataFrame:
    rows = Inputs(spark, folder).stock_rows
    return changes.warehouse_stock_periods(stock.warehouse_stock(stock_report.typed_lines(rows)), stock.reports(rows))


def approx_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_codes(_stock_lines(spark, folder))


def heavy_hitter_codes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_codes(stock_report.stock_report_long(Inputs(spark, folder).stock_rows))


def count_audit_sample(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return sketches.count_audit_sample(_context(spark, folder, as_of).live_stock)


# Master and catalogs ------------------------------------------------------


def product_master_clean(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.product_master_clean(Inputs(spark, folder).master)


def merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return catalogs.merged_catalog(inputs.general, inputs.special)


def active_lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.active_lines(Inputs(spark, folder).lines)


def sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sheet_names(catalogs.active_lines(Inputs(spark, folder).lines))


def master_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.master_profile(Inputs(spark, folder).master)


def master_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.master_duplicate_codes(Inputs(spark, folder).master)


def barcode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return barcodes.barcode_conflicts(catalogs.product_master_clean(Inputs(spark, folder).master))


def invalid_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return barcodes.invalid_barcodes(catalogs.product_master_clean(Inputs(spark, folder).master))


def duplicate_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    return barcodes.duplicate_product_groups(catalogs.product_master_clean(Inputs(spark, folder).master))


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _context(spark, folder, None)
    return quality.catalog_orphans(ctx.catalog, ctx.master)


def catalog_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_overlap(_context(spark, folder, None).catalog)


def code_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.code_spelling_audit(i.stock_rows, i.master, i.general, i.special)


def unreported_general_codes(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _context(spark, folder, None)
    return reports.unreported_general_codes(ctx.catalog, ctx.master, ctx.lines)


def products_without_stock(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return quality.products_without_stock(ctx.master, ctx.live_stock)


def unknown_stock_codes(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return quality.unknown_stock_codes(ctx.live_stock, ctx.master)


# Snapshot history ---------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.scan_history(Inputs(spark, folder).snapshot_entries)


def scan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder)


def snapshot_at(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    day = day or SNAPSHOT_LOOKUP_DATE
    entries = Inputs(spark, folder).snapshot_entries.where(F.col("file_name") == snapshots.snapshot_file_name(day))
    return snapshots.snapshot_at(snapshots.scan_snapshots(entries), day)


def previous_stock_clean(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.previous_stock_clean(Inputs(spark, folder).previous)


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.snapshot_calendar(Inputs(spark, folder).snapshot_entries)


def _dates(spark: SparkSession, folder: str) -> list[dt.date]:
    return snapshots.landed_dates(Inputs(spark, folder).snapshot_entries)


def history_series(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.history_series(_history(spark, folder))


def stock_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.stock_trend(_history(spark, folder), TREND_POINTS, _dates(spark, folder))


def rolling_trend(spark: SparkSession, folder: str, figures: str | None = None) -> DataFrame:
    """Merge the snapshot days that have landed since the last run into stored figures per product; returns these.

    Keep `figures` for all runs: then a run reads the new days' entries only.
    """
    figures = _out(spark, figures, "history-figures")
    known = [snapshots.snapshot_file_name(d) for d in rolling.merged_dates(spark, figures)]
    entries = Inputs(spark, folder).snapshot_entries
    entries = entries.where(~F.col("file_name").isin(known)) if known else entries
    rolling.merge_days(spark, figures, snapshots.history_series(snapshots.scan_history(entries)), TREND_POINTS)
    return rolling.rolling_figures(spark, figures, TREND_POINTS)


def stockout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.stockout_streaks(history_series(spark, folder), _dates(spark, folder))


def days_since_last_stock(spark: SparkSession, folder: str) -> DataFrame:
    return history.days_since_last_stock(history_series(spark, folder), _dates(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_gaps(history_series(spark, folder), _dates(spark, folder))


def stock_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return history.stock_trend_slope(snapshots.history_series(_history(spark, folder)))


def history_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stock of general products by date, as a table and a workbook; returns their trend."""
    ctx, out = _context(spark, folder, None), _out(spark, out, "history-report")
    series = runtime.stored(snapshots.history_series(ctx.history).join(ctx.general, "codigo", "left_semi"), "general-history")
    table = outputs.write_history_report(ctx, series, f"{out}/table")
    if table is not None:
        books.write_history_book(table, f"{out}/workbook").collect()
    return history.history_report(series, ctx.general, ctx.master, TREND_POINTS)


# Consolidated table and its reports --------------------------------------


def consolidate_stock(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """One row per master product; the table in `out` also has columns for each warehouse."""
    ctx = _context(spark, folder, as_of)
    consolidated = runtime.stored(ctx.consolidated, "consolidated")
    outputs.write_consolidated(ctx, consolidated, _out(spark, out, "consolidated-table"))
    return consolidated


def line_report(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the ranked report of each active line, as a folder of the table and as a workbook; returns all of them."""
    ctx, out = _context(spark, folder, as_of), _out(spark, out, "line-report")
    consolidated = runtime.stored(ctx.consolidated, "consolidated")
    written = outputs.write_line_report(ctx, consolidated, f"{out}/table")
    if written is None:
        return reports.line_report(consolidated, ctx.catalog, ctx.lines)
    books.write_line_books(written, f"{out}/workbooks").collect()
    return written.drop("posicion")


def line_report_workbook(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the line report as workbooks, a sheet for each line; returns every cell read back, by line."""
    ctx, out = _context(spark, folder, as_of), _out(spark, out, "line-books")
    table = runtime.stored(reports.line_report(ctx.consolidated, ctx.catalog, ctx.lines), "line-report")
    return source_books.read_group_cells(spark, out, runtime.stored(books.write_line_books(table, out), "line-books-written")).withColumnRenamed("grupo", "linea")


def stock_out_report(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return reports.stock_out_report(ctx.consolidated, ctx.catalog, ctx.lines)


def column_widths(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return reports.column_widths(reports.line_report(ctx.consolidated, ctx.catalog, ctx.lines))


def specials_report(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the special codes with the stock of each warehouse, as a table and a workbook; returns their headline figures."""
    ctx, out = _context(spark, folder, as_of), _out(spark, out, "specials-report")
    consolidated = runtime.stored(ctx.consolidated, "consolidated")
    written = outputs.write_specials_report(ctx, consolidated, f"{out}/table")
    if written is not None:
        books.write_specials_book(written, f"{out}/workbook", ctx.warehouses()).collect()
    return reports.specials_report(consolidated, ctx.catalog)


def search_feed(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the products of the active lines with their search keywords as JSON; returns them."""
    ctx = _context(spark, folder, as_of)
    consolidated = runtime.stored(ctx.consolidated, "consolidated")
    written = outputs.write_search_feed(ctx, consolidated, _out(spark, out, "search-feed"))
    return reports.search_feed(consolidated, ctx.lines) if written is None else written


def keyword_index(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return reports.keyword_index(reports.search_feed(ctx.consolidated, ctx.lines))


def stock_feed_records(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return reports.stock_feed_records(ctx.consolidated, ctx.catalog, ctx.lines, ctx.live_stock, ctx.warehouses())


def stock_feed(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Publish the nested feed as JSON if every record is valid; returns its records by warehouse."""
    records = runtime.stored(stock_feed_records(spark, folder, as_of), "feed-records")
    if not sinks.publish_if_valid(records, _out(spark, out, "stock-feed"), reports.feed_violations):
        log.error("the stock feed has invalid records; the feed published before stays")
    return reports.explode_records(records)


def line_summary(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return reports.line_summary(ctx.consolidated, ctx.catalog)


def daily_delta_all(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return changes.daily_delta_all(_context(spark, folder, as_of).consolidated)


def changes_since_previous_run(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    ctx = _context(spark, folder, as_of)
    return changes.changes_since_previous_run(ctx.consolidated, ctx.previous)


def top_movers(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return changes.top_movers(_context(spark, folder, as_of).consolidated, TOP_MOVERS)


def approx_stock_quantiles(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return sketches.approx_stock_quantiles(_context(spark, folder, as_of).consolidated)


# Sinks, backfills and the daily run --------------------------------------


def stage_counts(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return daily.stage_counts(_context(spark, folder, as_of))


def daily_snapshot(master: DataFrame, reference: DataFrame) -> DataFrame:
    """(codigo, stock) for every master code: the report's reference stock, else 0."""
    return master.select("codigo").join(reference.select("codigo", "stock_referencial"), "codigo", "left").select(
        "codigo", F.coalesce("stock_referencial", F.lit(0)).cast("bigint").alias("stock")
    )


def write_daily_snapshot(
    spark: SparkSession, folder: str, as_of: dt.date | None = None, store: str | None = None
) -> DataFrame:
    """Save the day's snapshot twice, first from the day's first report, then the live one.

    The second save finds the day published and changes nothing, so the
    stored partition is the first run's.
    """
    ctx = _context(spark, folder, as_of)
    store = _out(spark, store, "snapshots")
    first = stock.reference_stock(ctx.first_lines)
    sinks.write_daily_snapshot(daily_snapshot(ctx.master, first), store, ctx.as_of)
    sinks.write_daily_snapshot(daily_snapshot(ctx.master, ctx.live_reference), store, ctx.as_of)
    return sinks.read_snapshot_store(spark, store).where(F.col("snapshot_date") == F.lit(ctx.as_of))


def backfill_snapshots(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the snapshot history from every stored report and publish it by day."""
    i = Inputs(spark, folder)
    rebuilt = backfill.backfill_snapshots(i.stock_rows, catalogs.product_master_clean(i.master))
    store = _out(spark, store, "backfill")
    backfill.write_backfill(rebuilt, store)
    return spark.read.parquet(store).select("snapshot_date", "codigo", "stock", "report_id")


def consolidate_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Headline figures for every capture day, written one partition per day."""
    i = Inputs(spark, folder)
    days = backfill.consolidate_backfill(
        i.stock_rows, catalogs.product_master_clean(i.master), snapshots.scan_history(i.snapshot_entries)
    )
    out = _out(spark, out, "consolidated-days")
    backfill.write_consolidated_days(days, out)
    return spark.read.parquet(out).select("as_of", "codigo", "stock_referencial", "stock_ayer", "stock_hace_una_semana")


def catch_up_runs(spark: SparkSession, folder: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """The reports of every day that has a stock report, each with the snapshots of the days before; returns all specials."""
    out = _out(spark, out, "catch-up")
    return catch_up.catch_up(_context(spark, folder, None), out, store or f"{out}/snapshots")


def _complete_history(i: Inputs, master: DataFrame) -> DataFrame:
    """Stock per product and date: from snapshot files, and from reports for dates without one."""
    return backfill.combined_history(snapshots.scan_snapshots(i.snapshot_entries), backfill.backfill_snapshots(i.stock_rows, master))


def stock_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day linear-trend forecast from snapshot files and report-rebuilt days."""
    i = Inputs(spark, folder)
    return history.stock_forecast(_complete_history(i, catalogs.product_master_clean(i.master)))


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock left per master product, at the pace of the whole history."""
    i = Inputs(spark, folder)
    master = catalogs.product_master_clean(i.master)
    return history.stock_cover(_complete_history(i, master).join(master.select("codigo"), "codigo", "left_semi"))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Master products in the classes A, B and C by the value that left the reference warehouse."""
    return valuation.abc_classes(stock_cover(spark, folder), catalogs.product_master_clean(Inputs(spark, folder).master))


def stock_feed_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the feed records that each report changes into `out`; returns which products those are."""
    ctx = _context(spark, folder, None)
    products = reports.stock_feed_codes(ctx.consolidated, ctx.catalog, ctx.lines)
    rows = ctx.inputs.stock_rows
    changed = feed_updates.changed_records(products, stock.warehouse_stock(stock_report.typed_lines(rows)), stock.reports(rows))
    return feed_updates.publish_updates(changed, _out(spark, out, "feed-updates"))


def export_workbooks(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the line report as one workbook per line; returns the manifest."""
    ctx = _context(spark, folder, as_of)
    table = reports.line_report(ctx.consolidated, ctx.catalog, ctx.lines)
    manifest = books.write_line_books(table, _out(spark, out, "workbooks"))
    return manifest.withColumn("archivo", F.regexp_extract("archivo", r"([^/]+)$", 1))


def specials_history_workbooks(spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Write the specials by warehouse and the stock history as spreadsheets; returns every cell read back."""
    ctx = _context(spark, folder, as_of)
    out = _out(spark, out, "report-books")
    consolidated, warehouses = runtime.stored(ctx.consolidated, "consolidated"), ctx.warehouses()
    known = ctx.live_stock.join(consolidated.select("codigo"), "codigo", "left_semi")
    specials = reports.specials_by_warehouse(reports.specials_report(consolidated, ctx.catalog), known, warehouses)
    books.write_specials_book(specials, out, warehouses).collect()
    series = runtime.stored(snapshots.history_series(ctx.history).join(ctx.general, "codigo", "left_semi"), "general-history")
    if dates := history.snapshot_dates(series):
        books.write_history_book(history.history_table(series, dates, ctx.master, TREND_POINTS), out).collect()
    return source_books.read_cells(spark, out)


def daily_run(
    spark: SparkSession, folder: str, as_of: dt.date | None = None, out: str | None = None, store: str | None = None
) -> DataFrame:
    """The whole daily job into `out` (fresh scratch folder by default); one row per output.

    `store` is the snapshot store that all days share, `<out>/snapshots` by default.
    """
    ctx = _context(spark, folder, as_of)
    outcomes = daily.daily_run(ctx, _out(spark, out, "daily"), store=store)
    return daily.summary_frame(spark, outcomes)


def daily_run_from_files(spark: SparkSession, source: str, as_of: dt.date | None = None, out: str | None = None, store: str | None = None) -> DataFrame:
    """The whole daily job from the source files under `source` (see `stockflow.sources.landing`).

    Returns the day's line report with the stock of earlier runs. Without any
    active line no output is written and the result is empty.
    """
    folder = runtime.scratch_path(spark, "landed")
    landing.land_source_files(spark, source, folder)
    ctx = _context(spark, folder, as_of)
    if not ctx.lines.isEmpty():
        daily.daily_run(ctx, _out(spark, out, "daily"), store=store)
    rows = reports.line_report_rows(ctx.consolidated, ctx.catalog, ctx.lines)
    return rows.select(*reports.LINE_REPORT_COLUMNS, "stock_antes", "stock_ayer", "stock_hace_una_semana")


def catalog_master_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.catalog_master_mismatch(i.general, i.special, catalogs.product_master_clean(i.master))


def inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return valuation.inventory_value(i.stock_rows, catalogs.product_master_clean(i.master))


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return valuation.snapshot_coverage(i.snapshot_entries, catalogs.product_master_clean(i.master))
