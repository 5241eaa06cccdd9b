"""Per-report stock figures: the first line per product and warehouse wins.

Everything here aggregates with map-side partial aggregation on keys that
include the report, so a product that fills a tenth of every report (a bulk
code) is combined inside each map task before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import REFERENCE_WAREHOUSE
from stockflow.functions.naming import warehouse_labels
from stockflow.functions.text import truncate, utc_date
from stockflow.sources.stock_report import QUANTITIES, typed_lines

WAREHOUSE_KEY = ("report_id", "codigo", "almacen")
MEASURES = ("disponible", "predespacho", "stock_total")


def warehouse_stock(lines: DataFrame) -> DataFrame:
    """Figures of the first line (smallest sheet_row) per report, product and warehouse.

    `lines` are typed lines (`typed_lines`); exact repeats do not change the
    result. Each figure is a separate `min_by` over numeric buffers, which
    keeps the aggregation hash-based and partially aggregated.
    """
    return lines.groupBy("report_id", "captured_at", "codigo", "almacen").agg(
        *[F.min_by(q, "sheet_row").alias(q) for q in QUANTITIES]
    ).select("report_id", "captured_at", "codigo", "almacen", *QUANTITIES)


def warehouse_stock_from_rows(rows: DataFrame) -> DataFrame:
    return warehouse_stock(typed_lines(rows))


def is_reference(almacen: Column | str, warehouse: str = REFERENCE_WAREHOUSE) -> Column:
    c = F.col(almacen) if isinstance(almacen, str) else almacen
    return c == F.lit(warehouse)


def reference_stock(lines: DataFrame, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """Headline stock per report and product, in one aggregation over the lines.

    `stock_referencial` is the available stock of the first line at the
    reference warehouse, truncated toward zero, or 0 when the product has no
    line there. The ordering of `min_by` is null off the reference warehouse,
    so only its lines compete.
    """
    first_at_reference = F.min_by("disponible", F.when(is_reference("almacen", warehouse), F.col("sheet_row")))
    return lines.groupBy("report_id", "captured_at", "codigo").agg(
        F.coalesce(truncate(first_at_reference), F.lit(0)).alias("stock_referencial")
    )


def reference_of_warehouses(stock: DataFrame, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """The result of `reference_stock` from that of `warehouse_stock`."""
    at_reference = F.max(F.when(is_reference("almacen", warehouse), F.col("disponible")))  # one row at most
    return stock.groupBy("report_id", "captured_at", "codigo").agg(F.coalesce(truncate(at_reference), F.lit(0)).alias("stock_referencial"))


def reports(rows: DataFrame) -> DataFrame:
    """One row per report: capture time, UTC capture date and first landing time."""
    return rows.groupBy("report_id").agg(
        F.min("captured_at").alias("captured_at"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("fecha", utc_date("captured_at"))


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def captured_on(rows: DataFrame, day: dt.date) -> DataFrame:
    """Lines of reports captured on the UTC date `day` (pushed down to the scan)."""
    start, end = day_bounds(day)
    return rows.where((F.col("captured_at") >= F.lit(start)) & (F.col("captured_at") < F.lit(end)))


def pick_report(rows: DataFrame, day: dt.date, latest: bool) -> DataFrame:
    """One-row frame with the report_id of the day's latest (or earliest) capture.

    Latest breaks ties by the larger report_id, earliest by the smaller one.
    The result is a global aggregate, so it holds at most one row.
    """
    day_rows = captured_on(rows, day)
    if latest:
        chosen = F.max_by("report_id", F.struct("captured_at", "report_id"))
    else:
        chosen = F.min_by("report_id", F.struct("captured_at", "report_id"))
    return day_rows.agg(chosen.alias("report_id")).where(F.col("report_id").isNotNull())


def report_lines(rows: DataFrame, day: dt.date, latest: bool = True) -> DataFrame:
    """Raw lines of the day's live report (latest capture) or first report.

    The capture-date filter reaches the Parquet scan; the chosen id is a
    one-row aggregate, broadcast by construction.
    """
    chosen = pick_report(rows, day, latest)
    return captured_on(rows, day).join(F.broadcast(chosen), "report_id", "left_semi")


def live_report_lines(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return report_lines(rows, as_of, latest=True)


def warehouse_stock_wide(
    stock: DataFrame,
    warehouses: list[str],
    warehouse: str = REFERENCE_WAREHOUSE,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per product with a `<W>_<measure>` column per listed warehouse.

    `stock` is warehouse_stock of one report. The warehouse list is explicit,
    so the schema is static and no extra job discovers pivot values. `<W>` is
    the warehouse's label, distinct from others ignoring case. Figures
    of other warehouses are not shown; absent pairs are 0. With several
    reports, `by` names the columns that tell them apart.
    """
    columns = []
    labels = warehouse_labels(warehouses)
    for w in warehouses:
        for m in MEASURES:
            columns.append(
                F.coalesce(F.max(F.when(F.col("almacen") == F.lit(w), F.col(m))), F.lit(0.0)).alias(f"{labels[w]}_{m}")
            )
    reference = F.coalesce(
        truncate(F.max(F.when(is_reference("almacen", warehouse), F.col("disponible")))), F.lit(0)
    ).alias("stock_referencial")
    return stock.groupBy(*by, "codigo").agg(*columns, reference)


def warehouse_list(stock: DataFrame) -> DataFrame:
    """Distinct warehouses per report, numbered in code-point order.

    Reports list few warehouses, so the window runs over the small distinct
    set, never over the lines. `conflicto` flags names equal ignoring case.
    """
    from pyspark.sql import Window

    pairs = stock.select("report_id", "almacen").distinct()
    by_report = Window.partitionBy("report_id").orderBy("almacen")
    by_folded = Window.partitionBy("report_id", F.lower("almacen"))
    return pairs.select(
        "report_id",
        "almacen",
        F.row_number().over(by_report).cast("bigint").alias("posicion"),
        (F.count("*").over(by_folded) > 1).alias("conflicto"),
    )


def warehouse_coverage(stock: DataFrame) -> DataFrame:
    """Per report and warehouse: products, products with stock, and totals."""
    return stock.groupBy("report_id", "almacen").agg(
        F.count("*").alias("productos"),
        F.count(F.when(F.col("disponible") > 0, True)).alias("con_disponible"),
        F.sum("stock_total").alias("stock_total"),
        F.sum("predespacho").alias("predespacho"),
        F.sum("disponible").alias("disponible"),
    )


def missing_reference_warehouse(stock: DataFrame, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """Per report, products listed only outside the reference warehouse."""
    return (
        stock.groupBy("report_id", "codigo")
        .agg(
            F.count("*").alias("almacenes"),
            F.sum("disponible").alias("disponible_otros"),
            F.max(is_reference("almacen", warehouse).cast("int")).alias("_has_reference"),
        )
        .where(F.col("_has_reference") == 0)
        .drop("_has_reference")
    )


def negative_stock_lines(stock: DataFrame) -> DataFrame:
    """Winning figures that are impossible: negative available or over-reserved."""
    negative = F.col("disponible") < 0
    over = F.col("predespacho") > F.col("stock_total")
    problem = (
        F.when(negative & over, F.lit("both"))
        .when(negative, F.lit("negative_available"))
        .when(over, F.lit("over_reserved"))
    )
    return stock.where(negative | over).select(
        "report_id", "codigo", "almacen", *QUANTITIES, problem.alias("problem")
    )
