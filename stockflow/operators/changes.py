"""Changes in reference stock: between reports, within a day, against history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.text import utc_date
from stockflow.sources.stock_report import QUANTITIES


def report_order(report_table: DataFrame) -> DataFrame:
    """Reports in capture order with the id of the previous report.

    `report_table` has one row per report; the window runs over that short
    table (a few reports a day), never over report lines.
    """
    order = Window.orderBy("captured_at", "report_id")
    return report_table.select(
        "report_id", "captured_at", F.lag("report_id").over(order).alias("previous_id")
    )


def report_to_report_changes(reference: DataFrame, report_table: DataFrame) -> DataFrame:
    """Change of each product's reference stock since the immediately previous report.

    Every report but the first; a product absent from the previous report
    counts 0 there. Both sides join on (report, code), so the shuffle is
    spread over every report and product.
    """
    order = report_order(report_table).where(F.col("previous_id").isNotNull())
    current = reference.select("report_id", "codigo", "stock_referencial").join(
        F.broadcast(order.select("report_id", "previous_id")), "report_id"
    )
    previous = reference.select(
        F.col("report_id").alias("previous_id"), "codigo", F.col("stock_referencial").alias("_prev")
    )
    joined = current.join(previous, ["previous_id", "codigo"], "left")
    anterior = F.coalesce("_prev", F.lit(0)).cast("bigint")
    return joined.select(
        "report_id",
        "codigo",
        "stock_referencial",
        anterior.alias("anterior"),
        (F.col("stock_referencial") - anterior).alias("cambio"),
    )


def intraday_changes(reference: DataFrame, report_table: DataFrame) -> DataFrame:
    """On days with two or more reports: first against last report per product."""
    days = (
        report_table.withColumn("fecha", utc_date("captured_at"))
        .groupBy("fecha")
        .agg(
            F.count(F.lit(1)).alias("_reports"),
            F.min_by("report_id", F.struct("captured_at", "report_id")).alias("_first"),
            F.max_by("report_id", F.struct("captured_at", "report_id")).alias("_last"),
        )
        .where(F.col("_reports") >= 2)
    )
    ref = reference.select("report_id", "codigo", "stock_referencial")
    firsts = ref.join(F.broadcast(days.select("fecha", F.col("_first").alias("report_id"))), "report_id").select(
        "fecha", "codigo", F.col("stock_referencial").alias("primero"), F.lit(None).cast("bigint").alias("ultimo")
    )
    lasts = ref.join(F.broadcast(days.select("fecha", F.col("_last").alias("report_id"))), "report_id").select(
        "fecha", "codigo", F.lit(None).cast("bigint").alias("primero"), F.col("stock_referencial").alias("ultimo")
    )
    both = firsts.unionByName(lasts).groupBy("fecha", "codigo").agg(
        F.coalesce(F.max("primero"), F.lit(0)).cast("bigint").alias("primero"),
        F.coalesce(F.max("ultimo"), F.lit(0)).cast("bigint").alias("ultimo"),
    )
    return both.withColumn("cambio", F.col("ultimo") - F.col("primero"))


def daily_delta_all(consolidated: DataFrame) -> DataFrame:
    """Change since yesterday's snapshot for every master product."""
    return consolidated.select(
        "codigo",
        F.col("stock_referencial").alias("hoy"),
        F.col("stock_ayer").alias("ayer"),
        (F.col("stock_referencial") - F.col("stock_ayer")).alias("diferencia"),
    )


def changes_since_previous_run(consolidated: DataFrame, previous: DataFrame) -> DataFrame:
    """Products whose reference stock differs from the previous run's stock."""
    seen = previous.select("codigo", F.lit(True).alias("_seen"))
    changed = consolidated.where(F.col("stock_referencial") != F.col("stock_antes"))
    return changed.join(seen, "codigo", "left").select(
        "codigo",
        "stock_antes",
        "stock_referencial",
        (F.col("stock_referencial") - F.col("stock_antes")).alias("cambio"),
        F.coalesce("_seen", F.lit(False)).alias("en_corrida_anterior"),
    )


def top_movers(consolidated: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the largest absolute change against the week-ago snapshot.

    `orderBy(...).limit(k)` plans as a distributed top-k (each task keeps k
    rows), so only k rows per task reach the final merge.
    """
    cambio = F.col("stock_referencial") - F.col("stock_hace_una_semana")
    top = (
        consolidated.select("codigo", "stock_referencial", "stock_hace_una_semana", cambio.alias("cambio"))
        .orderBy(F.abs("cambio").desc(), F.col("codigo").asc())
        .limit(k)
    )
    rank = Window.orderBy(F.abs("cambio").desc(), F.col("codigo").asc())
    return top.select(
        F.row_number().over(rank).cast("bigint").alias("puesto"),
        "codigo",
        "stock_referencial",
        "stock_hace_una_semana",
        "cambio",
    )


def warehouse_stock_periods(stock: DataFrame, report_table: DataFrame) -> DataFrame:
    """Periods of unchanged figures per product and warehouse, for looking up past stock.

    Of reports captured at the same time only the one with the largest id
    counts. A period ends at the next report that lists other figures for the
    pair or doesn't list it; `hasta` is null while the period is open. The
    window over a pair has one row for each report.
    """
    in_order = Window.orderBy("captured_at")
    calendar = report_table.groupBy("captured_at").agg(F.max("report_id").alias("report_id")).select(
        "report_id",
        F.row_number().over(in_order).alias("_n"),
        F.lead("captured_at").over(in_order).alias("_next"),
    )
    listed = stock.join(F.broadcast(calendar), "report_id")  # one row for each report
    pair = Window.partitionBy("codigo", "almacen").orderBy("_n")
    same = F.lag("_n").over(pair) == F.col("_n") - 1
    for q in QUANTITIES:
        same &= F.lag(q).over(pair) == F.col(q)
    starts = listed.withColumn("_starts", F.when(same, 0).otherwise(1))
    return (
        starts.withColumn("_period", F.sum("_starts").over(pair))
        .groupBy("codigo", "almacen", "_period")
        .agg(
            F.min("captured_at").alias("desde"),
            F.max_by("_next", "_n").alias("hasta"),
            *[F.min_by(q, "_n").alias(q) for q in QUANTITIES],
            F.count(F.lit(1)).alias("reportes"),
        )
        .drop("_period")
    )
