"""Figures per product over the whole snapshot history that take in one new day at a time.

The history is never read again: each product keeps sums, its last day with
stock and its values of the latest few dates, and a new day is merged into
these. Days may arrive in any order and each counts once. A version of the
figures holds the dates that are in it, so both change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.history import SLOPE_ORIGIN, snapshot_dates, stock_trend
from stockflow.runtime import spread, stored
from stockflow.sinks.store import current_folder, exists, replace_table

SUMS = ("puntos", "x", "y", "xy", "xx")
FIGURES = "codigo string, recientes array<struct<snapshot_date: date, stock: double>>, ultima_con_stock date, " + ", ".join(f"{c} double" for c in SUMS)


def figures_of(series: DataFrame) -> DataFrame:
    """The figures of a history (codigo, snapshot_date, stock) with one value per product and date."""
    x, y = F.datediff("snapshot_date", F.lit(SLOPE_ORIGIN)).cast("double"), F.col("stock").cast("double")
    sums = dict(zip(SUMS, (F.lit(1.0), x, y, x * y, x * x), strict=True))
    return series.select(
        "codigo",
        F.array(F.struct("snapshot_date", y.alias("stock"))).alias("recientes"),
        F.when(F.col("stock") > 0, F.col("snapshot_date")).alias("ultima_con_stock"),
        *[v.alias(c) for c, v in sums.items()],
    )


def merged(figures: DataFrame, oldest: dt.date) -> DataFrame:
    """One row per product from any number of figures; values before `oldest` are let go."""
    recent = F.filter(F.flatten(F.collect_list("recientes")), lambda v: v["snapshot_date"] >= F.lit(oldest))
    return figures.withColumn("recientes", F.filter("recientes", lambda v: v["snapshot_date"] >= F.lit(oldest))).groupBy("codigo").agg(
        recent.alias("recientes"), F.max("ultima_con_stock").alias("ultima_con_stock"), *[F.sum(c).alias(c) for c in SUMS]
    )


def merged_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """The dates that the figures at `path` hold, ascending."""
    folder = f"{current_folder(spark, path)}/dates"
    return sorted(r[0] for r in spark.read.schema("snapshot_date date").parquet(folder).collect()) if exists(spark, folder) else []


def merge_days(spark: SparkSession, path: str, series: DataFrame, points: int = 7) -> list[dt.date]:
    """Merge the days of `series` that aren't in the figures at `path` yet; returns their dates.

    `series` need only have the new days. Trends can look back up to `points` dates.
    """
    known = merged_dates(spark, path)
    series = stored(series.where(~F.col("snapshot_date").isin(known)) if known else series, "new-days")
    new = snapshot_dates(series)
    if not new:
        return []
    dates = sorted([*known, *new])
    figures, rows = figures_of(series), series.count()
    if known:
        before = spark.read.schema(FIGURES).parquet(f"{current_folder(spark, path)}/products")
        figures, rows = figures.unionByName(before), rows + before.count()
    figures = spread(figures, rows, "codigo")

    def write(folder: str) -> None:
        merged(figures, dates[-points:][0]).write.parquet(f"{folder}/products")
        spark.createDataFrame([(d,) for d in dates], "snapshot_date date").coalesce(1).write.parquet(f"{folder}/dates")

    replace_table(spark, path, write)
    return new


def rolling_figures(spark: SparkSession, path: str, points: int = 7) -> DataFrame:
    """Trend, last day with stock and slope of every product, from the stored figures alone.

    The columns are those of `stock_trend`, and `ultima_con_stock`, `dias` since then and `pendiente`, the
    least-squares slope in units a day, null with fewer than two dates.
    """
    dates = merged_dates(spark, path)
    if not dates:
        raise ValueError(f"no day was merged into {path}")
    figures = spark.read.schema(FIGURES).parquet(f"{current_folder(spark, path)}/products")
    recent = figures.select("codigo", F.inline_outer("recientes"))
    trend = stock_trend(recent, points, dates)
    spread = F.col("xx") - F.col("x") * F.col("x") / F.col("puntos")
    slope = F.when(spread > 0, (F.col("xy") - F.col("x") * F.col("y") / F.col("puntos")) / spread)
    since = F.datediff(F.lit(dates[-1]), "ultima_con_stock").cast("bigint").alias("dias")
    return trend.join(figures.select("codigo", "ultima_con_stock", since, slope.alias("pendiente")), "codigo")
