"""Approximate and sampled summaries for dashboards, audits and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.runtime import cut_lineage

# 2^63, to map a 64-bit hash onto [0, 1).
_HASH_SPAN = float(2**63)


def approx_distinct_codes(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per report and warehouse; repeated lines don't matter."""
    return lines.groupBy("report_id", "almacen").agg(
        F.approx_count_distinct("codigo", rsd).cast("double").alias("codigos_aprox")
    )


def approx_stock_quantiles(consolidated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reference stock per product line."""
    q = F.percentile_approx("stock_referencial", [0.5, 0.9], accuracy)
    return (
        consolidated.where(F.col("linea").isNotNull())
        .groupBy("linea")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("linea", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep each row independently with probability `fraction`, reproducibly.

    The draw is a 64-bit hash of the seed and the row's key, so the same seed
    keeps the same rows however the data is partitioned or retried.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.abs(h.cast("double")) / F.lit(_HASH_SPAN)
    return df.where(u < F.lit(fraction))


def count_audit_sample(live_stock: DataFrame, fraction: float = 0.05, seed: int = 20240301) -> DataFrame:
    """Random sample of winning report lines, per warehouse, for a physical count."""
    return bernoulli_sample(live_stock, fraction, seed, ["codigo", "almacen"]).select(
        "codigo", "almacen", "stock_total", "predespacho", "disponible"
    )


def heavy_hitter_codes(long: DataFrame, support: float = 0.01) -> DataFrame:
    """Codes holding at least `support` of all report lines, with their share.

    Counts are exact: a partially aggregated count per code is as cheap as a
    sketch here, since each map task emits one row per code it saw. The
    per-code counts are checkpointed once; the total is summed from them, so
    the lines are read a single time.
    """
    per_code = cut_lineage(long.groupBy("codigo").agg(F.count(F.lit(1)).alias("lineas_aprox")))
    total = per_code.agg(F.sum("lineas_aprox")).first()[0] or 0
    return per_code.where(F.col("lineas_aprox") >= F.lit(support * total)).select(
        "codigo", "lineas_aprox", (F.col("lineas_aprox") / F.lit(float(max(total, 1)))).alias("share")
    )
