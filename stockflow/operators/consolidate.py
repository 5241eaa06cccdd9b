"""The daily consolidated table: one row per master product.

Every input is reduced to one row per `codigo` before it is joined, so each
side arrives hash-partitioned on the code and the joins need no extra
shuffle; adaptive execution turns a side into a broadcast only when its
measured size is below the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import REFERENCE_WAREHOUSE
from stockflow.functions.naming import quoted, warehouse_labels
from stockflow.operators.stock import (
    MEASURES,
    live_report_lines,
    reference_stock,
    warehouse_stock,
    warehouse_stock_wide,
)
from stockflow.sources.catalogs import catalog_by_code
from stockflow.sources.snapshots import snapshot_at
from stockflow.sources.stock_report import typed_lines

CONSOLIDATED_COLUMNS = (
    "codigo",
    "nombre",
    "linea",
    "ean",
    "ean_14",
    "precio",
    "can_kg_um",
    "orden",
    "u_por_caja",
    "motivo",
    "stock_referencial",
    "stock_antes",
    "stock_ayer",
    "stock_hace_una_semana",
)


def history_at_offsets(history: DataFrame, as_of: dt.date) -> DataFrame:
    """`stock_ayer` and `stock_hace_una_semana` per code from one pruned scan.

    Exact dates only: as_of minus one day and minus seven days. Each value is
    the mean of the code's rows that day, truncated toward zero.
    """
    yesterday = as_of - dt.timedelta(days=1)
    week_ago = as_of - dt.timedelta(days=7)
    day = F.col("snapshot_date")
    return (
        history.where(day.isin(yesterday, week_ago))
        .groupBy("codigo")
        .agg(
            F.avg(F.when(day == F.lit(yesterday), F.col("stock"))).try_cast("bigint").alias("stock_ayer"),
            F.avg(F.when(day == F.lit(week_ago), F.col("stock"))).try_cast("bigint").alias("stock_hace_una_semana"),
        )
    )


def product_attributes(master: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per master code with its catalog attributes; codes in no catalog get defaults."""
    return master.join(catalog_by_code(catalog).drop("source"), "codigo", "left").select(
        "codigo",
        "nombre",
        "linea",
        "ean",
        "ean_14",
        "precio",
        "can_kg_um",
        F.coalesce("orden", F.lit(0)).cast("bigint").alias("orden"),
        F.coalesce("u_por_caja", F.lit(1)).cast("bigint").alias("u_por_caja"),
        F.coalesce("motivo", F.lit("")).alias("motivo"),
    )


def consolidate(
    master: DataFrame,
    catalog: DataFrame,
    live_reference: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Join cleaned inputs into one row per master code.

    `master` is product_master_clean, `catalog` catalog_rows,
    `live_reference` the reference stock (codigo, stock_referencial) of the
    live report, `history` scanned snapshots (snapshot_date, codigo, stock)
    and `previous` the previous run's (codigo, stock), if any. Stock of codes
    unknown to the master is dropped by the left joins.
    """
    attributes = product_attributes(master, catalog)
    hist = history_at_offsets(history, as_of)
    out = (
        attributes.join(live_reference.select("codigo", "stock_referencial"), "codigo", "left")
        .join(hist, "codigo", "left")
    )
    if previous is not None:
        out = out.join(previous.select("codigo", F.col("stock").alias("stock_antes")), "codigo", "left")
    else:
        out = out.withColumn("stock_antes", F.lit(None).cast("bigint"))
    return out.select(
        *attributes.columns,
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("stock_referencial", "stock_antes", "stock_ayer", "stock_hace_una_semana")
        ],
    )


def live_reference_stock(rows: DataFrame, as_of: dt.date, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """(codigo, stock_referencial) of the live report of `as_of`."""
    return reference_stock(typed_lines(live_report_lines(rows, as_of)), warehouse).select(
        "codigo", "stock_referencial"
    )


def live_warehouse_stock(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """warehouse_stock rows of the live report of `as_of`."""
    return warehouse_stock(typed_lines(live_report_lines(rows, as_of)))


def consolidated_table(
    consolidated: DataFrame, live_stock: DataFrame, warehouses: list[str], by: Sequence[str] = ()
) -> DataFrame:
    """The stored form of the consolidated table.

    It leaves out `motivo` and adds `<W>_disponible`, `<W>_predespacho` and
    `<W>_stock_total` per warehouse of the live report, in sorted order. Both
    inputs can have rows for several runs, which the columns `by` tell apart.
    """
    wide = warehouse_stock_wide(live_stock, warehouses, by=by).drop("stock_referencial")
    labels = warehouse_labels(warehouses)
    wide_cols = [f"{labels[w]}_{m}" for m in MEASURES for w in warehouses]
    joined = consolidated.drop("motivo").join(wide, [*by, "codigo"], "left")
    return joined.select(
        *[c for c in consolidated.columns if c != "motivo"],
        *[F.coalesce(quoted(c), F.lit(0.0)).alias(c) for c in wide_cols],
    )
