"""Data-quality audits of the landed inputs.

Each audit is one or two partially aggregated group-bys. Counting distinct
values is written as a group-by on the value followed by a count, which
keeps both steps hash-based and spreads a hot key over the map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import REFERENCE_WAREHOUSE
from stockflow.functions.text import is_number, normalize_code, strip_text, truncate, utc_date
from stockflow.operators.stock import is_reference
from stockflow.runtime import spread
from stockflow.sources.stock_report import LINE_KEY, QUANTITIES, distinct_lines, has_key


def duplicate_report_deliveries(rows: DataFrame) -> DataFrame:
    """Reports in which some line position occurs more than once."""
    per_line = rows.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_line.groupBy("report_id")
        .agg(
            F.max("_n").alias("entregas"),
            F.count(F.lit(1)).alias("lineas_distintas"),
            F.sum("_n").alias("lineas_totales"),
        )
        .where(F.col("entregas") > 1)
    )


def late_reports(report_table: DataFrame) -> DataFrame:
    """Reports that landed on a later UTC date than their capture, and how late."""
    hours = (F.unix_micros("landed_at") - F.unix_micros("captured_at")) / F.lit(3600.0 * 1e6)
    return report_table.where(utc_date("landed_at") > utc_date("captured_at")).select(
        "report_id", "captured_at", "landed_at", hours.alias("horas_retraso")
    )


def report_summary(rows: DataFrame, stock: DataFrame, reference: DataFrame) -> DataFrame:
    """Per report: lines, dropped lines, products, warehouses, junk quantities, VES stock.

    `stock` and `reference` are warehouse_stock and reference_stock over the
    same rows; products and warehouses are counted from them instead of with
    distinct counts over the lines.
    """
    columns = ["captured_at", "codigo", "almacen", *QUANTITIES]
    lines = distinct_lines(spread(rows.select(*LINE_KEY, *columns), rows.count(), *LINE_KEY), columns)
    kept = has_key(normalize_code("codigo"), strip_text("almacen"))
    junk = sum(F.when(~is_number(q), 1).otherwise(0) for q in QUANTITIES)
    per_line = lines.groupBy("report_id").agg(
        F.min("captured_at").alias("captured_at"),
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(~kept, True)).alias("descartadas"),
        F.sum(F.when(kept, junk).otherwise(0)).cast("bigint").alias("valores_invalidos"),
    )
    products = reference.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("productos"), F.sum("stock_referencial").cast("bigint").alias("stock_ves")
    )
    warehouses = stock.select("report_id", "almacen").distinct().groupBy("report_id").agg(
        F.count(F.lit(1)).alias("almacenes")
    )
    joined = per_line.join(products, "report_id", "left").join(warehouses, "report_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "report_id",
        "captured_at",
        "lineas",
        "descartadas",
        F.coalesce("productos", zero).alias("productos"),
        F.coalesce("almacenes", zero).alias("almacenes"),
        "valores_invalidos",
        F.coalesce("stock_ves", zero).alias("stock_ves"),
    )


def repeated_stock_pairs(long: DataFrame) -> DataFrame:
    """Products listed on two or more lines for one warehouse of one report.

    `long` is stock_report_long (one row per line). Lines disagree when any
    quantity's minimum differs from its maximum.
    """
    differ = None
    for q in QUANTITIES:
        d = F.min(q) != F.max(q)
        differ = d if differ is None else differ | d
    return (
        long.groupBy("report_id", "codigo", "almacen")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            differ.alias("distintos"),
            F.min("sheet_row").alias("primera_fila"),
        )
        .where(F.col("lineas") >= 2)
    )


def unknown_stock_codes(live_stock: DataFrame, master: DataFrame, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """Codes of the live report that the master lacks: stock the consolidation loses."""
    unknown = live_stock.join(master.select("codigo"), "codigo", "left_anti")
    return unknown.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("almacenes"),
        F.sum("stock_total").alias("stock_total"),
        F.coalesce(truncate(F.max(F.when(is_reference("almacen", warehouse), F.col("disponible")))), F.lit(0)).alias(
            "stock_referencial"
        ),
    )


def products_without_stock(master: DataFrame, live_stock: DataFrame) -> DataFrame:
    """Master products that the live report lists in no warehouse."""
    return master.join(live_stock.select("codigo"), "codigo", "left_anti").select("codigo", "nombre", "linea")


MASTER_COMPARED = ("nombre", "linea", "ean", "ean_14", "precio", "can_kg_um")


def master_duplicate_codes(raw_master: DataFrame) -> DataFrame:
    """Codes on two or more master rows, the winning row, and whether rows differ."""
    rows = raw_master.withColumn("_code", normalize_code("codigo")).where(F.col("_code") != "")
    present = [c for c in MASTER_COMPARED if c in raw_master.columns]
    differs = F.lit(False)
    for c in present:
        # Nulls compare equal to each other and unequal to any text.
        tagged = F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(c).cast("string")))
        differs = differs | (F.min(tagged) != F.max(tagged))
    return (
        rows.groupBy(F.col("_code").alias("codigo"))
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.min("src_row").alias("fila_ganadora"),
            differs.alias("difieren"),
        )
        .where(F.col("filas") >= 2)
    )


def catalog_orphans(catalog: DataFrame, master: DataFrame) -> DataFrame:
    """Catalog rows whose code the master lacks; repeated rows each appear."""
    return catalog.join(master.select("codigo"), "codigo", "left_anti").select("source", "src_row", "codigo")


def catalog_overlap(catalog: DataFrame) -> DataFrame:
    """Codes in both catalogs: the first general row's and first special row's attributes."""
    general = (
        catalog.where(F.col("source") == "general")
        .groupBy("codigo")
        .agg(
            F.min_by("orden", "src_row").alias("orden_general"),
            F.min_by("u_por_caja", "src_row").alias("u_por_caja_general"),
        )
    )
    special = (
        catalog.where(F.col("source") == "special")
        .groupBy("codigo")
        .agg(
            F.min_by("u_por_caja", "src_row").alias("u_por_caja_especial"),
            F.min_by("motivo", "src_row").alias("motivo"),
        )
    )
    return general.join(special, "codigo")


def code_spelling_audit(
    rows: DataFrame, master: DataFrame, general: DataFrame, special: DataFrame
) -> DataFrame:
    """Cleaned codes and warehouse names reached from two or more raw spellings.

    Report lines count once per (report_id, sheet_row). Case is not folded.
    """
    lines = distinct_lines(rows, ["codigo", "almacen"])
    raw_codes = (
        lines.select(F.col("codigo").alias("raw"))
        .unionByName(master.select(F.col("codigo").alias("raw")))
        .unionByName(general.select(F.col("codigo").alias("raw")))
        .unionByName(special.select(F.col("codigo").alias("raw")))
        .select(F.lit("codigo").alias("kind"), "raw", normalize_code("raw").alias("value"))
    )
    raw_warehouses = lines.select(
        F.lit("almacen").alias("kind"), F.col("almacen").alias("raw"), strip_text("almacen").alias("value")
    )
    spellings = (
        raw_codes.unionByName(raw_warehouses)
        .where(F.col("value") != "")
        .groupBy("kind", "value", "raw")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        spellings.groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("filas"))
        .where(F.col("spellings") >= 2)
    )


def master_profile(raw_master: DataFrame) -> DataFrame:
    """Profile of each raw master column: rows, nulls, blanks, unparseable numbers, longest value.

    One global aggregation pass (partial per task), then an unpivot.
    """
    columns = [c for c in raw_master.columns if c != "src_row"]
    numeric = {"precio", "can_kg_um"}
    aggs = [F.count(F.lit(1)).alias("_filas")]
    for i, c in enumerate(columns):
        text = F.col(c).cast("string")
        aggs += [
            F.count(F.when(text.isNull(), True)).alias(f"n{i}"),
            F.count(F.when(text.isNotNull() & (strip_text(text) == ""), True)).alias(f"v{i}"),
            (F.count(F.when(text.isNotNull() & ~is_number(text), True)) if c in numeric else F.lit(0).cast("bigint")).alias(f"i{i}"),
            F.coalesce(F.max(F.length(text)), F.lit(0)).cast("bigint").alias(f"m{i}"),
        ]
    one = raw_master.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("columna"),
                F.col(f"n{i}").alias("nulos"),
                F.col(f"v{i}").alias("vacios"),
                F.col(f"i{i}").alias("invalidos"),
                F.col(f"m{i}").alias("max_largo"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.col("_filas").alias("filas"), F.explode(per_column).alias("p")).select(
        "p.columna", "filas", "p.nulos", "p.vacios", "p.invalidos", "p.max_largo"
    )


def catalog_master_mismatch(general: DataFrame, special: DataFrame, master: DataFrame) -> DataFrame:
    """Catalog rows whose hand-typed name or line disagrees with the master.

    The master's values win in every report, so a disagreeing catalog cell is
    silently ignored; this lists them for the people who keep the catalogs.
    Values compare after trimming, case-sensitively; empty catalog cells are
    not disagreements. Only codes known to the master are checked.
    """

    def cells(raw: DataFrame, source: str) -> DataFrame:
        present = [c for c in ("nombre", "linea") if c in raw.columns]
        if not present:
            return None
        pairs = F.array(*[F.struct(F.lit(c).alias("campo"), strip_text(c).alias("catalogo")) for c in present])
        return raw.select(
            F.lit(source).alias("source"),
            F.col("src_row").cast("bigint").alias("src_row"),
            normalize_code("codigo").alias("codigo"),
            F.explode(pairs).alias("_c"),
        ).select("source", "src_row", "codigo", "_c.campo", "_c.catalogo")

    parts = [p for p in (cells(general, "general"), cells(special, "special")) if p is not None]
    if not parts:
        return master.select(
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("bigint").alias("src_row"),
            "codigo",
            F.lit(None).cast("string").alias("campo"),
            F.lit(None).cast("string").alias("catalogo"),
            F.lit(None).cast("string").alias("maestro"),
        ).limit(0)
    catalog = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = master.select(
        "codigo",
        F.explode(
            F.array(
                F.struct(F.lit("nombre").alias("campo"), strip_text("nombre").alias("maestro")),
                F.struct(F.lit("linea").alias("campo"), F.col("linea").alias("maestro")),
            )
        ).alias("_m"),
    ).select("codigo", "_m.campo", "_m.maestro")
    return (
        catalog.where(F.coalesce(F.col("catalogo"), F.lit("")) != "")
        .join(values, ["codigo", "campo"])
        .where(~F.col("catalogo").eqNullSafe(F.col("maestro")))
        .select("source", "src_row", "codigo", "campo", "catalogo", "maestro")
    )
