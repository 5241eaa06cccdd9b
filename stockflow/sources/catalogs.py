"""Product master, hand-kept catalogs and the ordered list of product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.text import clean_barcode, normalize_code, strip_text, to_integer, to_number
from stockflow.operators.ordering import first_by_key, sequence_number

REQUIRED_MASTER_COLUMNS = ("codigo", "nombre", "linea")
DROPPED_MASTER_COLUMNS = ("flg_inactivo", "flg_descontinuado", "FLG_INACTIVO", "FLG_DESCONTINUADO")
SPECIAL_LINE = "ESPECIALES"


class MissingColumnError(ValueError):
    """An input lacks a column the job cannot do without."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumnError(f"{what} lacks required column '{c}'")


def product_master_clean(raw: DataFrame) -> DataFrame:
    """One row per cleaned product code: the master row with the smallest src_row.

    Codes lose surrounding white space and inner spaces; lines are trimmed;
    barcodes are cleaned; price and weight parse leniently with default 0.0.
    The inactive and discontinued flag columns go, the products stay. Other
    columns pass through unchanged.
    """
    require_columns(raw, REQUIRED_MASTER_COLUMNS, "product master")
    keep = [c for c in raw.columns if c not in DROPPED_MASTER_COLUMNS]
    fixed = ["codigo", "src_row", "nombre", "linea", "ean", "ean_14", "precio", "can_kg_um"]
    passthrough = [c for c in keep if c not in fixed]

    def optional(name, expr, default):
        return expr if name in raw.columns else default

    cleaned = raw.select(
        normalize_code("codigo").alias("codigo"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("nombre").cast("string").alias("nombre"),
        strip_text("linea").alias("linea"),
        optional("ean", clean_barcode("ean"), F.lit("")).alias("ean"),
        optional("ean_14", clean_barcode("ean_14"), F.lit("")).alias("ean_14"),
        optional("precio", to_number("precio"), F.lit(0.0)).alias("precio"),
        optional("can_kg_um", to_number("can_kg_um"), F.lit(0.0)).alias("can_kg_um"),
        *passthrough,
    ).where(F.col("codigo") != "")
    return first_by_key(cleaned, ["codigo"], "src_row", fixed[1:] + passthrough)


def _catalog_rows(raw: DataFrame, source: str) -> DataFrame:
    cols = set(raw.columns)
    orden = to_integer("orden", 0) if "orden" in cols else F.lit(0).cast("bigint")
    u_por_caja = to_integer("u_por_caja", 1) if "u_por_caja" in cols else F.lit(1).cast("bigint")
    if source == "special" and "motivo" in cols:
        motivo = F.coalesce(strip_text("motivo"), F.lit(""))
    else:
        motivo = F.lit("")
    return raw.select(
        F.lit(source).alias("source"),
        F.col("src_row").cast("bigint").alias("src_row"),
        normalize_code("codigo").alias("codigo"),
        orden.alias("orden"),
        u_por_caja.alias("u_por_caja"),
        motivo.alias("motivo"),
    ).where(F.col("codigo") != "")


def merged_catalog(general: DataFrame, special: DataFrame) -> DataFrame:
    """General and special catalog rows in one table, general first, repeats kept.

    `prioridad` numbers rows 1..n by (general before special, src_row); a
    query needing one row per code takes the smallest, so a code in both
    catalogs keeps its general row. Catalog names and lines are not carried:
    the master's values win downstream.
    """
    numbered = sequence_number(catalog_rows(general, special), ["source", "src_row"], name="prioridad")
    return numbered.select("source", "src_row", "prioridad", "codigo", "orden", "u_por_caja", "motivo")


def catalog_rows(general: DataFrame, special: DataFrame) -> DataFrame:
    """The rows of `merged_catalog` without their numbers, which take a shuffle."""
    return _catalog_rows(general, "general").unionByName(_catalog_rows(special, "special"))


def catalog_by_code(catalog: DataFrame) -> DataFrame:
    """One catalog row per code: its first general row, or else its first special one."""
    return first_by_key(catalog, ["codigo"], F.struct("source", "src_row"), ["orden", "u_por_caja", "motivo", "source"])


def general_codes(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("source") == "general").select("codigo").distinct()


def special_codes(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("source") == "special").select("codigo").distinct()


def active_lines(lines: DataFrame) -> DataFrame:
    """Ordered product lines to report: trimmed, without ESPECIALES, each once.

    `posicion` numbers lines by the first position at which each appears.
    Comparison is case-sensitive. The list of distinct lines is short (it
    names the reports to produce), so it is numbered with one plain window.
    """
    trimmed = lines.select(strip_text("linea").alias("linea"), F.col("src_row").cast("bigint").alias("src_row"))
    firsts = (
        trimmed.where((F.col("linea") != "") & (F.col("linea") != F.lit(SPECIAL_LINE)))
        .groupBy("linea")
        .agg(F.min("src_row").alias("_first"))
    )
    order = Window.orderBy("_first", "linea")
    return firsts.select("linea", F.row_number().over(order).cast("bigint").alias("posicion"))
