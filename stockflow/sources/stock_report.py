"""Stock report lines: positional text rows of a landed ERP sheet, typed.

A report is one capture of the ERP stock sheet (`report_id`, `captured_at`).
Its lines carry a product code, a warehouse and three quantities as text.
Lines are keyed by (report_id, sheet_row); a report delivered twice lands
its lines twice, as exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import finite_or, is_number, normalize_code, parse_number, strip_text

QUANTITIES = ("stock_total", "predespacho", "disponible")
LINE_KEY = ("report_id", "sheet_row")

LONG_COLUMNS = (
    "report_id",
    "sheet_row",
    "captured_at",
    "landed_at",
    "codigo",
    "almacen",
    *QUANTITIES,
)


def has_key(codigo: Column, almacen: Column) -> Column:
    """A line is usable when its cleaned code and warehouse are both non-empty."""
    return F.coalesce((codigo != "") & (almacen != ""), F.lit(False))


def typed_lines(rows: DataFrame) -> DataFrame:
    """Clean and type every line that has a key; exact repeats are not removed.

    Text is trimmed in one projection, matched and cast in the next, and
    checked for finiteness in a third, so each step runs once per value. Aggregations that pick "the first line" are
    insensitive to exact repeats, so they start from here and avoid a
    de-duplication shuffle.
    """
    trimmed = rows.select(
        "report_id",
        "sheet_row",
        "captured_at",
        "landed_at",
        F.replace(strip_text("codigo"), F.lit(" "), F.lit("")).alias("codigo"),
        strip_text("almacen").alias("almacen"),
        *[strip_text(q).alias(q) for q in QUANTITIES],
    ).where(has_key(F.col("codigo"), F.col("almacen")))
    keep = ["report_id", "sheet_row", "captured_at", "landed_at", "codigo", "almacen"]
    parsed = trimmed.select(*keep, *[parse_number(F.col(q)).alias(q) for q in QUANTITIES])
    return parsed.select(*keep, *[finite_or(F.col(q)).alias(q) for q in QUANTITIES])


def stock_report_long(rows: DataFrame) -> DataFrame:
    """One typed row per distinct report line with a code and a warehouse.

    Lines sharing (report_id, sheet_row) are exact copies of one another, so
    a whole-row `distinct` removes them; unlike a keyed de-duplication it
    plans as a hash aggregation, not a sort.
    """
    return typed_lines(rows).select(*LONG_COLUMNS).distinct()


def distinct_lines(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw lines with exact repeats (a second delivery) counted once.

    A `distinct` keeps every column it sees in its shuffle, so callers name
    the columns they need and the rest (such as long product names) never
    leave the scan. Copies share their key and every other value, so
    de-duplicating the narrower rows keeps exactly one row per line.
    """
    if columns is None:
        return rows.distinct()
    return rows.select(*dict.fromkeys([*LINE_KEY, *columns])).distinct()


def line_problems(rows: DataFrame) -> DataFrame:
    """Raw lines with their problems: no code, no warehouse, junk quantities.

    `reason` lists the problems in a fixed order joined by ',', or is null
    when the line is usable as it is.
    """
    codigo = normalize_code("codigo")
    almacen = strip_text("almacen")
    checks = [
        F.when(F.coalesce(codigo, F.lit("")) == "", F.lit("no_code")),
        F.when(F.coalesce(almacen, F.lit("")) == "", F.lit("no_warehouse")),
        *[F.when(~is_number(q), F.lit(f"bad_{q}")) for q in QUANTITIES],
    ]
    reason = F.array_join(F.array_compact(F.array(*checks)), ",")
    return rows.withColumn("reason", F.when(reason != "", reason))


def stock_line_quarantine(rows: DataFrame) -> DataFrame:
    """Distinct raw lines that cannot be used as they are, with the reasons."""
    return (
        line_problems(distinct_lines(rows, ["codigo", "almacen", *QUANTITIES]))
        .where(F.col("reason").isNotNull())
        .select("report_id", "sheet_row", "codigo", "almacen", *QUANTITIES, "reason")
    )
