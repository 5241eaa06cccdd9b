"""Reports and feeds built from the consolidated table.

All of them are joins and projections of `consolidate` output; none runs
Python per row. Where the consolidated table has rows for several runs, `by`
names the columns that tell them apart, and a report has them too. Line membership is an exact, case-sensitive equi-join on
`linea` against the short list of active lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType

from stockflow import REFERENCE_WAREHOUSE
from stockflow.functions.naming import quoted, warehouse_labels
from stockflow.functions.keywords import search_keywords
from stockflow.functions.naming import sheet_name, table_name
from stockflow.operators.ordering import sequence_number
from stockflow.operators.validation import validate_records
from stockflow.sources.catalogs import general_codes, special_codes

LINE_REPORT_COLUMNS = ("linea", "orden_reporte", "codigo", "ean", "nombre", "u_por_caja", "stock_referencial")
# Display labels of the line report's workbook columns, in order.
LINE_REPORT_LABELS = {
    "orden_reporte": "Orden",
    "codigo": "Código",
    "ean": "EAN",
    "nombre": "Nombre",
    "u_por_caja": "U. x Caja",
    "stock_referencial": "Stock VES",
}
NAME_COLUMN_WIDTH = 50

SEARCH_FEED_COLUMNS = (
    "codigo",
    "nombre",
    "ean",
    "ean_14",
    "u_por_caja",
    "stock_referencial",
    "linea",
    "keywords",
    "precio",
    "can_kg_um",
)

FEED_FIELDS = ("codigo", "nombre", "linea", "ean", "ean_14", "precio", "can_kg_um", "u_por_caja", "stock_referencial")


def in_active_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows whose linea is exactly one of the active lines."""
    return df.join(lines.select("linea"), "linea", "left_semi")


def line_report_rows(consolidated: DataFrame, catalog: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """General-catalog products of the active lines, numbered per line.

    `orden_reporte` is 1..n per line by display order, then code; the default
    order 0 comes first. `posicion` is the line's place in the list.
    """
    rows = consolidated.join(general_codes(catalog), "codigo", "left_semi").join(
        lines.select("linea", "posicion"), "linea"
    )
    return sequence_number(rows, ["orden", "codigo"], groups=[*by, "linea"], name="orden_reporte")


def line_report(consolidated: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    return line_report_rows(consolidated, catalog, lines).select(*LINE_REPORT_COLUMNS)


def stock_out_report(consolidated: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Line report rows with no available stock at the reference warehouse."""
    return (
        line_report_rows(consolidated, catalog, lines)
        .where(F.col("stock_referencial") <= 0)
        .select("linea", "orden_reporte", "codigo", "nombre", "stock_referencial", "stock_ayer")
    )


def specials_report(consolidated: DataFrame, catalog: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Every special-catalog row, repeats and unknown codes included.

    Known codes take name, units per case and history from the consolidated
    table; unknown codes get a null name and zeros. `VES_disponible` is the
    live reference stock and `Diferencia_Hoy_Ayer` its change since the
    yesterday snapshot. With `days`, `consolidated` has rows for each as_of,
    and the report is made for all of these days.
    """
    template, keys = catalog.where(F.col("source") == "special").select("src_row", "codigo", "motivo"), ["codigo"]
    if days is not None:
        template = template.withColumn("as_of", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
        keys = ["as_of", "codigo"]
    known = consolidated.select(
        *keys,
        "nombre",
        F.col("u_por_caja").alias("_u"),
        "stock_ayer",
        "stock_hace_una_semana",
        F.col("stock_referencial").alias("VES_disponible"),
    )
    joined = template.join(known, keys, "left")
    zero = F.lit(0).cast("bigint")
    ves = F.coalesce("VES_disponible", zero)
    ayer = F.coalesce("stock_ayer", zero)
    return joined.select(
        *keys[:-1],
        "src_row",
        "codigo",
        "nombre",
        F.coalesce("_u", zero).alias("u_por_caja"),
        ayer.alias("stock_ayer"),
        F.coalesce("stock_hace_una_semana", zero).alias("stock_hace_una_semana"),
        "motivo",
        ves.alias("VES_disponible"),
        (ves - ayer).alias("Diferencia_Hoy_Ayer"),
    )


def shown_warehouses(warehouses: Sequence[str]) -> list[str]:
    """The warehouses that have a column: those of the live report and always the reference warehouse."""
    return sorted({*warehouses, REFERENCE_WAREHOUSE})


def specials_by_warehouse(specials: DataFrame, stock: DataFrame, warehouses: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The specials report with a `<W>_disponible` column for each warehouse, in sorted order.

    `stock` has the live figures of the codes that the master knows. Values are
    truncated toward zero; a code has 0 where it isn't listed.
    """
    labels = {w: f"{label}_disponible" for w, label in warehouse_labels(shown_warehouses(warehouses)).items()}
    others = {w: c for w, c in labels.items() if c not in specials.columns}
    shown = [c for c in specials.columns if c not in labels.values() and c != "Diferencia_Hoy_Ayer"]
    if others:
        figures = [F.max(F.when(F.col("almacen") == w, F.col("disponible"))).try_cast("bigint").alias(c) for w, c in others.items()]
        specials = specials.join(stock.groupBy(*by, "codigo").agg(*figures), [*by, "codigo"], "left")
    zero = F.lit(0).cast("bigint")
    return specials.select(*shown, *[F.coalesce(quoted(c), zero).alias(c) for c in labels.values()], "Diferencia_Hoy_Ayer")


def search_feed(consolidated: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Products of the active lines, catalogued or not, with search keywords."""
    rows = in_active_lines(consolidated, lines)
    return rows.select(
        *by,
        "codigo",
        F.coalesce("nombre", F.lit("")).alias("nombre"),
        "ean",
        "ean_14",
        "u_por_caja",
        "stock_referencial",
        F.coalesce("linea", F.lit("")).alias("linea"),
        search_keywords("nombre", "codigo", "ean", "ean_14").alias("keywords"),
        "precio",
        "can_kg_um",
    )


def keyword_index(feed: DataFrame) -> DataFrame:
    """Inverted index of the search feed: token to the sorted codes having it.

    Pairs are de-duplicated first, on (token, codigo), so the per-token
    aggregation only concatenates.
    """
    pairs = feed.select(F.explode(F.split("keywords", " ")).alias("token"), "codigo").where(
        F.col("token") != ""
    ).distinct()
    return pairs.groupBy("token").agg(F.array_sort(F.collect_list("codigo")).alias("codigos")).select(
        "token", "codigos", F.size("codigos").cast("bigint").alias("n_codigos")
    )


def column_widths(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Column width per line and label: longest rendered value or label, plus 2.

    The name column is fixed at 50. One aggregation pass, then an unpivot.
    """
    aggs = []
    for column, label in LINE_REPORT_LABELS.items():
        if column == "nombre":
            width = F.lit(NAME_COLUMN_WIDTH)
        else:
            longest = F.max(F.length(F.col(column).cast("string")))
            width = F.greatest(F.coalesce(longest, F.lit(0)), F.lit(len(label))) + 2
        aggs.append(width.cast("bigint").alias(label))
    wide = report.groupBy(*by, "linea").agg(*aggs)
    labels = [F.col(f"`{label}`") for label in LINE_REPORT_LABELS.values()]
    return wide.unpivot([*by, "linea"], labels, "label", "ancho")


def sheet_names(lines: DataFrame) -> DataFrame:
    return lines.select("linea", sheet_name("linea").alias("sheet"), table_name("linea").alias("tabla"))


def line_summary(consolidated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per line (null forms its own group): products, in stock, stock and generals."""
    flagged = consolidated.join(
        general_codes(catalog).withColumn("_general", F.lit(True)), "codigo", "left"
    )
    return flagged.groupBy("linea").agg(
        F.count(F.lit(1)).alias("productos"),
        F.count(F.when(F.col("stock_referencial") > 0, True)).alias("con_stock"),
        F.sum("stock_referencial").cast("bigint").alias("stock_total"),
        F.count("_general").alias("generales"),
    )


def unreported_general_codes(catalog: DataFrame, master: DataFrame, lines: DataFrame) -> DataFrame:
    """General codes no line report shows, with the reason they are left out."""
    codes = general_codes(catalog)
    known = master.select("codigo", "linea", F.lit(True).alias("_known"))
    active = lines.select("linea", F.lit(True).alias("_active"))
    joined = codes.join(known, "codigo", "left").join(active, "linea", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("not_in_master"))
        .when(F.coalesce(F.col("linea"), F.lit("")) == "", F.lit("no_line"))
        .when(F.col("_active").isNull(), F.lit("line_not_active"))
    )
    return joined.select("codigo", "linea", reason.alias("motivo_exclusion")).where(
        F.col("motivo_exclusion").isNotNull()
    )


def stock_feed_codes(consolidated: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Feed products: general codes of active lines plus every special code, once each."""
    general = in_active_lines(consolidated.join(general_codes(catalog), "codigo", "left_semi"), lines)
    flags = (
        general.select("codigo", F.lit(True).alias("_g"))
        .unionByName(special_codes(catalog).select("codigo", F.lit(True).alias("_s")), allowMissingColumns=True)
        .groupBy("codigo")
        .agg(F.lit(True).alias("_in_feed"))
    )
    return consolidated.join(flags, "codigo", "left_semi")


def stock_feed_records(
    consolidated: DataFrame,
    catalog: DataFrame,
    lines: DataFrame,
    live_stock: DataFrame,
    warehouses: list[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Nested feed records: fields plus `almacenes`, a map of every warehouse.

    Each map holds {total, disponible} truncated toward zero, 0 where the
    product is absent from a warehouse. The warehouse list is the live
    report's (short and explicit), so missing keys are filled with a lambda
    over a literal array instead of a cross join.
    """
    per_code = live_stock.groupBy(*by, "codigo").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("almacen"),
                    F.struct(
                        F.col("stock_total").try_cast("bigint").alias("total"),
                        F.col("disponible").try_cast("bigint").alias("disponible"),
                    ),
                )
            )
        ).alias("_stock")
    )
    codes = stock_feed_codes(consolidated, catalog, lines)
    names = F.array(*[F.lit(w) for w in warehouses]) if warehouses else F.array().cast("array<string>")
    zero = F.lit(0).cast("bigint")

    def filled(w):
        found = F.element_at(F.coalesce(F.col("_stock"), F.create_map().cast("map<string,struct<total:bigint,disponible:bigint>>")), w)
        return F.struct(
            F.coalesce(found["total"], zero).alias("total"),
            F.coalesce(found["disponible"], zero).alias("disponible"),
        )

    almacenes = F.map_from_arrays(names, F.transform(names, filled))
    return codes.join(per_code, [*by, "codigo"], "left").select(
        *by,
        "codigo",
        F.coalesce("nombre", F.lit("")).alias("nombre"),
        F.coalesce("linea", F.lit("")).alias("linea"),
        "ean",
        "ean_14",
        "precio",
        "can_kg_um",
        "u_por_caja",
        "stock_referencial",
        almacenes.alias("almacenes"),
    )


def explode_records(records: DataFrame) -> DataFrame:
    """One row per (codigo, almacen) of nested feed records."""
    return records.select(
        *FEED_FIELDS, F.explode("almacenes").alias("almacen", "_s")
    ).select(*FEED_FIELDS, "almacen", F.col("_s.total").alias("total"), F.col("_s.disponible").alias("disponible"))


#: What readers of the stock feed rely on: every value is there, and numbers are numbers.
FEED_SCHEMA = StructType(
    [
        *(StructField(c, StringType(), False) for c in ("codigo", "nombre", "linea", "ean", "ean_14")),
        *(StructField(c, DoubleType(), False) for c in ("precio", "can_kg_um")),
        *(StructField(c, LongType(), False) for c in ("u_por_caja", "stock_referencial")),
        StructField("almacenes", MapType(StringType(), StructType([StructField(c, LongType(), False) for c in ("total", "disponible")]), False), False),
    ]
)


def feed_violations(records: DataFrame, keys: Sequence[str] = ("codigo",)) -> DataFrame:
    """Every violated field of every feed record, one row per record's `keys` and campo.

    Fields of a warehouse are reported as 'almacenes.<W>.<field>'.
    """
    return validate_records(records, FEED_SCHEMA, keys).select(*keys, "campo")
