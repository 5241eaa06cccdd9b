"""Updates of the stock feed: after each report, only the records that it changes.

Applying the updates in report order to an empty store gives the feed of the
last report, so a document store never has to be rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import REFERENCE_WAREHOUSE
from stockflow.plans.reports import feed_violations
from stockflow.runtime import stored

FIGURES = "struct<total:bigint,disponible:bigint>"


def report_steps(stock: DataFrame, report_table: DataFrame) -> DataFrame:
    """Per report in capture order: its warehouses, and how many of them the report before lists or lacks alone.

    One row for each report. `_n` counts reports from 1; `_moved` counts the
    warehouses that only one of the two reports has.
    """
    listed = stock.groupBy("report_id").agg(F.array_sort(F.collect_set("almacen")).alias("_names"))
    order = Window.orderBy("captured_at", "report_id")
    names = F.coalesce("_names", F.array().cast("array<string>"))
    before = F.coalesce(F.lag("_names").over(order), F.array().cast("array<string>"))
    steps = report_table.select("report_id", "captured_at").join(listed, "report_id", "left").withColumn("_names", names)
    return steps.select(
        "report_id",
        F.row_number().over(order).alias("_n"),
        "_names",
        F.array_intersect("_names", before).alias("_common"),
        (F.size(F.array_except("_names", before)) + F.size(F.array_except(before, "_names"))).alias("_moved"),
    )


def changed_records(products: DataFrame, stock: DataFrame, report_table: DataFrame, warehouse: str = REFERENCE_WAREHOUSE) -> DataFrame:
    """The new record of every product whose record differs from that in the report before.

    `products` are the feed's products with their fixed fields. The first
    report changes all of them, and so does a report with a warehouse more or
    less. `almacenes_cambiados` counts the warehouses whose figures differ.
    """
    steps = stored(report_steps(stock, report_table), "report-steps")
    zero = F.lit(0).cast("bigint")
    figures = F.struct(*[F.coalesce(F.col(c).try_cast("bigint"), zero).alias(name) for c, name in (("stock_total", "total"), ("disponible", "disponible"))])
    own = stock.join(products.select("codigo"), "codigo", "left_semi").join(F.broadcast(steps.select("report_id", "_n")), "report_id")

    # Every figure is compared where it's new and, one report later, where it's old.
    roles = F.array(F.struct(F.col("_n").alias("_n"), F.lit(True).alias("new")), F.struct((F.col("_n") + 1).alias("_n"), F.lit(False).alias("new")))
    both = own.select("codigo", "almacen", figures.alias("_figures"), F.explode(roles).alias("_role")).select("codigo", "almacen", "_figures", "_role.*")
    pairs = both.groupBy("_n", "codigo", "almacen").agg(
        F.max(F.when(F.col("new"), F.col("_figures"))).alias("_new"),
        F.max(F.when(~F.col("new"), F.col("_figures"))).alias("_old"),
    )
    none = F.struct(zero.alias("total"), zero.alias("disponible"))
    differs = F.coalesce("_new", none) != F.coalesce("_old", none)
    per_code = pairs.groupBy("_n", "codigo").agg(
        F.collect_list(F.when(F.col("_new").isNotNull(), F.struct("almacen", "_new"))).alias("_stock"),
        F.collect_list(F.when(differs, F.col("almacen"))).alias("_differing"),
    )

    # Reports that change every product also have rows for those that they don't list.
    for_all = [r[0] for r in steps.where((F.col("_moved") > 0) | (F.col("_n") == 1)).select("_n").collect()]
    grid = products.select("codigo", F.explode(F.lit(for_all).cast("array<int>")).alias("_n"))
    rows = per_code.join(grid.withColumn("_all", F.lit(True)), ["_n", "codigo"], "full").join(F.broadcast(steps), "_n")
    differing = F.size(F.array_intersect(F.coalesce("_differing", F.array().cast("array<string>")), "_common"))
    rows = rows.withColumn("almacenes_cambiados", (differing + F.col("_moved")).cast("bigint")).where((F.col("almacenes_cambiados") > 0) | F.col("_all"))

    found = F.map_from_entries(F.coalesce("_stock", F.array().cast(f"array<struct<almacen:string,_new:{FIGURES}>>")))
    filled = F.map_from_arrays("_names", F.transform("_names", lambda w: F.coalesce(F.try_element_at("_found", w), none)))
    rows = rows.withColumn("_found", found).withColumn("almacenes", filled)
    fixed = products.select("codigo", F.coalesce("nombre", F.lit("")).alias("nombre"), F.coalesce("linea", F.lit("")).alias("linea"), "ean", "ean_14", "precio", "can_kg_um", "u_por_caja")
    return rows.join(fixed, "codigo").select(
        "report_id",
        *fixed.columns,
        F.coalesce(F.try_element_at("almacenes", F.lit(warehouse))["disponible"], zero).alias("stock_referencial"),
        "almacenes",
        "almacenes_cambiados",
    )


def publish_updates(changed: DataFrame, out: str) -> DataFrame:
    """Write the changed records as JSON, one folder for each report, and return what changed.

    All records are checked first. A report with an invalid record isn't
    published; its changes are still in the result.
    """
    changed = stored(changed, "feed-changes")
    invalid = stored(feed_violations(changed, ["report_id"]).select("report_id").distinct(), "invalid-reports")
    valid = changed.drop("almacenes_cambiados").join(F.broadcast(invalid), "report_id", "left_anti")
    spread = valid.repartitionByRange("report_id", "codigo")
    spread.write.partitionBy("report_id").option("ignoreNullFields", False).json(out)
    return changed.select("report_id", "codigo", "stock_referencial", "almacenes_cambiados")
