"""Ordered numbering and first-row selection that survive hot groups.

A plain `row_number()` over `Window.partitionBy(group)` sorts each group in a
single task, so a group holding a third of the rows becomes one straggler.
`sequence_number` instead range-partitions the rows by (group, order) into
balanced slices, numbers rows inside each slice, and adds the count of the
group's rows in earlier slices, taken from a small per-slice count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.runtime import cut_lineage


def _slice_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sequence_number(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "n",
    slices: int | None = None,
) -> DataFrame:
    """Add `name` = 1..n in `order` within each group of `groups`.

    `order` must be a total order within a group (add a unique tie-breaker).
    Group columns must not be null. The slice count is explicit so adaptive
    execution never merges slices.
    """
    n_slices = slices or _slice_count(df)
    keys = [*groups, *order]
    # The count table and the numbering must see the same slices; two range
    # exchanges over a shuffled input could sample different boundaries.
    # Both therefore read one checkpoint, which also leaves nothing in the cache.
    ranged = cut_lineage(df.repartitionByRange(n_slices, *keys).withColumn("_slice", F.spark_partition_id()))
    counts = ranged.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice", *groups, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_slice", *groups).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(within))
    return (
        numbered.join(offsets, ["_slice", *groups])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_offset", "_local")
    )


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, slices: int | None = None) -> DataFrame:
    """Add `puesto` = 1..n over all rows in `order`, and `hasta`, the sum of `value` up to and including the row.

    `order` must be a total order. Rows are cut into slices like in
    `sequence_number`, so no task holds the whole table.
    """
    ranged = cut_lineage(df.repartitionByRange(slices or _slice_count(df), *order).withColumn("_slice", F.spark_partition_id()))
    sums = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))  # one row for each slice
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"))
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.withColumns({"_n": F.count(F.lit(1)).over(within), "_part": F.sum(value).over(within)}).join(before, "_slice")
    return numbered.withColumns({"puesto": F.col("_before") + F.col("_n"), "hasta": F.col("_total") + F.col("_part")}).drop("_slice", "_before", "_total", "_n", "_part")


def first_by_key(df: DataFrame, keys: Sequence[str], order: str | Column, columns: Sequence[str]) -> DataFrame:
    """One row per key: the columns of its row with the smallest `order`.

    A single `min_by` of a struct keeps it one aggregation with map-side
    partial aggregation, so a repeated key is combined before the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    packed = F.min_by(F.struct(*[F.col(c) for c in columns]), order_col).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
