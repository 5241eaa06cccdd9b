"""Daily snapshot files and the previous run's stock file.

A snapshot file `stock_snapshot_YYYY-MM-DD.json` holds one JSON object of
product code to stock. Landed, each key becomes a row (file_name, codigo,
stock) with the JSON value kept as text. A file whose name holds no valid
date is skipped whole; a value that does not parse skips only its entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import json_stock_value, normalize_code
from stockflow.runtime import spread

SNAPSHOT_NAME_PATTERN = r"^stock_snapshot_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def snapshot_file_date(file_name: Column | str) -> Column:
    """Date named by a snapshot file, null unless the name is exactly right."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1), "yyyy-MM-dd")


def snapshot_file_name(day: dt.date) -> str:
    return f"stock_snapshot_{day.isoformat()}.json"


def scan_snapshots(entries: DataFrame) -> DataFrame:
    """One row per valid entry of a validly named snapshot file.

    Exact repeated rows (a file landed twice) count once. Two keys that clean
    to the same code give two rows.
    """
    return _valid(_dated(entries).distinct())


def scan_history(entries: DataFrame) -> DataFrame:
    """The rows of `scan_snapshots`, placed by product for histories of any length.

    Aggregations by product and date need no further shuffle. There are more tasks
    the more entries there are, so that none has to hold many. A task that places
    entries holds those of a whole split of a file, so they are short: a code as it
    stands goes along, to tell repeats, only where it differs from the clean one.
    """
    clean = F.col("_clean")
    coded = _dated(entries).withColumn("_clean", normalize_code("codigo"))
    short = coded.withColumn("codigo", F.nullif(F.col("codigo"), clean))
    return _valid(spread(short, entries.count(), "_clean").distinct(), clean)


def landed_dates(entries: DataFrame) -> list[dt.date]:
    """Dates that `scan_snapshots` has rows for, ascending; repeats needn't be removed to find them."""
    return sorted(r[0] for r in _valid(_dated(entries)).select("snapshot_date").distinct().collect())


def _dated(entries: DataFrame) -> DataFrame:
    """Entries with the date of their file; its name goes along only where it has more than the date, such as a line break at its end."""
    more = F.when(F.length("file_name") != len(snapshot_file_name(dt.date.min)), F.col("file_name"))
    return entries.select(snapshot_file_date("file_name").alias("snapshot_date"), more.alias("_name"), "codigo", "stock")


def _valid(dated: DataFrame, codigo: Column | None = None) -> DataFrame:
    return dated.select(
        "snapshot_date",
        (normalize_code("codigo") if codigo is None else codigo).alias("codigo"),
        json_stock_value("stock").alias("stock"),
    ).where(F.col("snapshot_date").isNotNull() & (F.col("codigo") != "") & F.col("stock").isNotNull())


def history_series(history: DataFrame) -> DataFrame:
    """Long history: mean stock and entry count per product and snapshot date."""
    return history.groupBy("codigo", "snapshot_date").agg(
        F.avg("stock").alias("stock"), F.count(F.lit(1)).alias("entradas")
    )


def snapshot_at(history: DataFrame, day: dt.date) -> DataFrame:
    """Stock per code on exactly `day`: the mean of its rows, truncated.

    Never falls back to an earlier date; empty when the day has no file.
    With snapshots stored partitioned by date this filter prunes partitions.
    """
    return (
        history.where(F.col("snapshot_date") == F.lit(day))
        .groupBy("codigo")
        .agg(F.avg("stock").try_cast("bigint").alias("stock"))
    )


def previous_stock_clean(previous: DataFrame) -> DataFrame:
    """Typed (codigo, stock) of the previous run; keys that clean alike are averaged."""
    parsed = previous.select(
        normalize_code("codigo").alias("codigo"), json_stock_value("stock").alias("stock")
    ).where((F.col("codigo") != "") & F.col("stock").isNotNull())
    return parsed.groupBy("codigo").agg(F.avg("stock").try_cast("bigint").alias("stock"))


def snapshot_calendar(entries: DataFrame) -> DataFrame:
    """Per landed file name: the date it names, validity, entries and kept entries."""
    distinct = entries.select("file_name", "codigo", "stock").distinct()
    kept = (normalize_code("codigo") != "") & json_stock_value("stock").isNotNull()
    day = snapshot_file_date("file_name")
    return distinct.groupBy("file_name").agg(
        F.first(day).alias("snapshot_date"),
        F.count(F.lit(1)).alias("entradas"),
        F.count(F.when(kept & day.isNotNull(), True)).alias("codigos"),
    ).select(
        "file_name",
        "snapshot_date",
        F.col("snapshot_date").isNotNull().alias("valido"),
        "entradas",
        "codigos",
    )


def read_snapshot_files(spark, path: str) -> DataFrame:
    """Entries (file_name, codigo, stock) of the JSON snapshot files under `path`.

    Each file is one JSON object of code to stock. Files are read whole, one
    per row, and parsed on the executors into a map of variants, so every
    value keeps its JSON text (`17`, `17.7`, `"17"`, `null`). A file that is
    not valid JSON yields no entries. The result feeds `scan_snapshots`.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", "true").text(path)
    entries = F.from_json("value", "map<string,variant>")
    return files.select(
        F.col("_metadata.file_name").alias("file_name"), F.explode(entries).alias("codigo", "_v")
    ).select("file_name", "codigo", F.coalesce(F.to_json("_v"), F.lit("null")).alias("stock"))


def read_previous_stock_file(spark, path: str) -> DataFrame:
    """Entries (codigo, stock) of the previous run's JSON file; empty if it is missing or broken."""
    from stockflow.sinks.store import exists

    if not exists(spark, path):
        return spark.createDataFrame([], "codigo string, stock string")
    return read_snapshot_files(spark, path).select("codigo", "stock")
