"""Write-once, date-partitioned stores and other table writers.

A day's partition is written to a hidden staging folder first and then
renamed into place. A rename is atomic on HDFS and local file systems, so a
crash before it leaves no visible partition and a retry simply succeeds.
Object stores lack atomic rename: there, run one writer per store.

Tables and feeds that are replaced as a whole keep each version in a folder of
its own; a commit file, created last, names the current one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAGING = "_staging"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in this run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def partition_path(store: str, column: str, value) -> str:
    return f"{store.rstrip('/')}/{column}={value}"


def publish_written(spark: SparkSession, write, store: str, column: str, value) -> bool:
    """Publish the `column=value` partition of `store` once, from `write(staging)`.

    `write` writes the partition's files into the staging folder it is
    given. Returns False, writing nothing visible, when the partition
    already exists.
    """
    target = partition_path(store, column, value)
    if exists(spark, target):
        return False
    staging = f"{store.rstrip('/')}/{STAGING}/{column}={value}-{uuid.uuid4().hex}"
    write(staging)
    if _rename(spark, staging, target):
        return True
    _delete_own(spark, staging)
    return False


def publish_partition(df: DataFrame, store: str, column: str, value) -> bool:
    """Write `df` as the `column=value` partition of `store`, once.

    The frame must not contain `column`.
    """
    return publish_written(df.sparkSession, lambda staging: df.write.mode("errorifexists").parquet(staging), store, column, value)


def publish_partitions(df: DataFrame, store: str, column: str) -> list:
    """Write every `column` value of `df` as a partition, skipping existing ones.

    One Spark job writes all new partitions to staging; each is then renamed
    into place on its own, so existing partitions are never touched. Rows are
    first gathered by value, large values over several tasks, so that a
    partition gets few files.
    """
    spark = df.sparkSession
    staging = f"{store.rstrip('/')}/{STAGING}/batch-{uuid.uuid4().hex}"
    existing = set(partition_values(spark, store, column))
    fresh = df.where(~F.col(column).isin(list(existing))) if existing else df
    fresh.hint("rebalance", column).write.partitionBy(column).parquet(staging)
    published = []
    s, fs = _path(spark, staging)
    for status in fs.listStatus(s):
        name = status.getPath().getName()
        if not name.startswith(f"{column}="):
            continue
        value = name.split("=", 1)[1]
        if _rename(spark, f"{staging}/{name}", f"{store.rstrip('/')}/{name}"):
            published.append(value)
    _delete_own(spark, staging)
    return sorted(published)


def partition_values(spark: SparkSession, store: str, column: str) -> list[str]:
    """Values of the published `column=` partitions of `store`."""
    if not exists(spark, store):
        return []
    s, fs = _path(spark, store)
    out = []
    for status in fs.listStatus(s):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


SNAPSHOT_SCHEMA = "snapshot_date date, codigo string, stock bigint"


def read_snapshot_store(spark: SparkSession, store: str) -> DataFrame:
    """(snapshot_date, codigo, stock) of every published snapshot day."""
    if not partition_values(spark, store, "snapshot_date"):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    df = spark.read.option("basePath", store).parquet(store)
    return df.select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("codigo").cast("string").alias("codigo"),
        F.col("stock").cast("bigint").alias("stock"),
    )


def write_daily_snapshot(snapshot: DataFrame, store: str, day: dt.date) -> bool:
    """Save one day's (codigo, stock) snapshot, write-once: the day's first run wins."""
    return publish_partition(snapshot.select("codigo", "stock"), store, "snapshot_date", day.isoformat())


# Tables that are replaced as a whole -------------------------------------


VERSIONS, COMMITS = "_versions", "_commits"


def _create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False if it is there already, so of several writers one wins."""
    p, fs = _path(spark, path)
    if fs.getUri().getScheme() == "file":
        os.makedirs(os.path.dirname(p.toUri().getPath()), exist_ok=True)
        try:
            with open(p.toUri().getPath(), "x", encoding="utf-8") as f:
                f.write(text)
        except FileExistsError:
            return False
        return True
    try:
        stream = fs.create(p, False)
    except Py4JJavaError as e:
        if fs.exists(p):
            return False
        raise e
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def _commits(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the commits of a table, newest first."""
    folder, fs = _path(spark, f"{path.rstrip('/')}/{COMMITS}")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the newest complete version of the table or feed at `path`.

    A commit that a crash left empty counts for nothing. A path without
    commits is a plain table.
    """
    for number in _commits(spark, path):
        p, fs = _path(spark, f"{path.rstrip('/')}/{COMMITS}/{number:012d}")
        stream = fs.open(p)
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if name.endswith("\n"):
            return f"{path.rstrip('/')}/{VERSIONS}/{name.strip()}"
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The current version of the table or feed at `path`."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(current_folder(spark, path))


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the table or feed at `path` by what `write(folder)` writes.

    Each version has a folder of its own. The last step creates a small
    commit file that names it; until then, and after a crash, readers get the
    version before. Old versions stay for those who still read them, until
    whoever owns the retention removes them.
    """
    version = uuid.uuid4().hex
    write(f"{path.rstrip('/')}/{VERSIONS}/{version}")
    number = next(iter(_commits(spark, path)), 0) + 1
    while not _create_file(spark, f"{path.rstrip('/')}/{COMMITS}/{number:012d}", f"{version}\n"):
        number += 1


def replace_tables(df: DataFrame, column: str, folder: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> dict[str, int]:
    """Replace the table or feed `name` of every `column` value of `df`, in `folder/<column>=<value>/`, with one write.

    Returns the number of rows by value. A value without rows keeps the table that it has.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/{STAGING}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(column, *partition_by).option("ignoreNullFields", False).format(fmt).save(staging)
    found = partition_values(spark, staging, column)
    if not found:
        return {}
    written = spark.read.text(staging) if fmt == "json" else spark.read.schema(df.schema).format(fmt).load(staging)
    rows = {str(r[0]): r[1] for r in written.groupBy(column).count().collect()}
    for value in found:
        replace_table(spark, f"{partition_path(folder, column, value)}/{name}", partial(_rename, spark, partition_path(staging, column, value)))
    _delete_own(spark, staging)
    return rows


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table as a whole; read it with `read_table`."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    replace_table(df.sparkSession, path, (writer.partitionBy(*partition_by) if partition_by else writer).parquet)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite those partitions of a plain Parquet table that are present in `df`."""
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_json_feed(df: DataFrame, path: str) -> None:
    """Replace a feed: UTF-8 JSON Lines, null fields kept, non-ASCII text as is."""
    replace_table(df.sparkSession, path, df.write.option("ignoreNullFields", False).json)


def publish_if_valid(records: DataFrame, path: str, validate) -> bool:
    """Write the feed only when `validate(records)` finds no violation.

    The records are persisted so the published rows are the checked rows;
    with any violation nothing is written and the previous feed stays.
    """
    records = records.persist()
    try:
        if not validate(records).isEmpty():
            return False
        write_json_feed(records, path)
        return True
    finally:
        records.unpersist()
