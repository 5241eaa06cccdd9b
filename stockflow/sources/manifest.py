"""Listing of stored files: name, size, readable size, update time, checksum."""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.files import located
from stockflow.functions.naming import format_size

BLOCK_BYTES = 1 << 20
LISTING_SCHEMA = "path string, name string, size bigint, actualizado timestamp"


def _filesystem(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store, store.makeQualified(p)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, name, size, actualizado) of every file under `folder`, recursively.

    The listing is file-system metadata. Job markers, hidden and empty files
    are files like any other; checksum files that the file system keeps for
    itself (`.name.crc`) aren't listed.
    """
    store, root = _filesystem(spark, folder)
    prefix = root.toString().rstrip("/") + "/"
    rows = []
    if store.exists(root):
        files = store.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            path = status.getPath().toString()
            name = path[len(prefix):] if path.startswith(prefix) else status.getPath().getName()
            updated = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
            rows.append((path, name, int(status.getLen()), updated))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = []
        for path in batch.column("path").to_pylist():
            store, source = located(path)
            total = hashlib.md5()
            with store.open_input_stream(source, compression=None) as stream:
                while block := stream.read(BLOCK_BYTES):
                    total.update(block)
            sums.append(total.hexdigest())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.string())], [*batch.schema.names, "md5"])


def file_manifest(spark: SparkSession, folder: str, checksums: bool = True) -> DataFrame:
    """One row per stored file under `folder`: name, size, readable size, time, MD5.

    Tasks read the files block by block, so no content reaches the driver and
    a file may be larger than memory. Without `checksums`, md5 is null.
    """
    listing = list_files(spark, folder)
    if checksums:
        listing = listing.repartition("path").mapInArrow(_checksums, f"{LISTING_SCHEMA}, md5 string")
    else:
        listing = listing.withColumn("md5", F.lit(None).cast("string"))
    return listing.select("name", "size", format_size("size").alias("tamano"), "actualizado", "md5")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
