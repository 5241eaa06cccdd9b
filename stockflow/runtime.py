"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Rows that one task aggregates by key in little memory.
ROWS_PER_TASK = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset: a fresh temporary folder
    is then used. On a cluster every executor would write to its own disk, so
    a missing setting is an error there.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session has no local context; its server owns checkpoints.
        return spark.conf.get("spark.checkpoint.dir", "")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stockflow-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table that is read has known sizes, so joins with
    small ones are planned as broadcasts, and only the needed columns are read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Place the `rows` rows of `df` by `keys`, about ROWS_PER_TASK in each task.

    The number of tasks is set, since Spark would otherwise join partitions until
    there is one for each core, and a task's memory would grow with the table.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared checkpoint folder and truncate its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
