"""Landed input tables.

Each raw input is a Parquet dataset named after the table inside one folder.
Every cell is text as it landed; the readers below select only the columns a
job uses so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCK_REPORT_ROWS = "stock_report_rows"
PRODUCT_MASTER = "product_master"
GENERAL_CATALOG = "general_catalog"
SPECIAL_CATALOG = "special_catalog"
PRODUCT_LINES = "product_lines"
SNAPSHOT_ENTRIES = "snapshot_entries"
PREVIOUS_STOCK = "previous_stock"

TABLES = (
    STOCK_REPORT_ROWS,
    PRODUCT_MASTER,
    GENERAL_CATALOG,
    SPECIAL_CATALOG,
    PRODUCT_LINES,
    SNAPSHOT_ENTRIES,
    PREVIOUS_STOCK,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from `folder`."""
    return spark.read.parquet(table_path(folder, name))


class Inputs:
    """The landed tables of one folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replaced(self, name: str, table: DataFrame) -> Inputs:
        """The same tables with another one under `name`."""
        other = Inputs(self.spark, self.folder)
        other._cache = {**self._cache, name: table}
        return other

    @property
    def stock_rows(self) -> DataFrame:
        return self[STOCK_REPORT_ROWS]

    @property
    def master(self) -> DataFrame:
        return self[PRODUCT_MASTER]

    @property
    def general(self) -> DataFrame:
        return self[GENERAL_CATALOG]

    @property
    def special(self) -> DataFrame:
        return self[SPECIAL_CATALOG]

    @property
    def lines(self) -> DataFrame:
        return self[PRODUCT_LINES]

    @property
    def snapshot_entries(self) -> DataFrame:
        return self[SNAPSHOT_ENTRIES]

    @property
    def previous(self) -> DataFrame:
        return self[PREVIOUS_STOCK]
