"""DuckDB reference SQL for the master, catalog and line readers (used by the tests)."""

from stockflow.functions.sql_rules import CATALOG_CTE, LINES_CTE, MASTER_CTE, with_ctes

PRODUCT_MASTER_CLEAN_SQL = with_ctes(MASTER_CTE) + "SELECT * FROM master"

MERGED_CATALOG_SQL = with_ctes(CATALOG_CTE) + "SELECT * FROM catalog"

ACTIVE_LINES_SQL = with_ctes(LINES_CTE) + "SELECT * FROM active_lines"
