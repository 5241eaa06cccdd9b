"""DuckDB reference SQL for the consolidated table (used by the tests)."""

from stockflow.functions.sql_rules import (
    CATALOG_CTE,
    HISTORY_CTE,
    MASTER_CTE,
    STOCK_LINES_CTE,
    consolidated_cte,
    live_report_cte,
    with_ctes,
)

RUN_DATE = "2024-03-01"

CONSOLIDATED_CTES = with_ctes(
    STOCK_LINES_CTE, live_report_cte(RUN_DATE), MASTER_CTE, CATALOG_CTE, HISTORY_CTE, consolidated_cte(RUN_DATE)
)

CONSOLIDATE_STOCK_SQL = CONSOLIDATED_CTES + "SELECT * FROM consolidated"
