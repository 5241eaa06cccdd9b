"""DuckDB reference SQL for the per-report stock operators (used by the tests)."""

from stockflow.functions.sql_rules import STOCK_LINES_CTE, live_report_cte, with_ctes

RUN_DATE = "2024-03-01"

WAREHOUSE_STOCK_SQL = with_ctes(STOCK_LINES_CTE) + "SELECT * FROM warehouse_stock"

REFERENCE_STOCK_SQL = with_ctes(STOCK_LINES_CTE) + "SELECT report_id, codigo, stock_referencial FROM reference_stock"

_WIDE = ["VES", "NORTE", "SUR", "CENTRAL", "ALM_01"]
WAREHOUSE_STOCK_WIDE_SQL = with_ctes(STOCK_LINES_CTE, live_report_cte(RUN_DATE)) + "SELECT codigo, " + ", ".join(
    f"coalesce(max(CASE WHEN almacen = '{w}' THEN {m} END), 0.0) AS {w}_{m}"
    for w in _WIDE
    for m in ("disponible", "predespacho", "stock_total")
) + """,
  coalesce(CAST(trunc(max(CASE WHEN almacen = 'VES' THEN disponible END)) AS BIGINT), 0) AS stock_referencial
FROM live_stock GROUP BY codigo"""

WAREHOUSE_LIST_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, almacen,
       row_number() OVER (PARTITION BY report_id ORDER BY almacen COLLATE C) AS posicion,
       count(*) OVER (PARTITION BY report_id, lower(almacen)) > 1 AS conflicto
FROM (SELECT DISTINCT report_id, almacen FROM warehouse_stock)"""

WAREHOUSE_COVERAGE_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, almacen, count(*) AS productos, count(*) FILTER (WHERE disponible > 0) AS con_disponible,
       sum(stock_total) AS stock_total, sum(predespacho) AS predespacho, sum(disponible) AS disponible
FROM warehouse_stock GROUP BY ALL"""

MISSING_REFERENCE_WAREHOUSE_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, codigo, count(*) AS almacenes, sum(disponible) AS disponible_otros
FROM warehouse_stock GROUP BY ALL HAVING count(*) FILTER (WHERE almacen = 'VES') = 0"""

NEGATIVE_STOCK_LINES_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, codigo, almacen, stock_total, predespacho, disponible,
       CASE WHEN disponible < 0 AND predespacho > stock_total THEN 'both'
            WHEN disponible < 0 THEN 'negative_available' ELSE 'over_reserved' END AS problem
FROM warehouse_stock WHERE disponible < 0 OR predespacho > stock_total"""
