"""DuckDB reference SQL for the change operators (used by the tests)."""

from stockflow.functions.sql_rules import STOCK_LINES_CTE, with_ctes
from stockflow.operators.consolidate_sql import CONSOLIDATED_CTES

INTRADAY_CHANGES_SQL = with_ctes(STOCK_LINES_CTE) + """
, days AS (
  SELECT fecha, arg_min(report_id, (captured_at, report_id)) AS f, arg_max(report_id, (captured_at, report_id)) AS l
  FROM reports GROUP BY fecha HAVING count(*) >= 2
),
p AS (
  SELECT d.fecha, r.codigo, max(CASE WHEN r.report_id = d.f THEN r.stock_referencial END) AS primero,
         max(CASE WHEN r.report_id = d.l THEN r.stock_referencial END) AS ultimo
  FROM days d JOIN reference_stock r ON r.report_id IN (d.f, d.l) GROUP BY d.fecha, r.codigo
)
SELECT fecha, codigo, coalesce(primero, 0) AS primero, coalesce(ultimo, 0) AS ultimo,
       coalesce(ultimo, 0) - coalesce(primero, 0) AS cambio FROM p"""

REPORT_TO_REPORT_CHANGES_SQL = with_ctes(STOCK_LINES_CTE) + """
, o AS (SELECT report_id, lag(report_id) OVER (ORDER BY captured_at, report_id) AS prev FROM reports)
SELECT r.report_id, r.codigo, r.stock_referencial, coalesce(p.stock_referencial, 0) AS anterior,
       r.stock_referencial - coalesce(p.stock_referencial, 0) AS cambio
FROM reference_stock r JOIN o ON o.report_id = r.report_id AND o.prev IS NOT NULL
LEFT JOIN reference_stock p ON p.report_id = o.prev AND p.codigo = r.codigo"""

DAILY_DELTA_ALL_SQL = CONSOLIDATED_CTES + """
SELECT codigo, stock_referencial AS hoy, stock_ayer AS ayer, stock_referencial - stock_ayer AS diferencia FROM consolidated"""

CHANGES_SINCE_PREVIOUS_RUN_SQL = CONSOLIDATED_CTES + """
SELECT codigo, stock_antes, stock_referencial, stock_referencial - stock_antes AS cambio,
       codigo IN (SELECT codigo FROM previous) AS en_corrida_anterior
FROM consolidated WHERE stock_referencial <> stock_antes"""

TOP_MOVERS_SQL = CONSOLIDATED_CTES + """
SELECT row_number() OVER (ORDER BY abs(stock_referencial - stock_hace_una_semana) DESC, codigo) AS puesto,
       codigo, stock_referencial, stock_hace_una_semana, stock_referencial - stock_hace_una_semana AS cambio
FROM consolidated ORDER BY puesto LIMIT 20"""

WAREHOUSE_STOCK_PERIODS_SQL = with_ctes(STOCK_LINES_CTE) + """
, calendar AS (
  SELECT max(report_id) AS report_id, captured_at, row_number() OVER (ORDER BY captured_at) AS n,
         lead(captured_at) OVER (ORDER BY captured_at) AS next_at
  FROM reports GROUP BY captured_at
),
listed AS (
  SELECT s.codigo, s.almacen, s.stock_total, s.predespacho, s.disponible, c.captured_at, c.n, c.next_at,
         c.n - row_number() OVER (PARTITION BY s.codigo, s.almacen, s.stock_total, s.predespacho, s.disponible ORDER BY c.n) AS run
  FROM warehouse_stock s JOIN calendar c USING (report_id)
)
SELECT codigo, almacen, min(captured_at) AS desde, arg_max_null(next_at, n) AS hasta, stock_total, predespacho, disponible, count(*) AS reportes
FROM listed GROUP BY codigo, almacen, stock_total, predespacho, disponible, run"""
