"""DuckDB reference SQL for the history operators (used by the tests)."""

from stockflow.functions.sql_rules import CATALOG_CTE, HISTORY_CTE, MASTER_CTE, with_ctes

_TREND = """
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS rk FROM (SELECT DISTINCT snapshot_date FROM s)),
ends AS (SELECT (SELECT snapshot_date FROM cal WHERE rk = 1) AS last_d, (SELECT snapshot_date FROM cal WHERE rk = 7) AS base_d),
t AS (
  SELECT codigo, last_d AS fecha_ultima, base_d AS fecha_base,
         coalesce(max(stock) FILTER (WHERE snapshot_date = last_d), 0.0) AS stock_ultimo,
         CASE WHEN base_d IS NOT NULL THEN coalesce(max(stock) FILTER (WHERE snapshot_date = base_d), 0.0) END AS stock_base
  FROM s, ends GROUP BY codigo, last_d, base_d
),
trend AS (
  SELECT *, CASE WHEN fecha_base IS NULL THEN '➖ Sin Datos Históricos (menos de 7 días)'
                 WHEN stock_ultimo > stock_base THEN '📈 Aumento'
                 WHEN stock_ultimo < stock_base THEN '📉 Disminución'
                 ELSE '↔️ Se Mantiene' END AS tendencia
  FROM t
)"""

STOCK_TREND_SQL = with_ctes(HISTORY_CTE, "s AS (SELECT * FROM series)", _TREND) + "SELECT * FROM trend"

ROLLING_TREND_SQL = with_ctes(HISTORY_CTE, "s AS (SELECT * FROM series)", _TREND) + """
SELECT t.*, h.* EXCLUDE (codigo) FROM trend t JOIN (
  SELECT codigo, max(snapshot_date) FILTER (stock > 0) AS ultima_con_stock,
         date_diff('day', max(snapshot_date) FILTER (stock > 0), (SELECT max(snapshot_date) FROM series)) AS dias,
         CASE WHEN count(*) > 1 THEN regr_slope(stock, date_diff('day', DATE '2024-01-01', snapshot_date)) END AS pendiente
  FROM series GROUP BY codigo) h USING (codigo)"""

HISTORY_REPORT_SQL = with_ctes(
    HISTORY_CTE, MASTER_CTE, CATALOG_CTE,
    "s AS (SELECT * FROM series WHERE codigo IN (SELECT codigo FROM general_codes))", _TREND,
) + """
SELECT t.codigo, m.nombre, fecha_ultima, fecha_base, stock_ultimo, stock_base, tendencia
FROM trend t LEFT JOIN master m USING (codigo)"""

_CAL = "cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx FROM (SELECT DISTINCT snapshot_date FROM series))"

STOCKOUT_STREAKS_SQL = with_ctes(HISTORY_CTE, _CAL) + """
SELECT codigo, min(snapshot_date) AS inicio, max(snapshot_date) AS fin, count(*) AS fechas
FROM (SELECT codigo, snapshot_date, idx - row_number() OVER (PARTITION BY codigo ORDER BY idx) AS g
      FROM series JOIN cal USING (snapshot_date) WHERE stock <= 0)
GROUP BY codigo, g"""

DAYS_SINCE_LAST_STOCK_SQL = with_ctes(HISTORY_CTE) + """
SELECT codigo, max(snapshot_date) FILTER (WHERE stock > 0) AS ultima_con_stock,
       (SELECT max(snapshot_date) FROM series) AS ultima_fecha,
       CAST(date_diff('day', max(snapshot_date) FILTER (WHERE stock > 0), (SELECT max(snapshot_date) FROM series)) AS BIGINT) AS dias
FROM series GROUP BY codigo"""

HISTORY_GAPS_SQL = with_ctes(HISTORY_CTE) + """
SELECT r.codigo, c.snapshot_date
FROM (SELECT codigo, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM series GROUP BY codigo) r
JOIN (SELECT DISTINCT snapshot_date FROM series) c ON c.snapshot_date BETWEEN r.lo AND r.hi
WHERE NOT EXISTS (SELECT 1 FROM series s WHERE s.codigo = r.codigo AND s.snapshot_date = c.snapshot_date)"""

STOCK_TREND_SLOPE_SQL = with_ctes(HISTORY_CTE) + """
SELECT codigo, count(*) AS puntos,
       regr_slope(stock, CAST(date_diff('day', DATE '2024-01-01', snapshot_date) AS DOUBLE)) AS pendiente,
       avg(stock) AS media
FROM series GROUP BY codigo HAVING count(*) >= 2"""
