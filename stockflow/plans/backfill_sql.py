"""DuckDB reference SQL for the backfills and the day's snapshot (used by the tests)."""

from stockflow.functions.sql_rules import CATALOG_CTE, HISTORY_CTE, MASTER_CTE, STOCK_LINES_CTE, live_report_cte, with_ctes

_DAYS = """
days AS (
  SELECT fecha, arg_min(report_id, (captured_at, report_id)) AS first_id,
         arg_max(report_id, (captured_at, report_id)) AS live_id
  FROM reports GROUP BY fecha
),
rebuilt AS (
  SELECT d.fecha AS snapshot_date, m.codigo, coalesce(r.stock_referencial, 0) AS stock, d.first_id AS report_id
  FROM days d CROSS JOIN master m
  LEFT JOIN reference_stock r ON r.report_id = d.first_id AND r.codigo = m.codigo
)"""

BACKFILL_SNAPSHOTS_SQL = with_ctes(STOCK_LINES_CTE, MASTER_CTE, _DAYS) + "SELECT * FROM rebuilt"

CONSOLIDATE_BACKFILL_SQL = with_ctes(STOCK_LINES_CTE, MASTER_CTE, HISTORY_CTE, _DAYS) + """
, hist AS (
  SELECT snapshot_date, codigo, CAST(trunc(stock) AS BIGINT) AS stock FROM series
  UNION ALL
  SELECT snapshot_date, codigo, stock FROM rebuilt
  WHERE snapshot_date NOT IN (SELECT DISTINCT snapshot_date FROM series)
)
SELECT d.fecha AS as_of, m.codigo, coalesce(r.stock_referencial, 0) AS stock_referencial,
       coalesce(y.stock, 0) AS stock_ayer, coalesce(w.stock, 0) AS stock_hace_una_semana
FROM days d CROSS JOIN master m
LEFT JOIN reference_stock r ON r.report_id = d.live_id AND r.codigo = m.codigo
LEFT JOIN hist y ON y.snapshot_date = d.fecha - INTERVAL 1 DAY AND y.codigo = m.codigo
LEFT JOIN hist w ON w.snapshot_date = d.fecha - INTERVAL 7 DAY AND w.codigo = m.codigo"""

WRITE_DAILY_SNAPSHOT_SQL = with_ctes(
    STOCK_LINES_CTE, MASTER_CTE, live_report_cte("2024-03-01", latest=False, name="first")
) + """
SELECT DATE '2024-03-01' AS snapshot_date, m.codigo, coalesce(r.stock_referencial, 0) AS stock
FROM master m LEFT JOIN first_reference r USING (codigo)"""

STOCK_COVER_SQL = with_ctes(STOCK_LINES_CTE, MASTER_CTE, HISTORY_CTE, _DAYS) + """
, hist AS (
  SELECT snapshot_date, codigo, CAST(trunc(stock) AS BIGINT) AS stock FROM series SEMI JOIN master USING (codigo)
  UNION ALL
  SELECT snapshot_date, codigo, stock FROM rebuilt
  WHERE snapshot_date NOT IN (SELECT snapshot_date FROM series)
),
steps AS (SELECT *, stock - lag(stock) OVER (PARTITION BY codigo ORDER BY snapshot_date) AS step FROM hist),
totals AS (
  SELECT codigo, min(snapshot_date) AS primera_fecha, max(snapshot_date) AS ultima_fecha, arg_max(stock, snapshot_date) AS stock,
         CAST(coalesce(sum(step) FILTER (step > 0), 0) AS BIGINT) AS entradas,
         CAST(coalesce(-sum(step) FILTER (step < 0), 0) AS BIGINT) AS salidas
  FROM steps GROUP BY codigo
),
paced AS (SELECT *, salidas / nullif(ultima_fecha - primera_fecha, 0) AS salida_diaria FROM totals)
SELECT *, greatest(stock, 0) / nullif(salida_diaria, 0) AS dias_cobertura FROM paced"""

CATCH_UP_RUNS_SQL = with_ctes(STOCK_LINES_CTE, MASTER_CTE, CATALOG_CTE, HISTORY_CTE, _DAYS) + """
, store AS (
  SELECT snapshot_date, codigo, CAST(trunc(stock) AS BIGINT) AS stock FROM series
  UNION ALL
  SELECT d.fecha, m.codigo, coalesce(r.stock_referencial, 0)
  FROM days d CROSS JOIN master m
  LEFT JOIN reference_stock r ON r.report_id = d.live_id AND r.codigo = m.codigo
  WHERE d.fecha NOT IN (SELECT DISTINCT snapshot_date FROM series)
),
known AS (
  SELECT d.fecha, m.codigo, m.nombre, coalesce(c.u_por_caja, 1) AS u_por_caja, coalesce(r.stock_referencial, 0) AS ves,
         coalesce(y.stock, 0) AS ayer, coalesce(w.stock, 0) AS semana
  FROM days d CROSS JOIN master m
  LEFT JOIN catalog_first c USING (codigo)
  LEFT JOIN reference_stock r ON r.report_id = d.live_id AND r.codigo = m.codigo
  LEFT JOIN store y ON y.snapshot_date = d.fecha - INTERVAL 1 DAY AND y.codigo = m.codigo
  LEFT JOIN store w ON w.snapshot_date = d.fecha - INTERVAL 7 DAY AND w.codigo = m.codigo
)
SELECT d.fecha AS as_of, s.src_row, s.codigo, k.nombre, coalesce(k.u_por_caja, 0) AS u_por_caja, coalesce(k.ayer, 0) AS stock_ayer,
       coalesce(k.semana, 0) AS stock_hace_una_semana, s.motivo, coalesce(k.ves, 0) AS VES_disponible,
       coalesce(k.ves - k.ayer, 0) AS Diferencia_Hoy_Ayer
FROM days d CROSS JOIN catalog s LEFT JOIN known k ON k.fecha = d.fecha AND k.codigo = s.codigo
WHERE s.source = 'special'"""

ABC_CLASSES_SQL = STOCK_COVER_SQL.replace("SELECT *, greatest(stock, 0)", ", cover AS (SELECT *, greatest(stock, 0)") + """),
valued AS (SELECT codigo, salidas * greatest(coalesce(precio, 0), 0) AS valor FROM cover JOIN master USING (codigo)),
ranked AS (
  SELECT codigo, valor, row_number() OVER w AS puesto, sum(valor) OVER w AS hasta, sum(valor) OVER () AS total
  FROM valued WINDOW w AS (ORDER BY valor DESC, codigo ROWS UNBOUNDED PRECEDING)
)
SELECT codigo, puesto, valor, hasta / nullif(total, 0) AS acumulado,
       CASE WHEN valor = 0 THEN 'C' WHEN (hasta - valor) / total < 0.8 THEN 'A' WHEN (hasta - valor) / total < 0.95 THEN 'B' ELSE 'C' END AS clase
FROM ranked"""
