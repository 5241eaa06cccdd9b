"""DuckDB reference SQL for the cells of the report spreadsheets (used by the tests)."""

from stockflow.plans.reports_sql import REPORT_CTES

SPECIALS_HISTORY_WORKBOOKS_SQL = REPORT_CTES + """
, specials AS (
  SELECT row_number() OVER (ORDER BY s.src_row) AS fila, s.codigo, s.motivo, c.nombre, c.codigo IS NOT NULL AS known,
         coalesce(c.u_por_caja, 0) AS u, coalesce(c.stock_ayer, 0) AS ayer,
         coalesce(c.stock_hace_una_semana, 0) AS semana, coalesce(c.stock_referencial, 0) AS hoy
  FROM catalog s LEFT JOIN consolidated c USING (codigo) WHERE s.source = 'special'
),
shown AS (
  SELECT almacen, row_number() OVER (ORDER BY almacen) AS n, count(*) OVER () AS total
  FROM (SELECT almacen FROM live_stock UNION SELECT 'VES')
),
general_series AS (SELECT * FROM series SEMI JOIN general_codes USING (codigo)),
dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, count(*) OVER () AS total
  FROM (SELECT DISTINCT snapshot_date FROM general_series)
),
products AS (
  SELECT codigo, m.nombre, row_number() OVER (ORDER BY codigo) AS fila
  FROM (SELECT DISTINCT codigo FROM general_series) LEFT JOIN master m USING (codigo)
),
figures AS (
  SELECT p.fila, d.n, d.total, d.snapshot_date, coalesce(s.stock, 0) AS stock
  FROM products p CROSS JOIN dates d LEFT JOIN general_series s ON s.codigo = p.codigo AND s.snapshot_date = d.snapshot_date
),
trends AS (
  SELECT fila, any_value(total) AS total, max(stock) FILTER (n = total) AS latest, max(stock) FILTER (n = total - 6) AS base
  FROM figures GROUP BY fila
)
SELECT 'Especiales' AS hoja, fila, 1 AS columna, 'codigo' AS encabezado, codigo AS texto, NULL::DOUBLE AS numero FROM specials
UNION ALL SELECT 'Especiales', fila, 2, 'nombre', nullif(nombre, ''), NULL FROM specials
UNION ALL SELECT 'Especiales', fila, 3, 'u_por_caja', NULL, u FROM specials
UNION ALL SELECT 'Especiales', fila, 4, 'stock_ayer', NULL, ayer FROM specials
UNION ALL SELECT 'Especiales', fila, 5, 'stock_hace_una_semana', NULL, semana FROM specials
UNION ALL SELECT 'Especiales', fila, 6, 'motivo', nullif(motivo, ''), NULL FROM specials
UNION ALL SELECT 'Especiales', fila, 6 + n, almacen || '_disponible', NULL, CASE WHEN known THEN coalesce(trunc(l.disponible), 0) ELSE 0 END
  FROM specials s CROSS JOIN shown w LEFT JOIN live_stock l USING (codigo, almacen)
UNION ALL SELECT 'Especiales', fila, 7 + (SELECT max(total) FROM shown), 'Diferencia_Hoy_Ayer', NULL, hoy - ayer FROM specials
UNION ALL SELECT 'Historico VES', fila, 1, 'codigo', codigo, NULL FROM products
UNION ALL SELECT 'Historico VES', fila, 2, 'nombre', nullif(nombre, ''), NULL FROM products
UNION ALL SELECT 'Historico VES', fila, 2 + n, CAST(snapshot_date AS VARCHAR), NULL, stock FROM figures
UNION ALL SELECT 'Historico VES', fila, 3 + total, 'Tendencia',
  CASE WHEN total < 7 THEN '➖ Sin Datos Históricos (menos de 7 días)' WHEN latest > base THEN '📈 Aumento'
       WHEN latest < base THEN '📉 Disminución' ELSE '↔️ Se Mantiene' END, NULL FROM trends"""


LINE_REPORT_WORKBOOK_SQL = REPORT_CTES + """
SELECT linea, orden_reporte AS fila, 1 AS columna, 'Orden' AS encabezado, NULL::VARCHAR AS texto, orden_reporte::DOUBLE AS numero FROM line_report
UNION ALL SELECT linea, orden_reporte, 2, 'Código', codigo, NULL FROM line_report
UNION ALL SELECT linea, orden_reporte, 3, 'EAN', nullif(ean, ''), NULL FROM line_report
UNION ALL SELECT linea, orden_reporte, 4, 'Nombre', nullif(nombre, ''), NULL FROM line_report
UNION ALL SELECT linea, orden_reporte, 5, 'U. x Caja', NULL, u_por_caja FROM line_report
UNION ALL SELECT linea, orden_reporte, 6, 'Stock VES', NULL, stock_referencial FROM line_report"""
