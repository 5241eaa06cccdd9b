"""DuckDB reference SQL for the reports and feeds (used by the tests)."""

from stockflow.functions.sql_rules import LINES_CTE, STOCK_LINES_CTE, with_ctes
from stockflow.operators.consolidate_sql import CONSOLIDATED_CTES

REPORT_CTES = CONSOLIDATED_CTES.rstrip("\n") + "," + LINES_CTE.strip("\n") + """,
line_report AS (
  SELECT c.linea, row_number() OVER (PARTITION BY c.linea ORDER BY c.orden, c.codigo) AS orden_reporte,
         c.codigo, c.ean, c.nombre, c.u_por_caja, c.stock_referencial, c.stock_ayer
  FROM consolidated c JOIN active_lines a ON a.linea = c.linea
  WHERE c.codigo IN (SELECT codigo FROM general_codes)
),
search_feed AS (
  SELECT codigo, coalesce(nombre, '') AS nombre, ean, ean_14, u_por_caja, stock_referencial,
         coalesce(linea, '') AS linea,
         array_to_string(list_sort(list_distinct(list_filter(list_concat(
             regexp_split_to_array(lower(coalesce(nombre, '')), '[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+'),
             [lower(codigo), lower(ean), lower(ean_14)]), lambda t: t <> ''))), ' ') AS keywords,
         precio, can_kg_um
  FROM consolidated WHERE linea IN (SELECT linea FROM active_lines)
)
"""

LINE_REPORT_SQL = REPORT_CTES + """
SELECT linea, orden_reporte, codigo, ean, nombre, u_por_caja, stock_referencial FROM line_report"""

STOCK_OUT_REPORT_SQL = REPORT_CTES + """
SELECT linea, orden_reporte, codigo, nombre, stock_referencial, stock_ayer FROM line_report WHERE stock_referencial <= 0"""

SPECIALS_REPORT_SQL = REPORT_CTES + """
SELECT s.src_row, s.codigo, c.nombre, coalesce(c.u_por_caja, 0) AS u_por_caja, coalesce(c.stock_ayer, 0) AS stock_ayer,
       coalesce(c.stock_hace_una_semana, 0) AS stock_hace_una_semana, s.motivo,
       coalesce(c.stock_referencial, 0) AS VES_disponible,
       coalesce(c.stock_referencial, 0) - coalesce(c.stock_ayer, 0) AS Diferencia_Hoy_Ayer
FROM catalog s LEFT JOIN consolidated c USING (codigo) WHERE s.source = 'special'"""

SEARCH_FEED_SQL = REPORT_CTES + "SELECT * FROM search_feed"

KEYWORD_INDEX_SQL = REPORT_CTES + """
SELECT token, list_sort(list(DISTINCT codigo)) AS codigos, count(DISTINCT codigo) AS n_codigos
FROM (SELECT unnest(string_split(keywords, ' ')) AS token, codigo FROM search_feed) WHERE token <> ''
GROUP BY token"""

COLUMN_WIDTHS_SQL = REPORT_CTES + """
SELECT linea, 'Orden' AS label, greatest(max(length(CAST(orden_reporte AS VARCHAR))), 5) + 2 AS ancho FROM line_report GROUP BY linea
UNION ALL SELECT linea, 'Código', greatest(coalesce(max(length(codigo)), 0), 6) + 2 FROM line_report GROUP BY linea
UNION ALL SELECT linea, 'EAN', greatest(coalesce(max(length(ean)), 0), 3) + 2 FROM line_report GROUP BY linea
UNION ALL SELECT linea, 'Nombre', 50 FROM line_report GROUP BY linea
UNION ALL SELECT linea, 'U. x Caja', greatest(max(length(CAST(u_por_caja AS VARCHAR))), 9) + 2 FROM line_report GROUP BY linea
UNION ALL SELECT linea, 'Stock VES', greatest(max(length(CAST(stock_referencial AS VARCHAR))), 9) + 2 FROM line_report GROUP BY linea"""

SHEET_NAMES_SQL = with_ctes(LINES_CTE) + """
SELECT linea, substr(translate(linea, '\\/?*[]:', '_______'), 1, 31) AS sheet,
       'Reporte_' || translate(linea, ' \\/?*[]:', '________') AS tabla
FROM active_lines"""

LINE_SUMMARY_SQL = REPORT_CTES + """
SELECT linea, count(*) AS productos, count(*) FILTER (WHERE stock_referencial > 0) AS con_stock,
       sum(stock_referencial) AS stock_total, count(*) FILTER (WHERE codigo IN (SELECT codigo FROM general_codes)) AS generales
FROM consolidated GROUP BY linea"""

UNREPORTED_GENERAL_CODES_SQL = REPORT_CTES + """
SELECT g.codigo, m.linea,
       CASE WHEN m.codigo IS NULL THEN 'not_in_master'
            WHEN coalesce(m.linea, '') = '' THEN 'no_line'
            ELSE 'line_not_active' END AS motivo_exclusion
FROM general_codes g LEFT JOIN master m USING (codigo)
WHERE m.codigo IS NULL OR coalesce(m.linea, '') = '' OR m.linea NOT IN (SELECT linea FROM active_lines)"""

STOCK_FEED_SQL = REPORT_CTES + """
, feed_codes AS (
  SELECT codigo FROM line_report UNION SELECT codigo FROM consolidated WHERE codigo IN (SELECT codigo FROM special_codes)
),
wh AS (SELECT DISTINCT almacen FROM live_stock)
SELECT c.codigo, coalesce(c.nombre, '') AS nombre, coalesce(c.linea, '') AS linea, c.ean, c.ean_14, c.precio, c.can_kg_um,
       c.u_por_caja, c.stock_referencial, wh.almacen,
       coalesce(CAST(trunc(s.stock_total) AS BIGINT), 0) AS total, coalesce(CAST(trunc(s.disponible) AS BIGINT), 0) AS disponible
FROM consolidated c JOIN feed_codes f USING (codigo) CROSS JOIN wh
LEFT JOIN live_stock s ON s.codigo = c.codigo AND s.almacen = wh.almacen"""

