"""DuckDB reference SQL for the updates of the stock feed (used by the tests)."""

from stockflow.plans.reports_sql import REPORT_CTES

STOCK_FEED_CHANGES_SQL = REPORT_CTES + """
, feed_codes AS (
  SELECT codigo FROM line_report UNION SELECT codigo FROM master WHERE codigo IN (SELECT codigo FROM special_codes)
),
steps AS (
  SELECT report_id, lag(report_id) OVER (ORDER BY captured_at, report_id) AS before_id,
         row_number() OVER (ORDER BY captured_at, report_id) AS n
  FROM reports
),
listed AS (SELECT DISTINCT report_id, almacen FROM warehouse_stock),
compared AS (
  SELECT report_id, before_id, almacen FROM steps JOIN listed USING (report_id)
  UNION
  SELECT s.report_id, s.before_id, l.almacen FROM steps s JOIN listed l ON l.report_id = s.before_id
),
judged AS (
  SELECT c.report_id, f.codigo, c.almacen,
         a.report_id IS NULL OR b.report_id IS NULL
         OR coalesce(trunc(x.stock_total), 0) <> coalesce(trunc(y.stock_total), 0)
         OR coalesce(trunc(x.disponible), 0) <> coalesce(trunc(y.disponible), 0) AS differs
  FROM compared c CROSS JOIN feed_codes f
  LEFT JOIN listed a ON a.report_id = c.report_id AND a.almacen = c.almacen
  LEFT JOIN listed b ON b.report_id = c.before_id AND b.almacen = c.almacen
  LEFT JOIN warehouse_stock x ON x.report_id = c.report_id AND x.almacen = c.almacen AND x.codigo = f.codigo
  LEFT JOIN warehouse_stock y ON y.report_id = c.before_id AND y.almacen = c.almacen AND y.codigo = f.codigo
),
counted AS (
  SELECT s.report_id, s.n, f.codigo, count(*) FILTER (j.differs) AS almacenes_cambiados
  FROM steps s CROSS JOIN feed_codes f LEFT JOIN judged j ON j.report_id = s.report_id AND j.codigo = f.codigo
  GROUP BY s.report_id, s.n, f.codigo
)
SELECT c.report_id, c.codigo, coalesce(r.stock_referencial, 0) AS stock_referencial, c.almacenes_cambiados
FROM counted c LEFT JOIN reference_stock r USING (report_id, codigo)
WHERE c.almacenes_cambiados > 0 OR c.n = 1"""
