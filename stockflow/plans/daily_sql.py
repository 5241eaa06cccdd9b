"""DuckDB reference SQL for the daily job's stage counts and output summary (used by the tests)."""

from stockflow.functions.sql_rules import LINES_CTE
from stockflow.operators.consolidate_sql import CONSOLIDATED_CTES
from stockflow.plans.reports_sql import REPORT_CTES

STAGE_COUNTS_SQL = CONSOLIDATED_CTES.rstrip("\n") + "," + LINES_CTE.strip("\n") + """
, live_raw AS (
  SELECT DISTINCT * FROM stock_report_rows WHERE report_id IN (SELECT report_id FROM live_id)
)
SELECT 'stock_lines' AS stage, count(*) AS rows FROM live_raw
UNION ALL SELECT 'stock_kept', count(*) FROM long WHERE report_id IN (SELECT report_id FROM live_id)
UNION ALL SELECT 'stock_products', count(*) FROM live_reference
UNION ALL SELECT 'master', count(*) FROM master
UNION ALL SELECT 'general', count(*) FROM catalog WHERE source = 'general'
UNION ALL SELECT 'special', count(*) FROM catalog WHERE source = 'special'
UNION ALL SELECT 'lines', count(*) FROM active_lines
UNION ALL SELECT 'consolidated', count(*) FROM consolidated
UNION ALL SELECT 'history', count(*) FROM scan"""

DAILY_RUN_SQL = REPORT_CTES + """
, feed_codes AS (
  SELECT codigo FROM line_report UNION SELECT codigo FROM consolidated WHERE codigo IN (SELECT codigo FROM special_codes)
),
history_codes AS (
  SELECT codigo FROM scan UNION SELECT codigo FROM master
)
SELECT 'consolidated' AS output, 'written' AS status, (SELECT count(*) FROM consolidated) AS rows
UNION ALL SELECT 'snapshot', 'written', (SELECT count(*) FROM master)
UNION ALL SELECT 'history_report', 'written',
  (SELECT count(*) FROM history_codes WHERE codigo IN (SELECT codigo FROM general_codes))
UNION ALL SELECT 'line_report', 'written', (SELECT count(*) FROM line_report)
UNION ALL SELECT 'specials_report', 'written', (SELECT count(*) FROM catalog WHERE source = 'special')
UNION ALL SELECT 'search_feed', 'written', (SELECT count(*) FROM search_feed)
UNION ALL SELECT 'stock_feed', 'written', (SELECT count(*) FROM feed_codes)"""
