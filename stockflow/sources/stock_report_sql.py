"""DuckDB reference SQL for the stock report readers (used by the tests)."""

from stockflow.functions.sql_rules import STOCK_LINES_CTE, code, is_number, trim, with_ctes

STOCK_REPORT_LONG_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, sheet_row, captured_at, landed_at, codigo, almacen, stock_total, predespacho, disponible
FROM long"""

STOCK_LINE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM stock_report_rows),
r AS (
  SELECT report_id, sheet_row, codigo, almacen, stock_total, predespacho, disponible,
         concat_ws(',',
           CASE WHEN coalesce({code('codigo')}, '') = '' THEN 'no_code' END,
           CASE WHEN coalesce({trim('almacen')}, '') = '' THEN 'no_warehouse' END,
           CASE WHEN NOT {is_number('stock_total')} THEN 'bad_stock_total' END,
           CASE WHEN NOT {is_number('predespacho')} THEN 'bad_predespacho' END,
           CASE WHEN NOT {is_number('disponible')} THEN 'bad_disponible' END) AS reason
  FROM d
)
SELECT * FROM r WHERE reason <> ''"""
