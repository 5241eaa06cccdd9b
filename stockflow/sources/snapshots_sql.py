"""DuckDB reference SQL for the snapshot readers (used by the tests)."""

from stockflow.functions.sql_rules import HISTORY_CTE, code, json_stock, with_ctes

SCAN_SNAPSHOTS_SQL = with_ctes(HISTORY_CTE) + "SELECT * FROM scan"

SNAPSHOT_AT_SQL = with_ctes(HISTORY_CTE) + """
SELECT codigo, CAST(trunc(avg(stock)) AS BIGINT) AS stock FROM scan
WHERE snapshot_date = DATE '2024-02-23' GROUP BY codigo"""

PREVIOUS_STOCK_CLEAN_SQL = with_ctes(HISTORY_CTE) + "SELECT * FROM previous"

HISTORY_SERIES_SQL = with_ctes(HISTORY_CTE) + "SELECT * FROM series"

SNAPSHOT_CALENDAR_SQL = with_ctes(HISTORY_CTE) + f"""
SELECT file_name, any_value(snapshot_date) AS snapshot_date, any_value(snapshot_date) IS NOT NULL AS valido,
       count(*) AS entradas,
       count(*) FILTER (WHERE snapshot_date IS NOT NULL AND coalesce(codigo, '') <> '' AND stock IS NOT NULL) AS codigos
FROM (SELECT file_name,
             TRY_CAST(regexp_extract(file_name, '^stock_snapshot_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1) AS DATE) AS snapshot_date,
             {code('codigo')} AS codigo, {json_stock('stock')} AS stock
      FROM snapshot_rows)
GROUP BY file_name"""
