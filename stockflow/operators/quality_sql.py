"""DuckDB reference SQL for the data-quality audits (used by the tests)."""

from stockflow.functions.sql_rules import (
    CATALOG_CTE,
    MASTER_CTE,
    STOCK_LINES_CTE,
    code,
    is_number,
    live_report_cte,
    trim,
    with_ctes,
)

RUN_DATE = "2024-03-01"

DUPLICATE_REPORT_DELIVERIES_SQL = """
SELECT report_id, max(n) AS entregas, count(*) AS lineas_distintas, sum(n) AS lineas_totales
FROM (SELECT report_id, sheet_row, count(*) AS n FROM stock_report_rows GROUP BY ALL)
GROUP BY report_id HAVING max(n) > 1"""

LATE_REPORTS_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, captured_at, landed_at,
       (epoch_us(landed_at) - epoch_us(captured_at)) / 3600e6 AS horas_retraso
FROM reports WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(timezone('UTC', captured_at) AS DATE)"""

REPORT_SUMMARY_SQL = with_ctes(STOCK_LINES_CTE) + f"""
, d AS (SELECT DISTINCT * FROM stock_report_rows),
k AS (SELECT *, coalesce({code('codigo')}, '') <> '' AND coalesce({trim('almacen')}, '') <> '' AS kept FROM d),
per AS (
  SELECT report_id, min(captured_at) AS captured_at, count(*) AS lineas, count(*) FILTER (WHERE NOT kept) AS descartadas,
         sum(CASE WHEN kept THEN (CASE WHEN {is_number('stock_total')} THEN 0 ELSE 1 END)
                              + (CASE WHEN {is_number('predespacho')} THEN 0 ELSE 1 END)
                              + (CASE WHEN {is_number('disponible')} THEN 0 ELSE 1 END) ELSE 0 END) AS valores_invalidos
  FROM k GROUP BY report_id
)
SELECT per.report_id, per.captured_at, lineas, descartadas,
       coalesce((SELECT count(*) FROM reference_stock r WHERE r.report_id = per.report_id), 0) AS productos,
       coalesce((SELECT count(DISTINCT almacen) FROM warehouse_stock w WHERE w.report_id = per.report_id), 0) AS almacenes,
       CAST(valores_invalidos AS BIGINT) AS valores_invalidos,
       coalesce((SELECT sum(stock_referencial) FROM reference_stock r WHERE r.report_id = per.report_id), 0) AS stock_ves
FROM per"""

REPEATED_STOCK_PAIRS_SQL = with_ctes(STOCK_LINES_CTE) + """
SELECT report_id, codigo, almacen, count(*) AS lineas,
       count(DISTINCT (stock_total, predespacho, disponible)) > 1 AS distintos, min(sheet_row) AS primera_fila
FROM (SELECT DISTINCT report_id, sheet_row, codigo, almacen, stock_total, predespacho, disponible FROM long)
GROUP BY ALL HAVING count(*) >= 2"""

UNKNOWN_STOCK_CODES_SQL = with_ctes(STOCK_LINES_CTE, live_report_cte(RUN_DATE), MASTER_CTE) + """
SELECT codigo, count(*) AS almacenes, sum(stock_total) AS stock_total,
       coalesce(CAST(trunc(max(CASE WHEN almacen = 'VES' THEN disponible END)) AS BIGINT), 0) AS stock_referencial
FROM live_stock WHERE codigo NOT IN (SELECT codigo FROM master) GROUP BY codigo"""

PRODUCTS_WITHOUT_STOCK_SQL = with_ctes(STOCK_LINES_CTE, live_report_cte(RUN_DATE), MASTER_CTE) + """
SELECT codigo, nombre, linea FROM master WHERE codigo NOT IN (SELECT codigo FROM live_stock)"""

MASTER_DUPLICATE_CODES_SQL = f"""
SELECT codigo, count(*) AS filas, min(src_row) AS fila_ganadora,
       (count(DISTINCT coalesce('1' || nombre, '0')) > 1 OR count(DISTINCT coalesce('1' || linea, '0')) > 1
        OR count(DISTINCT coalesce('1' || ean, '0')) > 1 OR count(DISTINCT coalesce('1' || ean_14, '0')) > 1
        OR count(DISTINCT coalesce('1' || precio, '0')) > 1 OR count(DISTINCT coalesce('1' || can_kg_um, '0')) > 1) AS difieren
FROM (SELECT {code('codigo')} AS codigo, src_row, nombre, linea, ean, ean_14, precio, can_kg_um FROM product_master)
WHERE coalesce(codigo, '') <> '' GROUP BY codigo HAVING count(*) >= 2"""

CATALOG_ORPHANS_SQL = with_ctes(CATALOG_CTE, MASTER_CTE) + """
SELECT source, src_row, codigo FROM catalog WHERE codigo NOT IN (SELECT codigo FROM master)"""

CATALOG_OVERLAP_SQL = with_ctes(CATALOG_CTE) + """
SELECT g.codigo, g.orden AS orden_general, g.u_por_caja AS u_por_caja_general,
       s.u_por_caja AS u_por_caja_especial, s.motivo
FROM (SELECT * FROM catalog WHERE source = 'general' QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY src_row) = 1) g
JOIN (SELECT * FROM catalog WHERE source = 'special' QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY src_row) = 1) s
USING (codigo)"""

CODE_SPELLING_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM stock_report_rows),
raw AS (
  SELECT 'codigo' AS kind, codigo AS raw, {code('codigo')} AS value FROM d
  UNION ALL SELECT 'codigo', codigo, {code('codigo')} FROM product_master
  UNION ALL SELECT 'codigo', codigo, {code('codigo')} FROM general_catalog
  UNION ALL SELECT 'codigo', codigo, {code('codigo')} FROM special_catalog
  UNION ALL SELECT 'almacen', almacen, {trim('almacen')} FROM d
)
SELECT kind, value, count(DISTINCT raw) AS spellings, count(*) AS filas
FROM raw WHERE coalesce(value, '') <> '' GROUP BY kind, value HAVING count(DISTINCT raw) >= 2"""

_PROFILE_COLUMNS = ["codigo", "nombre", "linea", "ean", "ean_14", "precio", "can_kg_um",
                    "flg_inactivo", "flg_descontinuado", "marca", "unidad"]
MASTER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS columna, count(*) AS filas, count(*) FILTER (WHERE {c} IS NULL) AS nulos,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {trim(c)} = '') AS vacios,
       {f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {is_number(c)})" if c in ("precio", "can_kg_um") else "0"} AS invalidos,
       coalesce(max(length({c})), 0) AS max_largo FROM product_master"""
    for c in _PROFILE_COLUMNS
)

CATALOG_MASTER_MISMATCH_SQL = with_ctes(MASTER_CTE) + f"""
, cells AS (
  SELECT 'general' AS source, src_row, {code('codigo')} AS codigo, 'nombre' AS campo, {trim('nombre')} AS catalogo FROM general_catalog
  UNION ALL SELECT 'general', src_row, {code('codigo')}, 'linea', {trim('linea')} FROM general_catalog
  UNION ALL SELECT 'special', src_row, {code('codigo')}, 'nombre', {trim('nombre')} FROM special_catalog
  UNION ALL SELECT 'special', src_row, {code('codigo')}, 'linea', {trim('linea')} FROM special_catalog
),
vals AS (
  SELECT codigo, 'nombre' AS campo, {trim('nombre')} AS maestro FROM master
  UNION ALL SELECT codigo, 'linea', linea FROM master
)
SELECT c.source, c.src_row, c.codigo, c.campo, c.catalogo, v.maestro
FROM cells c JOIN vals v USING (codigo, campo)
WHERE coalesce(c.catalogo, '') <> '' AND c.catalogo IS DISTINCT FROM v.maestro"""
