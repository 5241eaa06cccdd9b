"""The cleaning rules as DuckDB SQL, for reference queries that check the jobs.

Each function returns an SQL expression over the text of its argument; the
`*_CTE` constants are WITH-clause building blocks over the landed tables,
registered as views under their table names.
"""

from __future__ import annotations

_WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"


def trim(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def code(x: str) -> str:
    return f"replace({trim(x)}, ' ', '')"


def is_number(x: str) -> str:
    t = trim(x)
    return (
        f"coalesce(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)), false)"
    )


def number(x: str) -> str:
    return f"(CASE WHEN {is_number(x)} THEN TRY_CAST({trim(x)} AS DOUBLE) ELSE 0.0 END)"


def integer(x: str) -> str:
    return f"CAST(trunc({number(x)}) AS BIGINT)"


def barcode(x: str) -> str:
    return f"regexp_replace(replace({trim(f'coalesce({x}, {chr(39)}{chr(39)})')}, ' ', ''), '\\.0$', '')"


def json_stock(x: str) -> str:
    t = trim(x)
    inner = trim(f"regexp_extract({t}, '^\"(.*)\"$', 1)")
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) "
        f"WHEN regexp_full_match({t}, '\".*\"') AND regexp_full_match({inner}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({inner} AS BIGINT) END)"
    )


def utc_date(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


STOCK_LINES_CTE = f"""
lines AS (
  SELECT report_id, sheet_row, captured_at, landed_at,
         {code('codigo')} AS codigo, {trim('almacen')} AS almacen,
         {number('stock_total')} AS stock_total, {number('predespacho')} AS predespacho,
         {number('disponible')} AS disponible
  FROM stock_report_rows
  WHERE coalesce({code('codigo')}, '') <> '' AND coalesce({trim('almacen')}, '') <> ''
),
long AS (SELECT DISTINCT * FROM lines),
warehouse_stock AS (
  SELECT report_id, any_value(captured_at) AS captured_at, codigo, almacen,
         arg_min(stock_total, sheet_row) AS stock_total,
         arg_min(predespacho, sheet_row) AS predespacho,
         arg_min(disponible, sheet_row) AS disponible
  FROM long GROUP BY report_id, codigo, almacen
),
reference_stock AS (
  SELECT report_id, any_value(captured_at) AS captured_at, codigo,
         coalesce(CAST(trunc(max(CASE WHEN almacen = 'VES' THEN disponible END)) AS BIGINT), 0) AS stock_referencial
  FROM warehouse_stock GROUP BY report_id, codigo
),
reports AS (
  SELECT report_id, min(captured_at) AS captured_at, min(landed_at) AS landed_at,
         {utc_date('min(captured_at)')} AS fecha
  FROM stock_report_rows GROUP BY report_id
)"""


def live_report_cte(as_of: str, latest: bool = True, name: str = "live") -> str:
    order = "DESC" if latest else "ASC"
    return f"""
{name}_id AS (
  SELECT report_id FROM reports WHERE fecha = DATE '{as_of}'
  ORDER BY captured_at {order}, report_id {order} LIMIT 1
),
{name}_stock AS (SELECT * FROM warehouse_stock WHERE report_id IN (SELECT report_id FROM {name}_id)),
{name}_reference AS (SELECT * FROM reference_stock WHERE report_id IN (SELECT report_id FROM {name}_id))"""


MASTER_CTE = f"""
master_rows AS (
  SELECT {code('codigo')} AS codigo, src_row, nombre, {trim('linea')} AS linea,
         {barcode('ean')} AS ean, {barcode('ean_14')} AS ean_14,
         {number('precio')} AS precio, {number('can_kg_um')} AS can_kg_um, marca, unidad
  FROM product_master
),
master AS (
  SELECT * FROM master_rows WHERE coalesce(codigo, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY src_row) = 1
)"""

CATALOG_CTE = f"""
catalog_rows AS (
  SELECT 'general' AS source, src_row, 0 AS srank, {code('codigo')} AS codigo,
         coalesce(CAST(trunc(CASE WHEN {is_number('orden')} THEN TRY_CAST({trim('orden')} AS DOUBLE) END) AS BIGINT), 0) AS orden,
         coalesce(CAST(trunc(CASE WHEN {is_number('u_por_caja')} THEN TRY_CAST({trim('u_por_caja')} AS DOUBLE) END) AS BIGINT), 1) AS u_por_caja,
         '' AS motivo
  FROM general_catalog
  UNION ALL
  SELECT 'special', src_row, 1, {code('codigo')},
         coalesce(CAST(trunc(CASE WHEN {is_number('orden')} THEN TRY_CAST({trim('orden')} AS DOUBLE) END) AS BIGINT), 0),
         coalesce(CAST(trunc(CASE WHEN {is_number('u_por_caja')} THEN TRY_CAST({trim('u_por_caja')} AS DOUBLE) END) AS BIGINT), 1),
         coalesce({trim('motivo')}, '')
  FROM special_catalog
),
catalog AS (
  SELECT source, src_row, row_number() OVER (ORDER BY srank, src_row) AS prioridad,
         codigo, orden, u_por_caja, motivo
  FROM catalog_rows WHERE coalesce(codigo, '') <> ''
),
catalog_first AS (
  SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY prioridad) = 1
),
general_codes AS (SELECT DISTINCT codigo FROM catalog WHERE source = 'general'),
special_codes AS (SELECT DISTINCT codigo FROM catalog WHERE source = 'special')"""

LINES_CTE = f"""
line_rows AS (SELECT {trim('linea')} AS linea, src_row FROM product_lines),
active_lines AS (
  SELECT linea, row_number() OVER (ORDER BY min(src_row), linea) AS posicion
  FROM line_rows WHERE coalesce(linea, '') <> '' AND linea <> 'ESPECIALES'
  GROUP BY linea
)"""

HISTORY_CTE = f"""
snapshot_rows AS (SELECT DISTINCT file_name, codigo, stock FROM snapshot_entries),
history AS (
  SELECT TRY_CAST(regexp_extract(file_name, '^stock_snapshot_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1) AS DATE) AS snapshot_date,
         {code('codigo')} AS codigo, {json_stock('stock')} AS stock
  FROM snapshot_rows
),
scan AS (
  SELECT * FROM history
  WHERE snapshot_date IS NOT NULL AND coalesce(codigo, '') <> '' AND stock IS NOT NULL
),
series AS (
  SELECT codigo, snapshot_date, avg(stock) AS stock, count(*) AS entradas FROM scan GROUP BY ALL
),
previous AS (
  SELECT codigo, CAST(trunc(avg(stock)) AS BIGINT) AS stock FROM (
    SELECT {code('codigo')} AS codigo, {json_stock('stock')} AS stock FROM previous_stock
  ) WHERE coalesce(codigo, '') <> '' AND stock IS NOT NULL GROUP BY codigo
)"""


def consolidated_cte(as_of: str) -> str:
    return f"""
at_yesterday AS (
  SELECT codigo, CAST(trunc(avg(stock)) AS BIGINT) AS stock FROM scan
  WHERE snapshot_date = DATE '{as_of}' - INTERVAL 1 DAY GROUP BY codigo
),
at_week AS (
  SELECT codigo, CAST(trunc(avg(stock)) AS BIGINT) AS stock FROM scan
  WHERE snapshot_date = DATE '{as_of}' - INTERVAL 7 DAY GROUP BY codigo
),
consolidated AS (
  SELECT m.codigo, m.nombre, m.linea, m.ean, m.ean_14, m.precio, m.can_kg_um,
         coalesce(c.orden, 0) AS orden, coalesce(c.u_por_caja, 1) AS u_por_caja, coalesce(c.motivo, '') AS motivo,
         coalesce(r.stock_referencial, 0) AS stock_referencial, coalesce(p.stock, 0) AS stock_antes,
         coalesce(y.stock, 0) AS stock_ayer, coalesce(w.stock, 0) AS stock_hace_una_semana
  FROM master m
  LEFT JOIN catalog_first c USING (codigo)
  LEFT JOIN live_reference r USING (codigo)
  LEFT JOIN previous p USING (codigo)
  LEFT JOIN at_yesterday y USING (codigo)
  LEFT JOIN at_week w USING (codigo)
)"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"
