"""DuckDB reference SQL for the barcode audits (used by the tests)."""

from stockflow.functions.sql_rules import MASTER_CTE, with_ctes

_BARCODES = """
b AS (
  SELECT codigo, 'ean' AS kind, ean AS barcode FROM master WHERE ean <> ''
  UNION ALL SELECT codigo, 'ean_14', ean_14 FROM master WHERE ean_14 <> ''
)"""

BARCODE_CONFLICTS_SQL = with_ctes(MASTER_CTE, _BARCODES) + """
SELECT kind, barcode, list_sort(list(DISTINCT codigo)) AS codigos, count(DISTINCT codigo) AS n_codigos
FROM b GROUP BY kind, barcode HAVING count(DISTINCT codigo) >= 2"""

INVALID_BARCODES_SQL = with_ctes(MASTER_CTE, _BARCODES) + """
, c AS (
  SELECT *, CASE WHEN NOT regexp_full_match(barcode, '[0-9]+') THEN 'not_digits'
                 WHEN length(barcode) <> CASE WHEN kind = 'ean' THEN 13 ELSE 14 END THEN 'length' END AS p1
  FROM b
),
w AS (
  SELECT *, CASE WHEN p1 IS NULL THEN
      (10 - list_sum(list_transform(range(1, length(barcode)), lambda i:
          CAST(substr(barcode, length(barcode) - i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) % 10) % 10
    END AS chk
  FROM c
)
SELECT codigo, kind, barcode,
       coalesce(p1, CASE WHEN CAST(right(barcode, 1) AS INTEGER) <> chk THEN 'check_digit' END) AS problem
FROM w WHERE coalesce(p1, CASE WHEN CAST(right(barcode, 1) AS INTEGER) <> chk THEN 'check_digit' END) IS NOT NULL"""
