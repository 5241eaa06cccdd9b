"""A small hand-made daily run whose results are worked out by hand.

All rows are made up for the tests. Run date 2024-01-08, reference
warehouse VES.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2024, 1, 8)
UTC = dt.timezone.utc
CAPTURED = dt.datetime(2024, 1, 8, 8, 0, tzinfo=UTC)
LANDED = dt.datetime(2024, 1, 8, 8, 10, tzinfo=UTC)

STOCK_SCHEMA = (
    "report_id bigint, sheet_row bigint, captured_at timestamp, landed_at timestamp, codigo string, "
    "nombre_articulo string, almacen string, stock_total string, predespacho string, disponible string"
)
STOCK_LINES = [
    ("A1", "VES", "10", "2", "8"),
    ("A1", "VES", "99", "0", "99"),
    (" A1 ", "ATE", "5", "0", "5"),
    ("B2", "VES", "7", "x", "3.9"),
    ("C3", "ATE", "4", "6", "-2.5"),
    (None, "VES", "1", "0", "1"),
    ("Z9", "VES", "1", "0", "1"),
]

MASTER_SCHEMA = (
    "src_row bigint, codigo string, nombre string, linea string, ean string, ean_14 string, precio string, "
    "can_kg_um string, flg_inactivo string, flg_descontinuado string, marca string, unidad string"
)
MASTER = [
    (1, "A1", "Lapiz Azul lapiz", "ESCRITURA", "775001.0", None, "1.5", None, "N", "N", "M", "und"),
    (2, "B 2", "Borrador", "ESCRITURA ", "775 002", "1775002", "x", "0.25", "N", "N", "M", "und"),
    (3, "C3", "Pelota", "PELOTAS", None, None, "9", None, "N", "S", "M", "und"),
    (4, "D4", "Regla", "ESCRITURA", None, None, "2", None, "S", "N", "M", "und"),
]

GENERAL_SCHEMA = "src_row bigint, codigo string, nombre string, linea string, orden string, u_por_caja string"
GENERAL = [(1, "A1", None, None, "2", "12"), (2, "B2", None, None, None, "x")]

SPECIAL_SCHEMA = GENERAL_SCHEMA + ", motivo string"
SPECIAL = [
    (1, "A1", None, None, None, "6", "promo"),
    (2, "C3", None, None, None, None, "remate"),
    (3, "Q7", None, None, None, None, "nuevo"),
]

LINES_SCHEMA = "src_row bigint, linea string"
LINES = [(1, "ESCRITURA"), (2, "ESPECIALES")]

SNAPSHOT_SCHEMA = "file_name string, codigo string, stock string"
SNAPSHOTS = (
    [("stock_snapshot_2024-01-01.json", "A1", "20"), ("stock_snapshot_2024-01-02.json", "A1", "5")]
    + [(f"stock_snapshot_2024-01-0{d}.json", "A1", "6") for d in range(3, 8)]
    + [("stock_snapshot_2024-01-02.json", "B2", "3")]
)

PREVIOUS_SCHEMA = "codigo string, stock string"


def write_tables(spark, folder: str) -> None:
    stock = [(202401080800, i + 1, CAPTURED, LANDED, c, "ITEM", w, t, p, d) for i, (c, w, t, p, d) in enumerate(STOCK_LINES)]
    tables = {
        "stock_report_rows": (stock, STOCK_SCHEMA),
        "product_master": (MASTER, MASTER_SCHEMA),
        "general_catalog": (GENERAL, GENERAL_SCHEMA),
        "special_catalog": (SPECIAL, SPECIAL_SCHEMA),
        "product_lines": (LINES, LINES_SCHEMA),
        "snapshot_entries": (SNAPSHOTS, SNAPSHOT_SCHEMA),
        "previous_stock": ([], PREVIOUS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
