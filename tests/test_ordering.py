"""Numbering and first-row selection: exact, independent of partitioning, hot groups included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.operators.ordering import first_by_key, sequence_number
from stockflow.operators.stock import reference_stock, warehouse_stock
from stockflow.sources.stock_report import typed_lines

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-3, 3), st.text("xyz", min_size=1, max_size=3)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.integers(1, 7))
def test_sequence_number_matches_sorted_position(spark, rows, slices):
    df = spark.createDataFrame(rows, "g string, o int, k string")
    got = {(r["g"], r["o"], r["k"]): r["n"] for r in sequence_number(df, ["o", "k"], ["g"], "n", slices).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            expected[r] = i + 1
    assert got == expected


def test_first_by_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("A", 3, "late"), ("A", 1, "first"), ("B", 2, "only")], "k string, o int, v string")
    got = {r["k"]: r["v"] for r in first_by_key(df, ["k"], "o", ["v"]).collect()}
    assert got == {"A": "first", "B": "only"}


STOCK_SCHEMA = (
    "report_id bigint, sheet_row bigint, captured_at timestamp, landed_at timestamp, codigo string, "
    "nombre_articulo string, almacen string, stock_total string, predespacho string, disponible string"
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.integers(1, 40), st.sampled_from(["K1", "K1", "K1", "K2", " K3"]), st.sampled_from(["VES", "ATE", "ves"]), st.sampled_from(["1", "2.5", "x", None, "-4"])),
        min_size=1,
        max_size=40,
        unique_by=lambda r: r[0],
    ),
    st.integers(1, 6),
)
def test_first_line_wins_whatever_the_partitioning(spark, lines, parts):
    import datetime as dt

    ts = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(1, s, ts, ts, c, "n", w, q, "0", q) for s, c, w, q in lines]
    # A second delivery repeats every line exactly.
    df = spark.createDataFrame(rows + rows, STOCK_SCHEMA)
    base = {tuple(r) for r in warehouse_stock(typed_lines(df)).collect()}
    shuffled = {tuple(r) for r in warehouse_stock(typed_lines(df.repartition(parts))).collect()}
    assert base == shuffled
    first = {}
    for s, c, w, q in sorted(lines):
        first.setdefault((c.strip(), w), q)
    ref = {r["codigo"]: r["stock_referencial"] for r in reference_stock(typed_lines(df.repartition(parts))).collect()}
    for code, stock in ref.items():
        raw = first.get((code, "VES"))
        expected = 0 if raw in (None, "x") else int(float(raw))
        assert stock == expected
    assert set(ref) == {c for c, _ in first}


def test_hot_key_is_partially_aggregated(spark):
    df = spark.range(0, 2000).select(
        F.lit(1).cast("bigint").alias("report_id"),
        F.col("id").alias("sheet_row"),
        F.current_timestamp().alias("captured_at"),
        F.current_timestamp().alias("landed_at"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias("codigo"),
        F.lit("n").alias("nombre_articulo"),
        F.lit("VES").alias("almacen"),
        F.lit("1").alias("stock_total"),
        F.lit("0").alias("predespacho"),
        F.col("id").cast("string").alias("disponible"),
    )
    plan = warehouse_stock(typed_lines(df))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
    assert "HashAggregate" in plan
