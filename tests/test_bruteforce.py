"""Queries without reference SQL, checked against plain-Python brute force."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow import jobs
from stockflow.functions.text import WHITESPACE_CHARS, to_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACES = WHITESPACE_CHARS


def python_number(text):
    if text is None:
        return 0.0
    t = text.strip(SPACES)
    if not NUMBER.fullmatch(t):
        return 0.0
    value = float(t)
    return value if math.isfinite(value) else 0.0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eEdnaif, \t x_", max_size=8)), min_size=1, max_size=40))
def test_number_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [python_number(v) for v in values]


def python_keywords(nombre, *codes):
    tokens = [t for t in re.split(f"[{re.escape(SPACES)}]+", (nombre or "").lower())]
    tokens += [(c or "").lower() for c in codes]
    return " ".join(sorted({t for t in tokens if t}))


def test_duplicate_groups_match_union_find(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    master = jobs.product_master_clean(spark, folder).select("codigo", "ean", "ean_14").collect()
    parent = {r["codigo"]: r["codigo"] for r in master}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    holders = {}
    eans = {r["ean"] for r in master if r["ean"]}
    for r in master:
        keys = []
        if r["ean"]:
            keys.append(("ean", r["ean"]))
        if r["ean_14"]:
            keys.append(("ean_14", r["ean_14"]))
            if r["ean_14"][-13:] in eans:
                keys.append(("ean", r["ean_14"][-13:]))
        for k in keys:
            holders.setdefault(k, []).append(r["codigo"])
    for codes in holders.values():
        for c in codes[1:]:
            union(codes[0], c)
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    expected = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {r["codigo"]: (r["grupo"], r["tamano"]) for r in jobs.duplicate_product_groups(spark, folder).collect()}
    assert got == expected
