"""Barcode audits of the cleaned master: conflicts, GS1 validity, duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.components import connected_components

# Barcode kinds and the digit count each must have.
BARCODE_LENGTHS = {"ean": 13, "ean_14": 14}


def barcodes(master: DataFrame) -> DataFrame:
    """(codigo, kind, barcode) for every non-empty barcode of the cleaned master."""
    long = master.select(
        "codigo",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("barcode")) for k in BARCODE_LENGTHS])).alias("b"),
    ).select("codigo", "b.kind", "b.barcode")
    return long.where(F.coalesce(F.col("barcode"), F.lit("")) != "")


def barcode_conflicts(master: DataFrame) -> DataFrame:
    """Barcodes held by two or more distinct codes, with the sorted codes."""
    pairs = barcodes(master).select("kind", "barcode", "codigo").distinct()
    return (
        pairs.groupBy("kind", "barcode")
        .agg(F.array_sort(F.collect_list("codigo")).alias("codigos"))
        .select("kind", "barcode", "codigos", F.size("codigos").cast("bigint").alias("n_codigos"))
        .where(F.col("n_codigos") >= 2)
    )


def gs1_check_digit(body: str) -> str:
    """SQL for the GS1 check digit of the digit string `body` (check digit excluded).

    Digits are weighed 3, 1, 3, ... from the right; the check digit is
    (10 - sum mod 10) mod 10.
    """
    n = f"length({body})"
    weighted = (
        f"aggregate(sequence(1, {n}), 0, (acc, i) -> acc + "
        f"cast(substr({body}, {n} - i + 1, 1) as int) * if(i % 2 = 1, 3, 1))"
    )
    return f"((10 - ({weighted}) % 10) % 10)"


def invalid_barcodes(master: DataFrame) -> DataFrame:
    """Barcodes failing the GS1 rule: non-digits, wrong length, or wrong check digit."""
    b = barcodes(master)
    expected = F.when(F.col("kind") == "ean", F.lit(13)).otherwise(F.lit(14))
    body = "substr(barcode, 1, length(barcode) - 1)"
    check_ok = F.expr(f"cast(substr(barcode, length(barcode), 1) as int) = {gs1_check_digit(body)}")
    problem = (
        F.when(~F.col("barcode").rlike("^[0-9]+$"), F.lit("not_digits"))
        .when(F.length("barcode") != expected, F.lit("length"))
        .when(~check_ok, F.lit("check_digit"))
    )
    return b.select("codigo", "kind", "barcode", problem.alias("problem")).where(F.col("problem").isNotNull())


def barcode_links(master: DataFrame) -> DataFrame:
    """(codigo, key) pairs: two codes sharing a key are linked.

    A code's keys are its EAN, its EAN-14, and the EAN equal to the last 13
    characters of its EAN-14 when some code carries that EAN.
    """
    ean = master.where(F.col("ean") != "").select("codigo", F.concat(F.lit("ean:"), "ean").alias("key"))
    e14 = master.where(F.col("ean_14") != "").select("codigo", F.concat(F.lit("ean_14:"), "ean_14").alias("key"))
    tails = master.where(F.length("ean_14") >= 13).select(
        "codigo", F.concat(F.lit("ean:"), F.substring("ean_14", -13, 13)).alias("key")
    )
    known_eans = ean.select("key").distinct()
    return ean.unionByName(e14).unionByName(tails.join(known_eans, "key", "left_semi")).distinct()


def connected_codes(links: DataFrame) -> DataFrame:
    """(codigo, grupo): codes linked through shared keys, directly or through a chain.

    Each code is linked to the smallest code of each of its keys, so a key
    shared by very many codes adds one link for each, not one for each pair.
    """
    smallest = links.groupBy("key").agg(F.min("codigo").alias("b"))
    groups = connected_components(links.join(smallest, "key").select(F.col("codigo").alias("a"), "b"))
    codes = links.select("codigo").distinct()
    return codes.join(groups.withColumnRenamed("node", "codigo"), "codigo", "left").select("codigo", F.coalesce("component", "codigo").alias("grupo"))


def duplicate_product_groups(master: DataFrame) -> DataFrame:
    """Codes linked directly or through a chain of shared barcodes, in groups of 2+."""
    labels = connected_codes(barcode_links(master))
    sizes = labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes.where(F.col("tamano") >= 2), "grupo").select("codigo", "grupo", "tamano")
