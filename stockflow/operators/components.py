"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.runtime import cut_lineage


def _links(df: DataFrame) -> DataFrame:
    """Distinct links, each once from its larger node to its smaller one."""
    return df.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link_to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour instead."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("_smallest"))
    larger = both.where(F.col("b") > F.col("a"))
    return _links(larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("_smallest").alias("b")))


def _link_to_smallest_below(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_smallest"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("_smallest").alias("b"))
    return _links(moved.unionByName(smallest.select("a", F.col("_smallest").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links are re-hung on ever smaller nodes until each component is a star.
    Rounds grow with the logarithm of the longest chain, not with its length.
    Minima are combined before the shuffle and no list of neighbours is built,
    so a node with very many links is spread over tasks. Links with a null end
    are ignored.
    """
    links = cut_lineage(_links(links.select("a", "b")))
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        links = cut_lineage(_link_to_smallest_below(_link_to_smallest_of_all(links)))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
