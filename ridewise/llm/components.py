"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import stored


def pairs(*ways: tuple[str, str]) -> Column:
    """One row (a, b) for each of the given pairs of columns, in a single pass over the table."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ways)))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Each step hangs neighbours below the smallest node they know, first larger ones
    and then the rest, until nothing moves. That takes few steps even on long chains.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.select(pairs(("a", "b"), ("b", "a")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        # A node without a larger neighbour keeps its links through the neighbours' own steps.
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(pairs(("a", "m"), ("b", "m")))
        edges = stored(small.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
