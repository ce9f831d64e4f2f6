"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import materialized


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a link
    to another node; the component is its smallest node.

    Alternates two steps until the links stay the same: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  Both
    keep the number of links within the number there was, and the number of
    rounds grows with the logarithm of the graph's width.  Each round is stored
    in the shared work folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links = materialized(spark, _oriented(links))
    before = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = seen
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = _oriented(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = materialized(spark, _oriented(
            links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))))
