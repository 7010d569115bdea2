"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.tables import written


def _hang_on_smallest(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "a").select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the links (a, b); a component is named by its smallest node.

    Nodes are hung on the smallest neighbour, by turns from their larger and
    from their smaller neighbours, until every component is a star. Each
    round is a minimum per node and a join back, so no node's links gather in
    one task, and its result is written, so a lost executor repeats one round.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
        large = _hang_on_smallest(both, least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _hang_on_smallest(large, least).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = written(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
