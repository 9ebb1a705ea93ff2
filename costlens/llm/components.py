"""Connected components of very large graphs by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.scratch import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours in ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = both.join(_lowest(both), "a").where("b > a")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has two columns of node ids, in any order and with any repeats. Runs until nothing
    changes; each pass aggregates before it joins, so a node with very many links is no group
    in a single task. Unlinked nodes are not returned.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)).where("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.toDF("node", "component").unionByName(roots)
