"""Connected components of a link table, by alternating star contractions.

Every round is a few aggregations and joins over the remaining links; a round's
links are stored in the shared folder. No group of nodes is ever gathered in one
place, so a component may hold any share of the nodes: each node's smallest neighbour
is stored before it is joined to the links, since adaptive execution only splits a hot
node's links when neither side of the join is still to be aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.rows import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "least")
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("root")), "least")
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
    return moved.unionByName(least.withColumnRenamed("root", "b"))


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (columns a, b); root is the component's
    smallest node. Links in either direction, repeated ones and self-links are fine."""
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(),
        "links")
    before = _state(links)
    while True:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.withColumn("root", F.col("node")))
