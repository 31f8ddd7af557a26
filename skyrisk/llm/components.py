"""Connected components of a graph that lives in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    Alternates large-star and small-star steps until every node points straight at its
    component's smallest node, which takes a number of steps logarithmic in the size of
    the largest component. A node's neighbours are only ever reduced to their minimum, so
    a hub with any number of links never meets in one task as a list. The minima are
    stored before they are joined back, which lets Spark split a hub's links over tasks.
    Each step is written to the shared checkpoint folder. Links with a NULL end and self-links are
    ignored; no links give an empty result.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = stored(edges.select(high.alias("u"), low.alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        seen = state
        # Large star: every greater neighbour of a node moves to the node's smallest neighbour.
        both = edges.union(edges.select("v", "u"))
        smallest = stored(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "smallest")
        moved = stored(both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "moved")
        # Small star: a node's lesser neighbours, and the node, move to the smallest of them.
        smallest = stored(moved.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        lesser = moved.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(lesser.union(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
