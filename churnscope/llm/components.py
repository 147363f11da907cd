"""Connected components of a large graph by alternating star contraction.

Each round links the neighbours of every node to the smallest of them, first
over all neighbours (large star), then over the smaller ones (small star).  The
graph ends as one star per component, centred on its smallest node.  A round
needs only minima per node, which Spark aggregates before the shuffle, and
joins whose large side can be split, so a node with very many links is no
bottleneck.  No list of neighbours is ever built and no label reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"),
                                                           F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` lead from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    rest = links.join(least, "a").where("b > m").select(F.col("b").alias("a"),
                                                       F.col("m").alias("b"))
    return rest.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, source: str = "src",
                         target: str = "dst") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node of its component).

    Takes any comparable node type.  Edges with a null end and loops link
    nothing; a node without any other edge gets no row.
    """
    links = stored(edges.where(F.col(source) != F.col(target))
                   .select(F.greatest(source, target).alias("a"),
                           F.least(source, target).alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
