"""Connected components of an edge list, by alternating star contractions.

A large-star step links every neighbour above a node to the smallest node
around it; a small-star step does the same with the neighbours below. Each
step keeps the components as they are and flattens the trees, until every
node hangs directly on the smallest node of its component. Long chains
halve from step to step, so the number of steps grows with the logarithm of
the graph, and the loop ends only when a step changes nothing.

The edges of each step are checkpointed to the shared folder: plans stay
short, and a lost executor recomputes from the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.session import shared_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges point from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where component is the smallest node id of the node's component.

    Repeated edges, edges in both directions and self-loops are allowed; an
    edge with a null end is ignored. An empty edge list gives no rows.
    """
    shared_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    alone = given.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
