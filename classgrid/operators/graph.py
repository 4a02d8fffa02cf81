"""Connected components of an undirected graph given as an edge DataFrame.

Two steps alternate until every node hangs directly on the smallest node of
its component, which one grouped count over the nodes tells; edges that are in
this form from the start need no step at all. The large-star step hangs
every node's larger neighbours on the smallest node it knows; the small-star
step does the same for its smaller neighbours and itself. Both keep the
components as they are. Few rounds are needed even for long chains, in
whatever order the names run along them.

Each step is a grouped minimum and one join. The nodes that many others hang
on are spread over ``SPREAD`` join keys, so a component that holds much of the
graph does not meet in one task. Edges are checkpointed to the shared folder
after every round, so the plan does not grow and a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgrid.session import checkpoint_root

SPREAD = 8


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges run from a larger ``a`` to a smaller ``b``; each ``b`` is replaced by the smallest node it knows."""
    # A node's smallest neighbour is below it only if the node has an edge of its own to a smaller one.
    lower = edges.groupBy("a").agg(F.min("b").alias("least"))
    spread = lower.select(F.col("a").alias("b"), "least", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    parted = edges.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(SPREAD)).cast("int"))
    return parted.join(spread, ["b", "part"], "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are hung on the smallest of these."""
    lower = edges.groupBy("a").agg(F.min("b").alias("least"))
    known = edges.join(lower, "a")
    # A node's edge to its smallest neighbour stays; any other hands over the neighbour.
    return known.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node either hangs on a single smaller node or has others hanging on it, but not both."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hung")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hung")))
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.hung").alias("times"), F.min("end.hung").alias("least"))
    return nodes.agg(F.count_if((F.col("times") > 1) | (F.col("times") > F.col("least")))).first()[0] == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the component's smallest node.

    ``edges`` holds one row per edge; direction and repeats do not matter, and
    edges from a node to itself are left out.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
    links = links.distinct().checkpoint()
    while not _settled(links):
        links = _small_star(_large_star(links)).checkpoint()
    smallest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
