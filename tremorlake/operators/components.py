"""Connected components of an undirected graph held as an edge table.

The alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014) turn every
component into a star around its smallest node in O(log^2 n) rounds.
Each round is two aggregations and two joins; the edge table is written
to the checkpoint folder between rounds, so plans stay short and a lost
executor only repeats the current round.  A node with a huge number of
neighbours is handled by the aggregations' partial combine and by
adaptive execution splitting the skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.config import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("src").agg(F.min("dst").alias("_m"))
    m = m.withColumn("_m", F.least("src", "_m"))
    out = e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    lower = e.where(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    to_min = lower.join(m, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    self_to_min = m.select("src", F.col("_m").alias("dst"))
    return _undirected(to_min.unionByName(self_to_min))


def _fingerprint(e: DataFrame) -> tuple[int, int]:
    r = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
    return int(r["n"]), int(r["h"] or 0)


def _labels(e: DataFrame) -> DataFrame:
    return e.groupBy("src").agg(F.min("dst").alias("_m")).select(
        F.col("src").alias("node"), F.least("src", "_m").alias("component")
    )


def _consistent(e: DataFrame, labels: DataFrame) -> bool:
    """Whether both ends of every edge carry the same label."""
    a = labels.select(F.col("node").alias("src"), F.col("component").alias("ca"))
    b = labels.select(F.col("node").alias("dst"), F.col("component").alias("cb"))
    return e.join(a, "src").join(b, "dst").where(F.col("ca") != F.col("cb")).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``component`` (smallest node of its component) for every node.

    ``edges`` has ``src`` and ``dst``; ``nodes`` has ``node`` and may hold
    nodes without edges.  Rounds run until the edge table stops changing
    and every edge joins two nodes of one label."""
    e = cut_lineage(_undirected(edges))
    prev = _fingerprint(e)
    while True:
        e = cut_lineage(_small_star(_large_star(e)))
        cur = _fingerprint(e)
        if cur == prev and _consistent(e, _labels(e)):
            break
        if cur == prev:
            raise RuntimeError("connected components made no progress")
        prev = cur
    return nodes.select("node").distinct().join(_labels(e), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
