"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest path, and neighbours are
    only ever reduced to their minimum, so a node with very many links stays
    cheap.  Each round is written to the checkpoint folder, from which lost
    tasks recover.  Self-links and repeated edges do no harm.
    """
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = edges.where("src <> dst").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        least = least.select("src", F.least("src", "low").alias("low"))
        edges = (both.join(least, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        least = edges.groupBy("src").agg(F.min("dst").alias("low"))
        edges = (edges.join(least, "src")
                 .select(F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
                                           F.struct("src", F.col("low").alias("dst")))).alias("e"))
                 .select("e.*").where("src <> dst").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select("dst", "dst").distinct())
