"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node of ``links`` can reach: node, root.

    Each round a node takes the smallest root among its neighbours' and then the
    root of that one, so the rounds grow with the logarithm of the longest chain.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("near")).where(F.col(a) != F.col(b))
    edges = materialize(both.union(both.select("near", "node")).distinct())
    roots = materialize(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root")))
    while True:
        offered = edges.join(roots.select(F.col("node").alias("near"), "root"), "near").groupBy("node").agg(F.min("root").alias("offer"))
        closer = roots.join(offered, "node").select("node", "root", F.least("root", "offer").alias("next"))
        jumps = roots.select(F.col("node").alias("next"), F.col("root").alias("jump"))
        moved = materialize(closer.join(jumps, "next").select("node", F.col("root").alias("old"), F.least("next", "jump").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots
