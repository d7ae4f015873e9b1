"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (a, b).

    Two steps alternate: every node hands its larger neighbours to its smallest
    one, then every node hands its smaller neighbours and itself to the smallest.
    The links end up as one star per component after a few passes, even for long
    chains.  A node with very many links only sends a minimum per task, and joins
    may split its rows.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        joined = large.join(least, "node")
        small = joined.select("node", "least").union(joined.where("to != least").select("to", "least"))
        edges = small.distinct().toDF("node", "to").checkpoint()
        # In a star, each outer node has one link and the centre has none of its own.
        ends = edges.select("node", F.lit(1).alias("own")).union(edges.select("to", F.lit(0)).distinct())
        if ends.groupBy("node").agg(F.sum("own").alias("own"), F.count(F.lit(1)).alias("all")).where("own > 0 and all > 1").isEmpty():
            break
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.withColumnRenamed("to", "component").union(roots.select("node", F.col("node").alias("component")))
