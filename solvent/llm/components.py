"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other, least): each link with the smallest node next to `node`, itself included."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    `links` has two columns of ids in either direction; the result has one row (node, component)
    for each id that links to a smaller one. Each round first hangs the larger neighbours of a node
    on its smallest neighbour and then the smaller ones, so long chains halve. Tables between rounds
    are checkpointed; links of a node are only ever minimised or joined, never gathered.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).where("node != other").distinct()
    while True:
        links = links.checkpoint()
        ends = links.select(F.col("node").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
        ends = ends.union(links.select("other", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if ends.where("hangs + holds > 1 AND hangs > 0").isEmpty():
            return links.withColumnRenamed("other", "component")  # every node hangs on one that hangs on none
        both = links.union(links.select("other", "node"))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_smallest(large.where("node != other").distinct())
        links = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node != other").distinct()
