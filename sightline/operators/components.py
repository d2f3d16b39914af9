"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (longs ``a`` and ``b``); a component is named by its least node.

    Each pass hangs the larger neighbours of a node, and then its smaller ones, on the least node
    around it (Kiveris et al. 2014). Long chains shrink quickly, no node's neighbours are gathered
    in one row, and the links never grow in number.
    """

    def hung(pairs: DataFrame) -> DataFrame:
        """Every neighbour ``v`` of ``u`` linked to the least node among ``u`` and its neighbours."""
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return pairs.join(least, "u")

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = digest(pairs)
    while True:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = hung(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = hung(large)
        onto = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        pairs = checkpointed(onto.where("a != b").distinct())
        before, state = state, digest(pairs)
        if state == before:
            break
    alone = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(pairs.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
