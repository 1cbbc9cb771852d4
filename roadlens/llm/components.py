"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))


def connect(links: DataFrame) -> DataFrame:
    """Name the component of each node by its smallest member.

    ``links`` holds pairs of nodes (``high``, ``low``). Each round ties the
    neighbours of a node to the smallest of them, first those above the node
    and then those below, until every node hangs on the smallest node of its
    component; this takes about as many rounds as the logarithm of the longest
    chain. Every round is a checkpoint. Returns ``node`` and ``component`` for
    every node but the smallest of each component.
    """
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low").distinct().checkpoint()
    before = None
    while True:
        around = _both_ways(links)  # a node is ``low`` here, its neighbour ``high``
        least = around.groupBy("low").agg(F.min("high").alias("least")).select("low", F.least("low", "least").alias("least"))
        above = links.join(least, "low").select("high", F.col("least").alias("low")).distinct()
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high")
        links = below.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
        links = links.select("x.high", "x.low").where("high > low").distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
