"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.storage import keep


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; ``root`` is the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Paths halve each time, so the rounds grow with the logarithm
    of the longest path. Only a count and a checksum come to the driver. The result has no row for a
    node that is its own root.
    """
    links = keep(links.select("a", "b").where("a <> b").distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = keep(smaller.where("a <> b").union(least).distinct(), "components")
        state, before = _state(links), state
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
