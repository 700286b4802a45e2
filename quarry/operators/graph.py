"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import drop_step, stored_step


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, and that one has none."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` links; component is the
    smallest node that can be reached.

    Alternates two steps until the links form one star per component: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours and itself are. The
    number of rounds grows with the logarithm of the longest path. Adaptive execution splits the
    joins of a node that has very many links. Each step's files go once the next one is stored."""
    links = stored_step(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        nearer = stored_step(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        drop_step(links)
        lowest = nearer.groupBy("u").agg(F.min("v").alias("low"))
        links = stored_step(nearer.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                                  .unionByName(lowest.withColumnRenamed("low", "v")).distinct())
        drop_step(nearer)
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
