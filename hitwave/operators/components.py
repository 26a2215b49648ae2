"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.sources.tables import materialise


def _towards_smaller(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _lift_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour, or to itself."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _lift_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.withColumnRenamed("low", "b").unionByName(others).distinct()


def connected_components(links: DataFrame, work_path: str) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any order and with any
    repeats; a link with NULL counts for nothing.  Both steps together shorten every chain by
    a constant factor, so the number of rounds grows with the logarithm of the longest one.
    Each round is written under ``work_path``, which keeps plans short and survives lost
    executors.
    """
    spark, before, rounds = links.sparkSession, None, 0
    links = materialise(spark, _towards_smaller(links), f"{work_path}/links")
    while (now := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before, rounds = now, rounds + 1
        lifted = materialise(spark, _lift_larger(links), f"{work_path}/{rounds}-larger")
        links = materialise(spark, _lift_smaller(lifted), f"{work_path}/{rounds}-smaller")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
