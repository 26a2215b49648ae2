"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Smallest node of each node's component: (`node`, `root`), without the roots themselves.

    `links` has two columns of numbers, `a` and `b`, in any order; repeated links and loops
    are fine.  Each round hangs every neighbour under the smallest one, first looking at
    larger, then at smaller neighbours, until only stars remain; the number of rounds grows
    with the logarithm of the longest chain.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = work.saved(links.filter("a <> b").select(larger, smaller).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = work.saved(hung.distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        lower = hung.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = work.saved(least.withColumnRenamed("least", "b").unionByName(lower).distinct())
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
