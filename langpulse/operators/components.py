"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.sources.intermediate import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones,
    below the smallest neighbour.  Links never grow in number, long chains
    halve, and the loop ends when nothing moves.  Links with a NULL end or
    equal ends are ignored.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.distinct(), "edges")
        small = large.join(_lowest(large), "a")
        edges = saved(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*").where("a != b")
            .distinct(), "edges")
