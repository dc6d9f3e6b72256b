"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

#: A stored table of at most so many bytes may be broadcast.
BROADCAST_BYTES = 32 << 20


def small(stored: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Ask for a broadcast of a stored table if it is small enough, by rows of ``row_bytes``; else Spark decides."""
    return F.broadcast(stored) if stored.count() * row_bytes <= BROADCAST_BYTES else stored


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a, b): columns id and component.

    Every round points all neighbours of a node to the smallest one among
    them, first the larger neighbours, then the smaller, until the links form
    stars.  The rounds grow with the logarithm of the longest chain.  Each
    round's links are stored, which cuts the lineage.
    """
    def ordered(rows: DataFrame) -> DataFrame:
        return (rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter("a <> b").distinct())

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now = work.write(ordered(links), name)
    before = None
    while (after := state(now)) != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = work.write(ordered(both.filter("b > a").join(lowest, "a")
                                   .select(F.col("b").alias("a"), F.col("low").alias("b"))), name)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        now = work.write(ordered(large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                 .unionByName(lowest.select("a", F.col("low").alias("b")))), name)
        before = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
