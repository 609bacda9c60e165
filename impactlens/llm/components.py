"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.scratch import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked ``id`` with ``component``, the smallest id that it is connected to.

    ``links`` has columns ``a`` and ``b``. In each round every id tells its
    neighbours the smallest id it knows of, which ties them to that id instead
    of to each other; the number of rounds grows with the logarithm of the
    longest chain. Links of one id never meet in one row or group.
    """
    edges = scratch_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Every larger neighbour is tied to the smallest one, then every id to the smallest of those it is tied to.
        large = edges_of(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), lowest)
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        following = scratch_table(small.select("e.*").where("a <> b").distinct(), "links")
        # Done when every id has one link, and its end has none of its own.
        roots = following.select(F.col("b").alias("a")).distinct()
        open_ids = following.join(roots, "a", "left_semi").limit(1).count() or following.groupBy("a").count().where("count > 1").limit(1).count()
        edges = following
        if not open_ids:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def edges_of(tied: DataFrame, lowest: DataFrame) -> DataFrame:
    """``tied`` with each id's own link to the smallest id it knows of."""
    return tied.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
