"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in `links` (a, b) with the smallest id that it is connected to; returns id, component.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep what
    is connected and flatten chains, so the number of rounds grows with the log
    of the longest chain. A hub's links are spread by the join with its smallest
    neighbour, never gathered in one row.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = cut_lineage(pairs)
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
        pairs = cut_lineage(small.select("p.*").where("a > b").distinct())
        after = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    labels = pairs.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component")
    return labels.union(labels.select(F.col("component").alias("id"), "component").distinct())
