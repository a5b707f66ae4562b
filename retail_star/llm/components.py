"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: id, component.

    ``links`` has two columns of ids, in any direction, repeated or not; links
    to itself add nothing, and rows with a null count for nothing. Each step
    hangs an id's neighbours onto the smallest one near it. The smallest
    neighbour comes from a pre-aggregated minimum that is joined back, so a hub
    with very many links is never gathered in one place. The number of steps
    grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # every larger neighbour of u moves to the smallest id around u
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("larger")).join(nearest, "u").select(
            F.col("larger").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "links")
        # u itself and its smaller neighbours move to the smallest of them
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = saved(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    heads = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        heads.select("id", F.col("id").alias("component")))
