"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns), where the
    component is the smallest node that can be reached.

    Each round links larger neighbours, then smaller ones, to the smallest node around them,
    until every node points at its component's smallest. Rounds grow with the logarithm of the
    longest path, and every round is a written table. Self-links and nulls are ignored; no
    edges give no rows.
    """
    a, b = edges.columns[:2]
    links = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("lo").alias("node"), F.col("hi").alias("near")).union(links.select("hi", "lo"))
        least = both.groupBy("node").agg(F.min("near").alias("low")).select(
            F.col("node").alias("lo"), F.least("node", "low").alias("low"))
        large = links.join(least, "lo").select("hi", F.col("low").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(lowest, "hi")
                 .select(F.explode(F.array(F.struct(F.col("hi").alias("hi"), F.col("low").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))).alias("x"))
                 .select("x.*").where("hi != lo").distinct())
        links = stored(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
