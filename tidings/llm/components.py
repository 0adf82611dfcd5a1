"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it can reach, for every linked id that is not the smallest itself.

    ``links`` has two long columns, ``a`` and ``b``, in any order. Large-star and small-star steps take turns: each
    hangs the neighbours of an id on their smallest one, until only stars are left. A step needs joins and minima alone,
    so no task gathers the links of one id, and their number never grows. Each step reads the links several times, so
    they are stored first: their own plan then runs once and stays out of the steps' plans.
    """
    links = _downward(links.select("a", "b")).checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _downward(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        links = _downward(small.select(F.col("l.a").alias("a"), F.col("l.m").alias("b"))).checkpoint()
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
        ups = ends.groupBy("e.id").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
        if ups.filter("ups > 1 or (ups = 1 and least = 0)").isEmpty():  # each id hangs on one that hangs on none
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
