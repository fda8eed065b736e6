"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _mark(df: DataFrame) -> tuple:
    """Count and order-free fingerprint of the links."""
    part: Column = F.pmod(F.xxhash64("a", "b"), F.lit(2**40))
    return tuple(df.agg(F.count("*"), F.sum(part)).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has two id columns. Returns ``node`` and ``component``, one row
    for each id other than a component's smallest one. Each round hangs the
    neighbours of an id on the smallest of them, first those above the id,
    then those below it, so links turn into stars in a few rounds; every
    round is a pair of joins whose large keys Spark can split.
    """
    a, b = links.columns[:2]
    now = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .where("a != b").distinct())
    now = stored(now, "links")
    before = None
    while (mark := _mark(now)) != before:
        before = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both).select("a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        small = large.join(_smallest(large), "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        now = stored(small, "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
