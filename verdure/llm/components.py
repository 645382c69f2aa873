"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node that has a link to another one; the
    component is its smallest node.

    Stars grow in alternating steps: the larger neighbours of a node are linked
    to its smallest neighbour, then the smaller ones are, until nothing changes.
    The number of steps grows with the logarithm of the longest chain and the
    number of links never grows.  Each step is a written table.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    stars = stored(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).union(stars.select("low", "low").distinct())
        before = now
        both = stars.select(F.col("high").alias("u"), F.col("low").alias("v")).union(stars.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        stars = stored(small.union(least).distinct(), "links")
