"""Temperatures that make the probabilities of scored groups honest.

The mean cross-entropy of ``softmax(logits / T)`` is convex in ``1 / T``, so its
slope changes sign once.  Every pass tries some temperatures for all groups in
one aggregation and keeps the interval in which the sign changes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.classes import NUM_CLASSES
from verdure.functions.columns import cross_entropy, elements, pick, softmax_cols
from verdure.session import cut_lineage

LEAST, MOST = 0.05, 20.0
POINTS = 32
PASSES = 4


def _scaled(inverse: Column) -> Column:
    return F.transform("logits", lambda z: z * inverse)


def best_temperatures(scored: DataFrame, group_cols: Sequence[str], k: int = NUM_CLASSES) -> DataFrame:
    """``n``, ``temperature``, ``loss_before`` and ``loss_after`` per group of rows
    with ``logits`` and ``label``.

    Temperatures lie between ``LEAST`` and ``MOST``.  A group whose rows all have
    equal logits is the same at any temperature and keeps 1.
    """
    g = list(group_cols)
    scored = cut_lineage(scored.select(*g, "label", "logits"))
    start, end = -math.log(MOST), -math.log(LEAST)
    spread = F.max(F.array_max("logits") - F.array_min("logits"))
    groups = scored.groupBy(*g).agg(F.count("*").alias("n"), spread.alias("spread"), F.avg(cross_entropy("logits", "label", k)).alias("loss_before"))
    groups = cut_lineage(groups.withColumn("low", F.lit(start)).withColumn("high", F.lit(end)))
    point = F.col("low") + (F.col("high") - F.col("low")) * F.col("at") / (POINTS + 1)
    margins = [z - pick(elements("logits", k), F.col("label")) for z in elements("logits", k)]
    for _ in range(PASSES):
        tried = scored.join(groups.select(*g, "low", "high"), g).withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(POINTS))))
        tried = tried.withColumn("scaled", _scaled(F.exp(point)))
        slope = sum((m * p for m, p in zip(margins, softmax_cols("scaled", k), strict=True)), F.lit(0.0))
        falling = tried.groupBy(*g, "at").agg(F.sum(slope).alias("slope")).groupBy(*g).agg(F.count_if(F.col("slope") <= 0).alias("at"))
        width = (F.col("high") - F.col("low")) / (POINTS + 1)
        last = F.col("at") == POINTS
        groups = groups.join(falling, g).withColumns({"low": point, "high": F.when(last, F.col("high")).otherwise(point + width)})
        groups = cut_lineage(groups.drop("at"))
    # An interval that still touches an end of the range means that end.
    inside = F.exp(-(F.col("low") + F.col("high")) / 2)
    temperature = F.when(F.col("spread") == 0, 1.0).when(F.col("high") == end, LEAST).when(F.col("low") == start, MOST).otherwise(inside)
    groups = groups.withColumn("temperature", temperature)
    after = scored.join(groups.select(*g, "temperature"), g).withColumn("logits", _scaled(1 / F.col("temperature")))
    after = after.groupBy(*g).agg(F.avg(cross_entropy("logits", "label", k)).alias("loss_after"))
    return groups.join(after, g).select(*g, "n", "temperature", "loss_before", "loss_after")
