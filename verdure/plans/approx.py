"""Bounded-memory summaries of scores: approximate AUC, score quantiles and
distinct image counts.  Each keeps a fixed-size sketch per group, so memory
does not grow with the number of scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions.columns import softmax
from verdure.operators import metrics
from verdure.plans.scores import current_scores, labelled_scores
from verdure.sources.tables import read_table

GROUP = ["run_id", "epoch", "split"]
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_roc_auc(spark: SparkSession, root: str, bins: int = 200) -> DataFrame:
    """Per-class AUC within 1/(2*bins) plus sketch error of the exact value."""
    long = metrics.per_class_scores(labelled_scores(spark, root), GROUP, "logits")
    return metrics.approx_auc_from_long(long, GROUP, bins)


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each class's probability per run, epoch, split."""
    probs = current_scores(spark, root).select(*GROUP, F.posexplode(softmax("logits")).alias("class_id", "p"))
    agg = probs.groupBy(*GROUP, "class_id").agg(F.percentile_approx("p", QUANTILES, accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(
        *GROUP, F.col("class_id").cast("int"), F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
    ).select(*GROUP, "class_id", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def approx_distinct_images(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact raw rows and HyperLogLog distinct image estimate per run and split."""
    raw = read_table(spark, root, "image_scores")
    return raw.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("image_id", rsd).alias("images"),
    )
