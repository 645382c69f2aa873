"""How far to trust scored runs, and how to weigh them in the submission."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.functions.columns import log_softmax_cols, pick
from verdure.operators import metrics
from verdure.operators.blending import fit_blend
from verdure.operators.calibration import best_temperatures
from verdure.operators.resampling import resampled_mean_auc
from verdure.plans.evaluation import best_epoch_of
from verdure.plans.labels import current_labels
from verdure.plans.predictions import last_epoch, missing_from_members, predict_tta_ensemble, write_submission
from verdure.plans.scores import current_scores, labelled_scores
from verdure.session import cut_lineage, scratch_path


def calibrate_runs(spark: SparkSession, root: str) -> DataFrame:
    """The temperature that makes each run's probabilities fit the labels best, on
    its labelled valid images at the last epoch that has some, with the mean
    cross-entropy before and after."""
    valid = last_epoch(labelled_scores(spark, root).where(F.col("split") == "valid"))
    return best_temperatures(valid, ["run_id", "epoch"])


def leaderboard_intervals(spark: SparkSession, root: str, resamples: int = 200, seed: int = 23) -> DataFrame:
    """A 95 % interval for each run's best valid mean ROC AUC, and the share of
    resamples in which no other run is better.

    A resample gives every image a random weight, the same one in all runs.  Runs
    without any epoch whose AUC is defined are left out.
    """
    valid = cut_lineage(labelled_scores(spark, root).where(F.col("split") == "valid").select("run_id", "epoch", "image_id", "label", "logits"))
    key = ["run_id", "epoch"]
    best = best_epoch_of(metrics.mean_auc(metrics.roc_auc_by_class(valid, key), key)).where(F.col("best_epoch").isNotNull())
    best = cut_lineage(best.select("run_id", "best_epoch", F.col("best_auc_mean").alias("auc_mean")))
    rows = valid.join(best.select("run_id", F.col("best_epoch").alias("epoch")), key)
    drawn = cut_lineage(resampled_mean_auc(rows, resamples, seed).withColumn("rounded", F.round("auc_mean", 9)))
    # One row per run and resample, however many images there are.
    first = F.col("rounded") == F.max("rounded").over(Window.partitionBy("resample"))
    runs = drawn.withColumn("first", first).groupBy("run_id").agg(F.sort_array(F.collect_list("auc_mean")).alias("drawn"), (F.count_if("first") / F.lit(resamples)).alias("best_share"))
    ranks = [math.ceil(resamples * share / 1000) for share in (25, 975)]
    low, high = (F.get("drawn", F.lit(rank - 1)).alias(name) for rank, name in zip(ranks, ("low", "high"), strict=True))
    return best.join(runs, "run_id").select("run_id", "best_epoch", "auc_mean", low, high, "best_share")


def fit_ensemble_weights(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The weights that give the blend of all predicting runs the least log loss
    on the valid images that every one of them scored.

    Members have valid and test scores.  Without a common labelled image they weigh
    the same and losses are null.  Writes the submission of this blend and the test
    ids that a member did not score to ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "fit_ensemble_weights")
    scores = current_scores(spark, root)
    both = scores.groupBy("run_id").agg(F.count_if(F.col("split") == "valid").alias("valid"), F.count_if(F.col("split") == "test").alias("test"))
    # As many numbers as there are models.
    members = sorted(r.run_id for r in both.where("valid > 0 and test > 0").select("run_id").collect())
    columns = "run_id long, n long, loss_alone double, weight double, loss double"
    if not members:
        return spark.createDataFrame([], columns)

    valid = last_epoch(scores.where((F.col("split") == "valid") & F.col("run_id").isin(members)))
    valid = valid.join(current_labels(spark, root).select("image_id", "label"), "image_id")
    log = pick(log_softmax_cols("logits"), F.col("label"))
    images = valid.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct("run_id", log.alias("log")))).alias("runs"))
    images = cut_lineage(images.where(F.size("runs") == len(members)).select(F.col("runs.log").alias("logs")))
    alone = images.select(F.count("*").alias("n"), *[F.avg(-F.get("logs", F.lit(i))).alias(f"loss_{i}") for i in range(len(members))]).first()
    weights, loss = fit_blend(images, len(members)) if alone.n else ([1 / len(members)] * len(members), None)

    blend = {run: float(weight) for run, weight in zip(members, weights, strict=True)}
    write_submission(predict_tta_ensemble(spark, root, blend), f"{out_dir}/submission")
    missing_from_members(spark, root, blend).write.parquet(f"{out_dir}/missing")
    return spark.createDataFrame([(run, alone.n, alone[i + 1], blend[run], loss) for i, run in enumerate(members)], columns)
