"""Second looks at scored runs: what label revisions changed, and which blend of
two runs to submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.functions.columns import first_argmax, softmax
from verdure.operators import metrics
from verdure.plans.labels import current_labels
from verdure.plans.predictions import last_epoch
from verdure.plans.scores import current_scores
from verdure.session import cut_lineage
from verdure.sources import manifests
from verdure.sources.tables import read_table


def label_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every run, epoch and split against the labels as known when
    each image was scored ("then") and against today's ("now").

    An image's label may be missing at either time; such a row counts for the
    other one only.  ``changed`` counts the rows whose two labels differ.
    """
    decisions = manifests.label_decisions(read_table(spark, root, "leaf_labels"))
    # An instant whose decisions disagree leaves the image without a label.
    settled = F.when(F.min("label") == F.max("label"), F.min("label"))
    instants = decisions.groupBy("image_id", "labelled_at").agg(settled.alias("label"))
    history = instants.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct("labelled_at", "label"))).alias("history"))
    scores = current_scores(spark, root).where(F.col("split").isin("train", "valid"))
    scores = scores.select("run_id", "epoch", "split", "image_id", "scored_at", first_argmax("logits").alias("predicted"))
    known = F.filter("history", lambda h: h["labelled_at"] <= F.col("scored_at"))
    rows = scores.join(history, "image_id").select(
        "run_id", "epoch", "split", "predicted", F.try_element_at(known, F.lit(-1))["label"].alias("then"), F.try_element_at("history", F.lit(-1))["label"].alias("now")
    )
    columns = []
    for name in ("then", "now"):
        columns += [F.count(name).alias(f"n_{name}"), F.avg((F.col("predicted") == F.col(name)).cast("int")).alias(f"accuracy_{name}")]
    out = rows.groupBy("run_id", "epoch", "split").agg(*columns, F.count_if(F.col("then") != F.col("now")).alias("changed"))
    return out.where("n_then + n_now > 0")


def rank_run_blends(spark: SparkSession, root: str, weights: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Accuracy and mean ROC AUC of every blend of two runs on the valid images
    that both scored, ranked by AUC (ties share a rank).

    Each run counts at its last epoch with valid scores.  Its probabilities are
    gathered once per image and paired inside the row.
    """
    valid = last_epoch(current_scores(spark, root).where(F.col("split") == "valid"))
    labelled = valid.select("run_id", "image_id", softmax("logits").alias("p")).join(current_labels(spark, root).select("image_id", "label"), "image_id")
    images = labelled.groupBy("image_id", "label").agg(F.collect_list(F.struct("run_id", "p")).alias("runs"))

    def with_later_runs(a):
        later = F.filter("runs", lambda b: b["run_id"] > a["run_id"])
        return F.transform(later, lambda b: F.struct(a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), a["p"].alias("p_a"), b["p"].alias("p_b")))

    pairs = images.select("label", F.inline(F.flatten(F.transform("runs", with_later_runs))))
    blends = pairs.withColumn("weight_a", F.explode(F.array(*map(F.lit, weights))))
    blend = F.zip_with("p_a", "p_b", lambda a, b: F.col("weight_a") * a + (1 - F.col("weight_a")) * b)
    key = ["run_a", "run_b", "weight_a"]
    blends = cut_lineage(blends.select(*key, "label", blend.alias("p")))
    accuracy = blends.groupBy(*key).agg(F.count("*").alias("n"), F.avg((first_argmax("p") == F.col("label")).cast("int")).alias("accuracy"))
    auc = metrics.mean_auc(metrics.roc_auc_by_class(blends, key, score="p"), key)
    # One row for each pair of runs and weight, however many images there are.
    place = F.rank().over(Window.orderBy(F.round("auc_mean", 9).desc_nulls_last()))
    return accuracy.join(auc, key).select(*key, "n", "accuracy", "auc_mean", F.when(F.col("auc_mean").isNotNull(), place).cast("int").alias("rank"))
