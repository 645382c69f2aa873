"""Evaluation jobs: every run, epoch and split is evaluated in one plan.

The labelled score rows (resolved scores joined to current labels) are the
shared input; Spark reuses their exchange across metric branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.functions.columns import first_argmax, pick, softmax_cols
from verdure.operators import metrics
from verdure.plans.labels import current_labels
from verdure.plans.scores import current_scores, labelled_scores
from verdure.sources.tables import read_table

GROUP = ["run_id", "epoch", "split"]
METRICS = ["loss", "accuracy", "f1_weighted", "f1_macro", "f1_micro"]


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted, macro and micro F1 per run, epoch and split."""
    return metrics.classification_metrics(labelled_scores(spark, root), GROUP)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All 16 (label, predicted) counts per run, epoch and split."""
    return metrics.confusion_counts(labelled_scores(spark, root), GROUP)


def roc_auc_by_class(spark: SparkSession, root: str, score: str = "logits") -> DataFrame:
    """Exact one-vs-rest AUC per class, run, epoch and split."""
    return metrics.roc_auc_by_class(labelled_scores(spark, root), GROUP, score)


def mean_roc_auc(spark: SparkSession, root: str, classes=None) -> DataFrame:
    """Unweighted mean of the per-class AUCs (the model-selection metric)."""
    return metrics.mean_auc(roc_auc_by_class(spark, root), GROUP, classes)


def _runs_eps(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "model_runs")
    return runs.select(
        "run_id",
        F.when(F.col("loss_name") == "label_smoothing", F.coalesce("smoothing", F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .alias("eps"),
    )


def evaluate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Loss under each run's own loss, accuracy, F1 scores and mean AUC.

    Scores and labels are resolved once and reused by every metric branch.
    """
    scored = labelled_scores(spark, root, materialize=True).join(F.broadcast(_runs_eps(spark, root)), on="run_id", how="left")
    return metrics.evaluate(scored, GROUP, eps_col="eps")


def per_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class support, precision, recall, F1, AUC and mean loss."""
    return metrics.per_class_report(labelled_scores(spark, root, materialize=True), GROUP)


def f1_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch accuracy, F1 scores and loss for train and valid."""
    ev = evaluate_runs(spark, root)
    return ev.select("run_id", "split", "epoch", "accuracy", "f1_weighted", "f1_macro", "f1_micro", "loss")


def auc_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch accuracy, per-class and combined AUC and loss."""
    scored = labelled_scores(spark, root, materialize=True).join(F.broadcast(_runs_eps(spark, root)), on="run_id", how="left")
    ev = metrics.evaluate(scored, GROUP, eps_col="eps")
    per_class = metrics.roc_auc_by_class(scored, GROUP)
    wide = per_class.groupBy(*GROUP).pivot("class_id", [0, 1, 2, 3]).agg(F.first("auc"))
    names = ["healthy_roc_auc", "multi_roc_auc", "rust_roc_auc", "scab_roc_auc"]
    for i, n in enumerate(names):
        wide = wide.withColumnRenamed(str(i), n)
    return ev.join(wide, on=GROUP, how="left").select(
        "run_id", "split", "epoch", "accuracy", *names,
        F.col("auc_mean").alias("combined_roc_auc"), "loss",
    )


def best_epoch_of(valid_auc: DataFrame) -> DataFrame:
    """Best epoch by auc_mean per run (earliest on a tie) and improvements.

    The input is one row per (run_id, epoch); it is run-by-epoch sized, so a
    window per run is cheap.
    """
    w_prev = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    flagged = valid_auc.withColumn("prev_best", F.max("auc_mean").over(w_prev)).withColumn(
        "improved",
        F.col("auc_mean").isNotNull() & (F.col("prev_best").isNull() | (F.col("auc_mean") > F.col("prev_best"))),
    )
    best = F.max(F.when(F.col("auc_mean").isNotNull(), F.struct("auc_mean", (-F.col("epoch")).alias("neg_epoch"))))
    agg = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        best.alias("b"),
        F.sum(F.col("improved").cast("long")).alias("improvements"),
    )
    return agg.select(
        "run_id",
        F.col("epochs").cast("bigint"),
        (-F.col("b.neg_epoch")).cast("int").alias("best_epoch"),
        F.col("b.auc_mean").alias("best_auc_mean"),
        F.col("improvements").cast("bigint"),
    )


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Each run's best valid epoch by mean ROC AUC, and improving epochs.

    ``max`` over preceding rows ignores nulls, so a null epoch neither counts
    as an improvement nor blocks a later one.
    """
    valid = mean_roc_auc(spark, root).where(F.col("split") == "valid").select("run_id", "epoch", "auc_mean")
    return best_epoch_of(valid)


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All runs ranked by best valid mean AUC, with settings and metrics."""
    ev = evaluate_runs(spark, root).where(F.col("split") == "valid")
    best = best_epoch_of(ev.select("run_id", "epoch", "auc_mean"))
    runs = read_table(spark, root, "model_runs").select("run_id", "architecture", "loss_name", "optimizer")
    at_best = ev.select(
        "run_id", F.col("epoch").alias("best_epoch"), "accuracy", "f1_macro", "loss"
    )
    out = best.join(runs, on="run_id", how="left").join(at_best, on=["run_id", "best_epoch"], how="left")
    # One row per run: the ranking window spans the run table, not the data.
    w = Window.orderBy(F.col("best_auc_mean").desc_nulls_last())
    return out.select(
        "run_id", "architecture", "loss_name", "optimizer", "best_epoch", "best_auc_mean",
        "accuracy", "f1_macro", "loss",
        F.when(F.col("best_auc_mean").isNotNull(), F.rank().over(w)).cast("int").alias("rank"),
    )


def _last_epoch_rows(scored: DataFrame, split: str) -> DataFrame:
    """Rows of ``split`` at each run's highest epoch having such rows."""
    rows = scored.where(F.col("split") == split)
    last = rows.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, on=["run_id", "epoch"])


def top_confident_errors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most confident valid errors per run and predicted class.

    The row_number filter lets Spark insert a partial window-group limit
    before the shuffle, so each task forwards at most k rows per group.
    """
    rows = _last_epoch_rows(labelled_scores(spark, root), "valid").where(F.col("predicted") != F.col("label"))
    rows = rows.withColumn("confidence", pick(softmax_cols("logits"), F.col("predicted")))
    w = Window.partitionBy("run_id", "predicted").orderBy(F.col("confidence").desc(), F.col("image_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", "epoch", "predicted", F.col("rank").cast("int"), "image_id", "label", "confidence")
    )


def suspect_labels(spark: SparkSession, root: str, min_votes: int = 3) -> DataFrame:
    """Labelled images whose label disagrees with the runs' majority vote.

    Each run votes once per image with its prediction at its last epoch of
    the image's split (train or valid).
    """
    rows = current_scores(spark, root).where(F.col("split").isin("train", "valid"))
    last = rows.groupBy("run_id", "split").agg(F.max("epoch").alias("epoch"))
    labels = current_labels(spark, root).select("image_id", "label")
    votes = (
        rows.join(last, on=["run_id", "split", "epoch"])
        .join(labels, on="image_id")
        .select("image_id", "run_id", "label", first_argmax("logits").alias("predicted"))
    )
    per_class = votes.groupBy("image_id", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    per_image = per_class.groupBy("image_id", "label").agg(
        F.sum("n").alias("votes"),
        F.max(F.struct("n", (-F.col("predicted")).alias("neg_class"))).alias("top"),
    )
    return per_image.where(F.col("votes") >= min_votes).select(
        "image_id",
        "label",
        (-F.col("top.neg_class")).cast("int").alias("top_class"),
        F.col("top.n").cast("bigint").alias("top_votes"),
        F.col("votes").cast("bigint"),
    ).where((F.col("top_class") != F.col("label")) & (F.col("top_votes") * 2 > F.col("votes")))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Train and valid values per run, epoch and metric, side by side.

    Valid values come from the evaluation of valid scores; train loss from
    the batch log and the other train values from train scores.
    """
    from verdure.plans.training_logs import epoch_loss_from_steps

    ev = evaluate_runs(spark, root)
    stack = "stack(5, " + ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in METRICS) + ") AS (metric, value)"
    long = ev.select("run_id", "epoch", "split", F.expr(stack))
    valid = long.where(F.col("split") == "valid").select("run_id", "epoch", "metric", F.col("value").alias("valid"))
    train_scores = long.where((F.col("split") == "train") & (F.col("metric") != "loss")).select(
        "run_id", "epoch", "metric", F.col("value").alias("train")
    )
    train_loss = epoch_loss_from_steps(spark, root).select(
        "run_id", "epoch", F.lit("loss").alias("metric"), F.col("loss").alias("train")
    )
    train = train_scores.unionByName(train_loss)
    # Epochs present: a valid evaluation row or a batch-log row.
    epochs = (
        ev.where(F.col("split") == "valid").select("run_id", "epoch")
        .unionByName(epoch_loss_from_steps(spark, root).select("run_id", "epoch"))
        .distinct()
    )
    grid = epochs.select("run_id", "epoch", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    return (
        grid.join(train, on=["run_id", "epoch", "metric"], how="left")
        .join(valid, on=["run_id", "epoch", "metric"], how="left")
        .select("run_id", "epoch", "metric", "train", "valid")
    )


# DuckDB SQL stating the same results over the raw tables (used by tests).
def _metric_ctes() -> str:
    from verdure.plans.scores import labelled_scores_cte

    return f"""{labelled_scores_cte()},
cm_cells AS (
  SELECT g.run_id, g.epoch, g.split, a.range::INTEGER AS label, b.range::INTEGER AS predicted
  FROM (SELECT DISTINCT run_id, epoch, split FROM labelled_scores) g, range(4) a, range(4) b),
cm_counts AS (SELECT run_id, epoch, split, label, predicted, count(*) AS n FROM labelled_scores GROUP BY ALL),
confusion AS (
  SELECT c.*, coalesce(n.n, 0)::BIGINT AS n FROM cm_cells c LEFT JOIN cm_counts n USING (run_id, epoch, split, label, predicted)),
per_class AS (
  SELECT run_id, epoch, split, k.range::INTEGER AS class_id,
         sum(CASE WHEN label = k.range THEN n ELSE 0 END) AS support,
         sum(CASE WHEN predicted = k.range THEN n ELSE 0 END) AS predicted_n,
         sum(CASE WHEN label = k.range AND predicted = k.range THEN n ELSE 0 END) AS tp
  FROM confusion, range(4) k GROUP BY ALL),
per_class_f1 AS (
  SELECT *, CASE WHEN support + predicted_n = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted_n) END AS f1 FROM per_class),
cls_metrics AS (
  SELECT run_id, epoch, split, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
         sum(f1 * support) / sum(support) AS f1_weighted, avg(f1) AS f1_macro,
         2.0 * sum(tp) / sum(support + predicted_n) AS f1_micro
  FROM per_class_f1 GROUP BY ALL),
auc_long AS (
  SELECT run_id, epoch, split, unnest(range(4))::INTEGER AS class_id, unnest(logits) AS score, label FROM labelled_scores),
auc_val AS (
  SELECT run_id, epoch, split, class_id, score,
         sum((label = class_id)::BIGINT) AS pos, sum((label <> class_id)::BIGINT) AS neg
  FROM auc_long GROUP BY ALL),
auc_rank AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, epoch, split, class_id ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM auc_val),
auc_by_class AS (
  SELECT run_id, epoch, split, class_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM auc_rank GROUP BY ALL),
auc_mean AS (
  SELECT run_id, epoch, split, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS auc_mean
  FROM auc_by_class GROUP BY ALL),
run_eps AS (
  SELECT run_id, CASE WHEN loss_name = 'label_smoothing' THEN coalesce(smoothing, 0.0) ELSE 0.0 END AS eps FROM model_runs),
run_loss AS (
  SELECT s.run_id, s.epoch, s.split,
         avg(coalesce(e.eps, 0.0) * (-s.logp_sum) / 4 + (1 - coalesce(e.eps, 0.0)) * (-s.logp_label)) AS loss
  FROM labelled_scores s LEFT JOIN run_eps e USING (run_id) GROUP BY ALL),
evaluation AS (
  SELECT c.run_id, c.epoch, c.split, c.n, l.loss, c.accuracy, c.f1_weighted, c.f1_macro, c.f1_micro, a.auc_mean
  FROM cls_metrics c JOIN run_loss l USING (run_id, epoch, split) JOIN auc_mean a USING (run_id, epoch, split))
"""


CLASSIFICATION_METRICS_SQL = f"WITH {_metric_ctes()} SELECT * FROM cls_metrics"
CONFUSION_MATRIX_SQL = f"WITH {_metric_ctes()} SELECT * FROM confusion"
ROC_AUC_BY_CLASS_SQL = f"WITH {_metric_ctes()} SELECT * FROM auc_by_class"
MEAN_ROC_AUC_SQL = f"WITH {_metric_ctes()} SELECT * FROM auc_mean"
EVALUATION_SQL = f"WITH {_metric_ctes()} SELECT * FROM evaluation"
F1_HISTORY_SQL = f"""WITH {_metric_ctes()}
SELECT run_id, split, epoch, accuracy, f1_weighted, f1_macro, f1_micro, loss FROM evaluation"""
AUC_HISTORY_SQL = f"""WITH {_metric_ctes()},
w AS (SELECT run_id, epoch, split,
             max(CASE WHEN class_id = 0 THEN auc END) AS healthy_roc_auc,
             max(CASE WHEN class_id = 1 THEN auc END) AS multi_roc_auc,
             max(CASE WHEN class_id = 2 THEN auc END) AS rust_roc_auc,
             max(CASE WHEN class_id = 3 THEN auc END) AS scab_roc_auc
      FROM auc_by_class GROUP BY ALL)
SELECT e.run_id, e.split, e.epoch, e.accuracy, w.healthy_roc_auc, w.multi_roc_auc, w.rust_roc_auc, w.scab_roc_auc,
       e.auc_mean AS combined_roc_auc, e.loss
FROM evaluation e JOIN w USING (run_id, epoch, split)"""

PER_CLASS_REPORT_SQL = f"""WITH {_metric_ctes()},
ce AS (SELECT run_id, epoch, split, label AS class_id, avg(-logp_label) AS mean_loss FROM labelled_scores GROUP BY ALL)
SELECT p.run_id, p.epoch, p.split, p.class_id, p.support::BIGINT AS support, p.predicted_n::BIGINT AS predicted_n,
       p.tp::BIGINT AS tp,
       CASE WHEN p.predicted_n > 0 THEN p.tp / p.predicted_n END AS precision,
       CASE WHEN p.support > 0 THEN p.tp / p.support END AS recall,
       p.f1, a.auc, CASE WHEN p.support > 0 THEN ce.mean_loss END AS mean_loss
FROM per_class_f1 p JOIN auc_by_class a USING (run_id, epoch, split, class_id)
LEFT JOIN ce USING (run_id, epoch, split, class_id)"""

BEST_EPOCH_SQL = f"""WITH {_metric_ctes()},
v AS (SELECT run_id, epoch, auc_mean,
             max(auc_mean) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM auc_mean WHERE split = 'valid'),
b AS (SELECT run_id, arg_max(epoch, (auc_mean, -epoch)) FILTER (WHERE auc_mean IS NOT NULL) AS best_epoch,
             max(auc_mean) AS best_auc_mean, count(*) AS epochs,
             sum((auc_mean IS NOT NULL AND (prev IS NULL OR auc_mean > prev))::BIGINT) AS improvements
      FROM v GROUP BY run_id)
SELECT run_id, epochs::BIGINT AS epochs, best_epoch::INTEGER AS best_epoch, best_auc_mean, improvements::BIGINT AS improvements FROM b"""

RUN_LEADERBOARD_SQL = f"""WITH {_metric_ctes()},
v AS (SELECT *, max(auc_mean) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM evaluation WHERE split = 'valid'),
b AS (SELECT run_id, arg_max(epoch, (auc_mean, -epoch)) FILTER (WHERE auc_mean IS NOT NULL) AS best_epoch,
             max(auc_mean) AS best_auc_mean FROM v GROUP BY run_id)
SELECT b.run_id, r.architecture, r.loss_name, r.optimizer, b.best_epoch::INTEGER AS best_epoch, b.best_auc_mean,
       e.accuracy, e.f1_macro, e.loss,
       CASE WHEN b.best_auc_mean IS NOT NULL THEN (rank() OVER (ORDER BY b.best_auc_mean DESC NULLS LAST))::INTEGER END AS rank
FROM b LEFT JOIN model_runs r USING (run_id)
LEFT JOIN evaluation e ON e.run_id = b.run_id AND e.epoch = b.best_epoch AND e.split = 'valid'"""

TOP_CONFIDENT_ERRORS_SQL = f"""WITH {_metric_ctes()},
v AS (SELECT * FROM labelled_scores WHERE split = 'valid'),
last AS (SELECT run_id, max(epoch) AS epoch FROM v GROUP BY run_id),
e AS (SELECT v.run_id, v.epoch, v.predicted, v.image_id, v.label, exp(v.logits[v.predicted + 1] - v.mx - v.lse) AS confidence
      FROM v JOIN last USING (run_id, epoch) WHERE v.predicted <> v.label),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, predicted ORDER BY confidence DESC, image_id) AS rank FROM e)
SELECT run_id, epoch, predicted, rank::INTEGER AS rank, image_id, label, confidence FROM r WHERE rank <= 10"""

SUSPECT_LABELS_SQL = f"""WITH {_metric_ctes()},
s AS (SELECT * FROM scored_probs WHERE split IN ('train', 'valid')),
last AS (SELECT run_id, split, max(epoch) AS epoch FROM s GROUP BY ALL),
v AS (SELECT s.image_id, s.predicted, l.label FROM s JOIN last USING (run_id, split, epoch) JOIN current_labels l USING (image_id)),
c AS (SELECT image_id, label, predicted, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT image_id, label, sum(n) AS votes, arg_max(predicted, (n, -predicted)) AS top_class, max(n) AS top_votes
      FROM c GROUP BY ALL)
SELECT image_id, label, top_class::INTEGER AS top_class, top_votes::BIGINT AS top_votes, votes::BIGINT AS votes
FROM t WHERE votes >= 3 AND top_class <> label AND top_votes * 2 > votes"""


def _learning_curves_sql() -> str:
    from verdure.plans.scores import RESOLVED_STEP_LOG_SQL

    metric_values = "(VALUES ('loss'), ('accuracy'), ('f1_weighted'), ('f1_macro'), ('f1_micro')) m(metric)"
    return f"""WITH {_metric_ctes()},
steps AS ({RESOLVED_STEP_LOG_SQL}),
el AS (SELECT run_id, epoch,
              sum(loss * batch_rows) FILTER (WHERE loss IS NOT NULL) / sum(batch_rows) FILTER (WHERE loss IS NOT NULL) AS loss
       FROM steps GROUP BY ALL),
ev_long AS (
  SELECT e.run_id, e.epoch, e.split, m.metric,
         CASE m.metric WHEN 'loss' THEN e.loss WHEN 'accuracy' THEN e.accuracy WHEN 'f1_weighted' THEN e.f1_weighted
                       WHEN 'f1_macro' THEN e.f1_macro ELSE e.f1_micro END AS value
  FROM evaluation e, {metric_values}),
epochs AS (SELECT run_id, epoch FROM evaluation WHERE split = 'valid' UNION SELECT run_id, epoch FROM el),
grid AS (SELECT e.run_id, e.epoch, m.metric FROM epochs e, {metric_values}),
tr AS (SELECT run_id, epoch, metric, value FROM ev_long WHERE split = 'train' AND metric <> 'loss'
       UNION ALL SELECT run_id, epoch, 'loss', loss FROM el),
va AS (SELECT run_id, epoch, metric, value FROM ev_long WHERE split = 'valid')
SELECT g.run_id, g.epoch, g.metric, tr.value AS train, va.value AS valid
FROM grid g LEFT JOIN tr USING (run_id, epoch, metric) LEFT JOIN va USING (run_id, epoch, metric)"""


LEARNING_CURVES_SQL = _learning_curves_sql()
