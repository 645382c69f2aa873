"""Jobs over resolved score rows: predictions, probabilities and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions.columns import (
    class_name,
    cross_entropy,
    first_argmax,
    log_softmax,
    smoothed_cross_entropy as smoothed_ce,
    softmax,
)
from verdure.plans.labels import current_labels
from verdure.sources import scores as score_source
from verdure.sources.scores import SCORE_KEY
from verdure.sources.tables import read_table
from verdure.session import cut_lineage


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """One usable score row per key after restarts, retries and late rows."""
    return score_source.current_scores(read_table(spark, root, "image_scores"))


def resolve_step_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run, epoch, step) of the per-batch training log."""
    return score_source.resolve_step_log(read_table(spark, root, "step_log"))


def labelled_scores(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """Train and valid score rows joined to current labels, with ``predicted``.

    Jobs that feed these rows to several metric branches pass
    ``materialize=True``: the rows are then written once to the shared
    checkpoint folder instead of re-running the score resolution per branch.
    """
    scores = current_scores(spark, root).where(F.col("split").isin("train", "valid"))
    labels = current_labels(spark, root).select("image_id", "label")
    out = scores.join(labels, on="image_id").withColumn("predicted", first_argmax("logits"))
    return cut_lineage(out) if materialize else out


def predicted_classes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class, its name and the winning logit of every score row."""
    s = current_scores(spark, root)
    return s.select(
        *SCORE_KEY,
        first_argmax("logits").alias("predicted"),
        class_name(first_argmax("logits")).alias("class_name"),
        F.array_max("logits").alias("max_logit"),
    )


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Softmax probabilities of every resolved score row."""
    return current_scores(spark, root).select(*SCORE_KEY, softmax("logits").alias("probs"))


def log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Numerically stable log-softmax of every resolved score row."""
    return current_scores(spark, root).select(*SCORE_KEY, log_softmax("logits").alias("logp"))


def cross_entropy_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Plain cross-entropy of every labelled score row."""
    return labelled_scores(spark, root).select(
        *SCORE_KEY, "label", cross_entropy("logits", "label").alias("ce")
    )


def smoothed_cross_entropy(spark: SparkSession, root: str, eps: float = 0.1) -> DataFrame:
    """Label-smoothed cross-entropy summed and averaged per run, epoch, split."""
    rows = labelled_scores(spark, root).withColumn("loss", smoothed_ce("logits", "label", eps))
    return rows.groupBy("run_id", "epoch", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loss").alias("loss_sum"),
    ).select("run_id", "epoch", "split", "n", "loss_sum", (F.col("loss_sum") / F.col("n")).alias("loss_mean"))


# DuckDB SQL stating the same results over the raw tables (used by tests).
CURRENT_SCORES_CTE = """
sc_raw AS (
  SELECT run_id, epoch, split, view, image_id, logits, scored_at,
         coalesce(logits IS NOT NULL AND len(logits) = 4
                  AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x))), false) AS usable
  FROM image_scores),
sc_copies AS (SELECT run_id, epoch, split, view, image_id, count(*) AS copies FROM sc_raw GROUP BY ALL),
sc_usable AS (SELECT DISTINCT run_id, epoch, split, view, image_id, scored_at, logits FROM sc_raw WHERE usable),
sc_latest AS (SELECT run_id, epoch, split, view, image_id, max(scored_at) AS mx FROM sc_usable GROUP BY ALL),
sc_pick AS (
  SELECT u.run_id, u.epoch, u.split, u.view, u.image_id,
         [avg(u.logits[1]), avg(u.logits[2]), avg(u.logits[3]), avg(u.logits[4])] AS logits,
         max(u.scored_at) AS scored_at
  FROM sc_usable u JOIN sc_latest l
    ON u.run_id = l.run_id AND u.epoch = l.epoch AND u.split = l.split AND u.view = l.view
   AND u.image_id = l.image_id AND u.scored_at = l.mx
  GROUP BY ALL),
current_scores AS (
  SELECT p.*, c.copies::BIGINT AS copies FROM sc_pick p JOIN sc_copies c USING (run_id, epoch, split, view, image_id)),
sc_lp AS (
  SELECT *, greatest(logits[1], logits[2], logits[3], logits[4]) AS mx FROM current_scores),
scored_probs AS (
  SELECT *, ln(exp(logits[1] - mx) + exp(logits[2] - mx) + exp(logits[3] - mx) + exp(logits[4] - mx)) AS lse,
         (list_position(logits, list_max(logits)) - 1)::INTEGER AS predicted
  FROM sc_lp)
"""

CURRENT_SCORES_SQL = f"WITH {CURRENT_SCORES_CTE} SELECT * FROM current_scores"

RESOLVED_STEP_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM step_log),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC, log_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_id, epoch, step) AS n FROM d)
SELECT run_id, epoch, step, log_id, batch_rows, loss, lr, logged_at, (n - 1)::BIGINT AS relogged FROM r WHERE rn = 1
"""

PREDICTED_CLASSES_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT run_id, epoch, split, view, image_id, predicted,
       (['healthy', 'multiple_diseases', 'rust', 'scab'])[predicted + 1] AS class_name, list_max(logits) AS max_logit
FROM scored_probs
"""

CLASS_PROBABILITIES_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT run_id, epoch, split, view, image_id,
       [exp(logits[1] - mx - lse), exp(logits[2] - mx - lse), exp(logits[3] - mx - lse), exp(logits[4] - mx - lse)] AS probs
FROM scored_probs
"""

LOG_PROBABILITIES_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT run_id, epoch, split, view, image_id,
       [logits[1] - mx - lse, logits[2] - mx - lse, logits[3] - mx - lse, logits[4] - mx - lse] AS logp
FROM scored_probs
"""


def labelled_scores_cte() -> str:
    """CTEs ending in ``labelled_scores`` (train/valid rows with a label)."""
    from verdure.plans.labels import CURRENT_LABELS_CTE

    return f"""{CURRENT_LABELS_CTE}, {CURRENT_SCORES_CTE},
labelled_scores AS (
  SELECT s.*, l.label, s.logits[l.label + 1] - s.mx - s.lse AS logp_label,
         ((s.logits[1] - s.mx - s.lse) + (s.logits[2] - s.mx - s.lse) + (s.logits[3] - s.mx - s.lse)
          + (s.logits[4] - s.mx - s.lse)) AS logp_sum
  FROM scored_probs s JOIN current_labels l USING (image_id)
  WHERE s.split IN ('train', 'valid'))
"""


CROSS_ENTROPY_PER_IMAGE_SQL = f"""
WITH {labelled_scores_cte()}
SELECT run_id, epoch, split, view, image_id, label, -logp_label AS ce FROM labelled_scores
"""

SMOOTHED_CROSS_ENTROPY_SQL = f"""
WITH {labelled_scores_cte()},
l AS (SELECT run_id, epoch, split, 0.1 * (-logp_sum) / 4 + 0.9 * (-logp_label) AS loss FROM labelled_scores)
SELECT run_id, epoch, split, count(*)::BIGINT AS n, sum(loss) AS loss_sum, sum(loss) / count(*) AS loss_mean
FROM l GROUP BY ALL
"""


def unusable_scores_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Raw score rows per run and how many are unusable (null, wrong length
    or non-finite logits): the health check of scoring output."""
    return score_source.unusable_scores_per_run(read_table(spark, root, "image_scores"))
