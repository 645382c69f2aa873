"""Resolution of raw scoring output and training logs into one row per key.

Scoring jobs restart, retry and deliver late, so the raw ``image_scores``
table holds exact copies, re-scored keys and unusable vectors.  Training logs
hold repeated deliveries and resumed epochs.  These functions reduce both to
one row per key using only algebraic aggregates, so the result does not
depend on row order, batching or arrival time.

The score key is nearly unique, so the table is hash-partitioned on it once
and every later aggregation reuses that partitioning (one exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.classes import NUM_CLASSES
from verdure.functions.columns import elements, usable_vector

SCORE_KEY = ["run_id", "epoch", "split", "view", "image_id"]
STEP_KEY = ["run_id", "epoch", "step"]


def current_scores(raw: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """One usable score row per (run_id, epoch, split, view, image_id).

    Usable rows have ``k`` finite logits.  Per key the usable rows with the
    latest ``scored_at`` are kept; exact copies count once and different
    vectors at that instant are averaged element-wise.  ``copies`` counts all
    raw rows of the key, usable or not.
    """
    ls = [f"l{i}" for i in range(k)]
    rows = raw.select(
        *SCORE_KEY,
        "scored_at",
        usable_vector("logits", k).alias("usable"),
        *[e.alias(n) for e, n in zip(elements("logits", k), ls)],
    ).repartition(*SCORE_KEY)
    # Distinct vectors per key and instant (exact copies collapse here).
    distinct_vectors = rows.groupBy(*SCORE_KEY, "usable", "scored_at", *ls).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_instant = distinct_vectors.groupBy(*SCORE_KEY, "usable", "scored_at").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("vectors"),
        *[F.sum(n).alias(n) for n in ls],
    )
    # Usable instants are unique per key here, so ordering by the instant
    # picks one row; max_by keeps the aggregation hash-based.
    order = F.when(F.col("usable"), F.col("scored_at"))
    per_key = per_instant.groupBy(*SCORE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.max(order).alias("scored_at"),
        F.max_by("vectors", order).alias("vectors"),
        *[F.max_by(n, order).alias(n) for n in ls],
    )
    return per_key.where(F.col("scored_at").isNotNull()).select(
        *SCORE_KEY,
        F.array(*[F.col(n) / F.col("vectors") for n in ls]).alias("logits"),
        "scored_at",
        F.col("copies").cast("bigint"),
    )


def unusable_scores_per_run(raw: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Raw score rows per run, and how many of them are unusable."""
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~usable_vector("logits", k)).cast("long")).alias("unusable"),
    )


def resolve_step_log(raw: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, step) of the batch log.

    Rows sharing a log_id are one delivery.  Per step the latest
    ``logged_at`` wins (greatest log_id on a tie); ``relogged`` counts the
    extra deliveries of the step.
    """
    deliveries = (
        raw.repartition(*STEP_KEY)
        .groupBy(*STEP_KEY, "log_id")
        .agg(
            # rows sharing a log_id are identical copies
            F.struct(
                F.first("logged_at").alias("logged_at"),
                F.first("batch_rows").alias("batch_rows"),
                F.first("loss").alias("loss"),
                F.first("lr").alias("lr"),
            ).alias("r")
        )
    )
    per_step = deliveries.groupBy(*STEP_KEY).agg(
        F.max(
            F.struct(
                F.col("r.logged_at").alias("logged_at"),
                F.col("log_id"),
                F.col("r.batch_rows").alias("batch_rows"),
                F.col("r.loss").alias("loss"),
                F.col("r.lr").alias("lr"),
            )
        ).alias("w"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_step.select(
        *STEP_KEY,
        F.col("w.log_id").alias("log_id"),
        F.col("w.batch_rows").alias("batch_rows"),
        F.col("w.loss").alias("loss"),
        F.col("w.lr").alias("lr"),
        F.col("w.logged_at").alias("logged_at"),
        (F.col("deliveries") - 1).cast("bigint").alias("relogged"),
    )
