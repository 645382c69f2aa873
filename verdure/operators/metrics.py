"""Classification metrics over scored rows, for any grouping at once.

Every function takes a DataFrame of scored rows with a ``label`` column and a
score array, plus the grouping keys (for example run, epoch and split), so a
single job evaluates every model, epoch and split.  Counting metrics are
derived from the confusion counts, a tiny table after one partially
aggregated ``groupBy``.  ROC AUC is exact: ties count one half, and the ranks
come from the bucketed prefix sums of :mod:`verdure.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.classes import NUM_CLASSES
from verdure.functions.columns import (
    cross_entropy,
    first_argmax,
    smoothed_cross_entropy,
    softmax,
)
from verdure.operators.ranking import DEFAULT_BUCKETS, quantile_buckets


def with_prediction(df: DataFrame, score_col: str = "logits", k: int = NUM_CLASSES) -> DataFrame:
    """Add ``predicted``, the first maximum of the scores."""
    return df.withColumn("predicted", first_argmax(score_col, k))


def confusion_counts(
    scored: DataFrame, group_cols: Sequence[str], k: int = NUM_CLASSES, zeros: bool = True
) -> DataFrame:
    """n per (group, label, predicted), all k*k cells (zeros included).

    One aggregation per group sums the k*k cell indicators, then the cells
    are unpivoted; no grid join is needed for the empty cells.
    """
    g = list(group_cols)
    cells = [(a, b) for a in range(k) for b in range(k)]
    agg = scored.groupBy(*g).agg(
        *[
            F.sum(((F.col("label") == a) & (F.col("predicted") == b)).cast("long")).alias(f"c{a}_{b}")
            for a, b in cells
        ]
    )
    stack = F.inline(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"), F.col(f"c{a}_{b}").alias("n")) for a, b in cells
    ]))
    out = agg.select(*g, stack).select(*g, "label", "predicted", F.col("n").cast("bigint"))
    return out if zeros else out.where(F.col("n") > 0)


def per_class_counts(scored: DataFrame, group_cols: Sequence[str], k: int = NUM_CLASSES) -> DataFrame:
    """support, predicted_n and tp per (group, class_id), all k classes present,
    from one aggregation per group."""
    g = list(group_cols)
    label, pred = F.col("label"), F.col("predicted")
    agg = scored.groupBy(*g).agg(
        *[F.sum((label == c).cast("long")).alias(f"s{c}") for c in range(k)],
        *[F.sum((pred == c).cast("long")).alias(f"p{c}") for c in range(k)],
        *[F.sum(((label == c) & (pred == c)).cast("long")).alias(f"t{c}") for c in range(k)],
    )
    stack = F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("class_id"),
            F.col(f"s{c}").alias("support"),
            F.col(f"p{c}").alias("predicted_n"),
            F.col(f"t{c}").alias("tp"),
        )
        for c in range(k)
    ]))
    return agg.select(*g, stack).select(
        *g,
        F.col("class_id").cast("int"),
        F.col("support").cast("bigint"),
        F.col("predicted_n").cast("bigint"),
        F.col("tp").cast("bigint"),
    )


def _f1(tp, support, predicted_n):
    denom = support + predicted_n  # = 2tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * tp / denom)


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str], k: int = NUM_CLASSES, extra_aggs: Sequence = ()
) -> DataFrame:
    """n, accuracy and weighted, macro and micro F1 per group.

    Per class F1 = 2tp / (2tp + fp + fn), 0 when the denominator is 0; the
    macro mean covers all k declared classes, absent ones included.  All
    counts come from one partially aggregated pass over the rows.
    """
    g = list(group_cols)
    label, pred = F.col("label"), F.col("predicted")
    agg = scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum((label == c).cast("long")).alias(f"s{c}") for c in range(k)],
        *[F.sum((pred == c).cast("long")).alias(f"p{c}") for c in range(k)],
        *[F.sum(((label == c) & (pred == c)).cast("long")).alias(f"t{c}") for c in range(k)],
        *[agg_col.alias(name) for name, agg_col in extra_aggs],
    )
    f1 = [_f1(F.col(f"t{c}"), F.col(f"s{c}"), F.col(f"p{c}")) for c in range(k)]
    tp = sum((F.col(f"t{c}") for c in range(1, k)), F.col("t0"))
    weighted = sum((f1[c] * F.col(f"s{c}") for c in range(1, k)), f1[0] * F.col("s0"))
    denom = sum((F.col(f"s{c}") + F.col(f"p{c}") for c in range(1, k)), F.col("s0") + F.col("p0"))
    return agg.where(F.col("n") > 0).select(
        *g,
        F.col("n").cast("bigint"),
        (tp / F.col("n")).alias("accuracy"),
        (weighted / F.col("n")).alias("f1_weighted"),
        (sum(f1[1:], f1[0]) / F.lit(float(k))).alias("f1_macro"),
        (2.0 * tp / denom).alias("f1_micro"),
        *[F.col(name) for name, _ in extra_aggs],
    )


def per_class_scores(scored: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """Long form (group, class_id, score, pos, neg) of the score array."""
    g = list(group_cols)
    return scored.select(
        *g, "label", F.posexplode(score_col).alias("class_id", "score")
    ).select(
        *g,
        F.col("class_id").cast("int"),
        F.col("score"),
        (F.col("label") == F.col("class_id")).cast("long").alias("pos"),
        (F.col("label") != F.col("class_id")).cast("long").alias("neg"),
    )


def auc_from_long(
    long: DataFrame, group_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact one-vs-rest AUC per (group, class_id) from long-form scores.

    auc = sum over distinct scores of pos * (below + neg / 2) / (P * N), where
    ``below`` counts negatives with a strictly lower score; null when P or N
    is 0.  Scores are split into order-preserving buckets per group; the
    running count of negatives runs within (group, bucket), and the negatives
    of earlier buckets are added on the small per-bucket table, so a hot
    group spreads over many tasks and no offset is joined back to rows.
    """
    g = [*group_cols, "class_id"]
    per_value = long.groupBy(*g, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    bucketed = quantile_buckets(per_value, g, "score", buckets)
    w_in = Window.partitionBy(*g, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.withColumn("_within", F.coalesce(F.sum("neg").over(w_in), F.lit(0)))
    per_bucket = inner.groupBy(*g, "_bucket").agg(
        F.sum("pos").alias("p_b"),
        F.sum("neg").alias("n_b"),
        F.sum(F.col("pos") * (F.col("_within") + F.col("neg") / 2.0)).alias("w_b"),
    )
    w_prev = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_offset", F.coalesce(F.sum("n_b").over(w_prev), F.lit(0)))
    agg = per_bucket.groupBy(*g).agg(
        F.sum("p_b").alias("positives"),
        F.sum("n_b").alias("negatives"),
        F.sum(F.col("p_b") * F.col("_offset") + F.col("w_b")).alias("u"),
    )
    return agg.select(
        *g,
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("u") / (F.col("positives") * F.col("negatives")),
        ).alias("auc"),
    )


def roc_auc_by_class(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "logits",
    k: int = NUM_CLASSES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact per-class AUC on raw logits (``score='logits'``) or softmax
    probabilities (``score='probs'``) per group."""
    if score == "probs":
        scored = scored.withColumn("_probs", softmax("logits", k))
        col = "_probs"
    elif score == "logits":
        col = "logits"
    else:
        col = score
    return auc_from_long(per_class_scores(scored, group_cols, col), group_cols, buckets)


def mean_auc(per_class: DataFrame, group_cols: Sequence[str], classes: Sequence[int] | None = None) -> DataFrame:
    """Plain mean of the chosen classes' AUC per group; null if any is null."""
    g = list(group_cols)
    sel = per_class if classes is None else per_class.where(F.col("class_id").isin(list(classes)))
    return sel.groupBy(*g).agg(
        F.when(F.count("auc") == F.count(F.lit(1)), F.avg("auc")).alias("auc_mean")
    )


def row_losses(scored: DataFrame, eps_col: str | None = None, k: int = NUM_CLASSES) -> DataFrame:
    """Add ``ce`` and ``loss`` (smoothed with the per-row ``eps_col``)."""
    out = scored.withColumn("ce", cross_entropy("logits", "label", k))
    if eps_col is None:
        return out.withColumn("loss", F.col("ce"))
    return out.withColumn(
        "loss", smoothed_cross_entropy("logits", "label", F.coalesce(F.col(eps_col), F.lit(0.0)), k)
    )


def per_class_report(
    scored: DataFrame, group_cols: Sequence[str], k: int = NUM_CLASSES
) -> DataFrame:
    """support, predicted_n, tp, precision, recall, F1, AUC and mean loss per class."""
    g = list(group_cols)
    counts = per_class_counts(scored, g, k)
    auc = roc_auc_by_class(scored, g, "logits", k).select(*g, "class_id", "auc")
    loss = (
        scored.withColumn("ce", cross_entropy("logits", "label", k))
        .groupBy(*g, F.col("label").cast("int").alias("class_id"))
        .agg(F.avg("ce").alias("mean_loss"))
    )
    return (
        counts.join(auc, on=[*g, "class_id"], how="left")
        .join(loss, on=[*g, "class_id"], how="left")
        .select(
            *g,
            "class_id",
            "support",
            "predicted_n",
            "tp",
            F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).alias("precision"),
            F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
            _f1(F.col("tp"), F.col("support"), F.col("predicted_n")).alias("f1"),
            "auc",
            F.when(F.col("support") > 0, F.col("mean_loss")).alias("mean_loss"),
        )
    )


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str],
    eps_col: str | None = None,
    k: int = NUM_CLASSES,
    loss_fn=None,
    extra_metrics: Sequence = (),
) -> DataFrame:
    """Mean loss, accuracy, F1 scores and mean AUC per group, in one plan.

    ``scored`` must already carry ``label``, ``logits`` and ``predicted``.
    ``loss_fn(logits, label) -> Column`` replaces the built-in loss, and
    ``extra_metrics`` adds ``(name, aggregate Column)`` pairs computed in the
    same aggregation as the counts.
    """
    g = list(group_cols)
    rows = row_losses(scored, eps_col, k)
    if loss_fn is not None:
        rows = rows.withColumn("loss", loss_fn(F.col("logits"), F.col("label")))
    cls = classification_metrics(rows, g, k, [("loss", F.avg("loss")), *extra_metrics])
    auc = mean_auc(roc_auc_by_class(scored, g, "logits", k), g)
    return cls.join(auc, on=g).select(
        *g, "n", "loss", "accuracy", "f1_weighted", "f1_macro", "f1_micro", "auc_mean", *[n for n, _ in extra_metrics]
    )


def approx_auc_from_long(long: DataFrame, group_cols: Sequence[str], bins: int = 200, accuracy: int = 1000) -> DataFrame:
    """Per-class AUC from a bounded-memory histogram of the scores.

    Bin edges are approximate quantiles of the negatives' scores, so the gap
    between two edges holds about N / bins negatives.  Pairs in different
    bins are ordered exactly and pairs within a bin count one half, so the
    error is at most sum_b pos_b * neg_b / (2 P N) <= 1 / (2 * bins) plus the
    sketch's rank error.  Positives and negatives are exact.
    """
    g = [*group_cols, "class_id"]
    probs = [i / bins for i in range(1, bins)]
    edges = long.where(F.col("neg") > 0).groupBy(*g).agg(
        F.array_distinct(F.percentile_approx("score", probs, accuracy)).alias("_edges")
    )
    # Scores equal to an edge get their own bin (2i + 1), scores strictly
    # between edges the bin in between (2i), so exact ties are never mixed
    # with near values and small groups (all negatives are edges) are exact.
    below = F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col("score"))), F.lit(0))
    on_edge = F.coalesce(F.array_contains("_edges", F.col("score")), F.lit(False)).cast("int")
    binned = long.join(edges, on=g, how="left").withColumn("_bin", below * 2 + on_edge)
    hist = binned.groupBy(*g, "_bin").agg(F.sum("pos").alias("p_b"), F.sum("neg").alias("n_b"))
    w_prev = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("n_b").over(w_prev), F.lit(0)))
    agg = hist.groupBy(*g).agg(
        F.sum("p_b").alias("positives"),
        F.sum("n_b").alias("negatives"),
        F.sum(F.col("p_b") * (F.col("_below") + F.col("n_b") / 2.0)).alias("u"),
    )
    return agg.select(
        *g,
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("u") / (F.col("positives") * F.col("negatives")),
        ).alias("auc"),
    )
