"""Exact ranks and prefix sums within groups, without one task per group.

``Window.partitionBy(group).orderBy(x)`` sorts each group inside one task,
so a group holding a third of the data would run on one core.  Here every
row first gets an order-preserving bucket; per-bucket totals are accumulated
over the small ``(group, bucket)`` table, and the row-level window runs
within ``(group, bucket)``, which spreads a hot group over many tasks.  The
result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def quantile_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = 1000,
) -> DataFrame:
    """Add ``_bucket``: an order-preserving bucket of ``order_col`` per group.

    Boundaries are approximate quantiles per group (a bounded-size sketch);
    the bucket is the number of boundaries strictly below the value, so equal
    values always share a bucket and larger values never get a smaller one.
    """
    if not group_cols:
        raise ValueError("quantile_buckets needs at least one group column")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.array_distinct(
            F.percentile_approx(F.col(order_col).cast("double"), probs, accuracy)
        ).alias("_bounds")
    )
    joined = df.join(bounds, on=list(group_cols), how="left")
    return joined.withColumn(
        "_bucket",
        F.size(F.filter("_bounds", lambda b: b < F.col(order_col).cast("double"))),
    ).drop("_bounds")


def exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    out_prefix: str = "before_",
) -> DataFrame:
    """For each row, the sums of ``value_cols`` over earlier rows of its group.

    Rows are ordered by ``bucket_col`` then ``order_cols``; the ordering must
    be strict within a group for the result to be well defined.
    """
    g = list(group_cols)
    totals = df.groupBy(*g, bucket_col).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_buckets = Window.partitionBy(*g).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g,
        bucket_col,
        *[F.coalesce(F.sum(f"_t_{v}").over(w_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    w_rows = Window.partitionBy(*g, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inner = df.select(
        "*",
        *[F.coalesce(F.sum(v).over(w_rows), F.lit(0)).alias(f"_i_{v}") for v in value_cols],
    )
    out = inner.join(offsets, on=[*g, bucket_col], how="inner")
    for v in value_cols:
        out = out.withColumn(f"{out_prefix}{v}", F.col(f"_o_{v}") + F.col(f"_i_{v}"))
    return out.drop(*[f"_o_{v}" for v in value_cols], *[f"_i_{v}" for v in value_cols])


def row_number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column | str],
    out_col: str = "rn",
) -> DataFrame:
    """Exact 1-based row number per group, ordered by ``bucket`` then ``order_cols``.

    ``bucket`` must be non-decreasing in the ordering (for a hash-derived
    uniform draw ``u``, ``floor(u * B)`` is such a bucket).
    """
    with_b = df.withColumn("_bucket", bucket).withColumn("_one", F.lit(1))
    ranked = exclusive_prefix_sum(with_b, group_cols, "_bucket", order_cols, ["_one"], "_before")
    return ranked.withColumn(out_col, F.col("_before_one") + 1).drop("_bucket", "_one", "_before_one")
