"""Column functions, exact ranks and AUC, splits and schedules against
brute-force computations on small rows built here (ties, nulls, hot groups)."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdure.functions import columns as C
from verdure.operators import metrics, ranking
from verdure.operators.schedules import cosine_warmup_lr, one_cycle_lr


def test_score_functions_hand_values(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0, -1.0], 0), ([1000.0, -1000.0, 0.0, 1000.0], 3)], "logits array<double>, label int")
    r = df.select(
        C.softmax("logits").alias("p"),
        C.log_softmax("logits").alias("lp"),
        C.cross_entropy("logits", "label").alias("ce"),
        C.smoothed_cross_entropy("logits", "label", 0.1).alias("sce"),
        C.smoothed_cross_entropy("logits", "label", 0.0).alias("sce0"),
        C.first_argmax("logits").alias("am"),
    ).collect()
    assert [round(v, 6) for v in r[0].p] == [0.643914, 0.236883, 0.087144, 0.032059]
    assert round(r[0].ce, 6) == 0.440190
    assert round(r[0].sce, 6) == 0.590190
    assert r[0].sce0 == pytest.approx(r[0].ce)
    assert all(math.isfinite(v) and v <= 0 for v in r[1].lp)
    assert r[1].am == 0  # tie between classes 0 and 3 goes to the lower class
    assert sum(r[1].p) == pytest.approx(1.0)


def test_uniform_draw_matches_md5(spark):
    r = spark.range(1).select(C.uniform_draw(F.lit("23:split:0")).alias("u")).first()
    assert r.u == pytest.approx(3965549285 / 2**32)


def test_first_argmax_all_ties(spark):
    df = spark.createDataFrame([([1.0, 1.0, 1.0, 1.0],), ([0.0, 2.0, 2.0, 1.0],)], "logits array<double>")
    assert [r.a for r in df.select(C.first_argmax("logits").alias("a")).collect()] == [0, 1]


def test_row_number_within_matches_sort_with_hot_group(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", rng.random(), f"id{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, u double, id string")
    ranked = ranking.row_number_within(df, ["g"], F.floor(F.col("u") * 16), ["u", "id"], "rn").collect()
    got = {(r.g, r.id): r.rn for r in ranked}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(members, 1):
            assert got[(g, r[2])] == i


def _pair_auc(scores, labels, k):
    pos = [s for s, y in zip(scores, labels) if y == k]
    neg = [s for s, y in zip(scores, labels) if y != k]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def test_exact_and_approximate_auc_against_pair_counting(spark):
    rng = random.Random(2)
    rows = []
    for g in range(3):
        n = [300, 40, 5][g]
        for i in range(n):
            label = rng.randrange(4) if g != 2 else 1  # group 2 has one class only
            logits = [round(rng.gauss(0, 1) + (1.0 if label == c else 0.0), 1) for c in range(4)]  # rounded: many ties
            rows.append((g, label, logits))
    df = spark.createDataFrame(rows, "g int, label int, logits array<double>")
    exact = {(r.g, r.class_id): r for r in metrics.roc_auc_by_class(df, ["g"], buckets=8).collect()}
    long = metrics.per_class_scores(df, ["g"], "logits")
    approx = {(r.g, r.class_id): r for r in metrics.approx_auc_from_long(long, ["g"], bins=50).collect()}
    for g in range(3):
        sub = [r for r in rows if r[0] == g]
        for k in range(4):
            want = _pair_auc([r[2][k] for r in sub], [r[1] for r in sub], k)
            got = exact[(g, k)]
            assert got.positives == sum(1 for r in sub if r[1] == k)
            if want is None:
                assert got.auc is None and approx[(g, k)].auc is None
            else:
                assert got.auc == pytest.approx(want, abs=1e-12)
                assert abs(approx[(g, k)].auc - want) <= 0.01


def test_confusion_and_f1_against_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(3), rng.randrange(4)) for _ in range(200)]  # class 3 never a label
    df = spark.createDataFrame([(1, y, p) for y, p in rows], "g int, label int, predicted int")
    m = metrics.classification_metrics(df, ["g"]).first()
    f1 = []
    for k in range(4):
        tp = sum(1 for y, p in rows if y == k and p == k)
        fp = sum(1 for y, p in rows if y != k and p == k)
        fn = sum(1 for y, p in rows if y == k and p != k)
        f1.append(0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn))
    support = [sum(1 for y, _ in rows if y == k) for k in range(4)]
    assert m.accuracy == pytest.approx(sum(1 for y, p in rows if y == p) / len(rows))
    assert m.f1_macro == pytest.approx(sum(f1) / 4)
    assert m.f1_weighted == pytest.approx(sum(a * b for a, b in zip(f1, support)) / len(rows))
    assert m.f1_micro == pytest.approx(m.accuracy)
    cm = metrics.confusion_counts(df, ["g"]).collect()
    assert len(cm) == 16 and sum(r.n for r in cm) == len(rows)


def test_schedule_laws(spark):
    df = spark.createDataFrame([(0,), (455,), (2730,), (1000,)], "t int")
    r = df.select(
        "t", cosine_warmup_lr(F.lit(8e-4), F.col("t"), F.lit(2730.0), F.lit(455.0)).alias("lr")
    ).collect()
    got = {x.t: x.lr for x in r}
    assert got[0] == 0 and got[455] == pytest.approx(8e-4) and got[2730] == pytest.approx(0, abs=1e-15)
    steps = spark.range(0, 101).select(F.col("id").alias("t"))
    oc = [x.lr for x in steps.select(one_cycle_lr(F.lit(6e-3), F.col("t"), F.lit(100.0)).alias("lr")).orderBy("t").collect()]
    assert max(oc) == pytest.approx(6e-3) and int(np.argmax(oc)) == 25
    assert min(oc) == pytest.approx(1e-3)


def test_hot_group_is_spread_over_balanced_buckets(spark):
    # one group holds a third of all rows, with heavy value repetition
    rng = random.Random(9)
    hot = [("hot", round(rng.gauss(0, 1), 2)) for _ in range(6000)]
    cold = [(f"g{i % 40}", rng.random()) for i in range(12000)]
    df = spark.createDataFrame(hot + cold, "g string, v double")
    per_value = df.groupBy("g", "v").count()
    b = ranking.quantile_buckets(per_value, ["g"], "v", buckets=32)
    sizes = [r["count"] for r in b.where(F.col("g") == "hot").groupBy("_bucket").agg(F.sum("count").alias("count")).collect()]
    assert len(sizes) >= 24
    assert max(sizes) <= 3 * (6000 / 32)
    # buckets are order-preserving: every value of a lower bucket is below every value of a higher one
    edges = b.where(F.col("g") == "hot").groupBy("_bucket").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("_bucket").collect()
    assert all(a.hi < c.lo for a, c in zip(edges, edges[1:]))
