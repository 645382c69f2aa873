"""Mixing sources to targets, on rows made up here."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from verdure.llm import mixing


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "b", "ß", None]), int(rng.lognormvariate(4, 1.2)), 1) for k in range(3000)]
    rows += [(5000 + k, "copies", 50, 1) for k in range(9000)]  # one size holds most rows
    rows += [(9, "a", 0, 1), (9, "a", 70, 1), (9, "a", 70, 1), (None, "b", 20, 1), (1, "empty", 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, copies int").repartition(5)


def test_each_source_comes_near_its_target(spark, sized):
    want = {"a": 20_000.0, "b": 90_000.0, "ß": 1.0, None: 1e9, "copies": 600_000.0, "empty": 5.0}
    targets = spark.createDataFrame(list(want.items()), "source string, target double")
    runs = [mixing.copies_for_targets(sized.repartition(n), targets).collect() for n in (3, 7)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1])) and len(runs[0]) == sized.count()
    taken, size, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in runs[0]:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        size[r.source] += r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
    for source, target in want.items():
        assert abs(taken[source] - min(target, 2 * size[source])) <= max(0.002 * target, 60 if source != "copies" else 25), source


def test_rates_are_exponentially_tilted(spark):
    # Sizes 10 and 40 in equal numbers: odds of a copy of two must be exp(x) and exp(4 x).
    rows = [(k, "s", 10 if k % 2 else 40) for k in range(40_000)]
    targets = spark.createDataFrame([("s", 600_000.0)], "source string, target double")
    got = mixing.copies_for_targets(spark.createDataFrame(rows, "doc_id long, source string, size long"), targets)
    rate = {r["size"]: r.rate for r in got.groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    odds = {s: math.log(x / (2 - x)) for s, x in rate.items()}
    assert odds[40] == pytest.approx(4 * odds[10], rel=0.02)


def test_shares_follow_weights_up_to_the_limit(spark):
    size = {"a": 100, "b": 1000, "c": 400, "d": 5000, "e": 0, None: 3000}
    got = {r.source: r.target for r in mixing.target_shares(spark.createDataFrame(list(size.items()), "source string, source_size long"), 1.5).collect()}
    weight = dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2], strict=True))
    assert sum(got.values()) == pytest.approx(1.5 * 9500)
    level = {got[s] / weight[s] for s in size if got[s] < 2 * size[s]}
    assert max(level) == pytest.approx(min(level)) and all(got[s] <= 2 * size[s] and 2 * size[s] <= weight[s] * max(level) * (1 + 1e-9) for s in size if got[s] / weight[s] not in level)


def test_the_mix_holds_whole_texts(spark):
    docs = spark.createDataFrame([(1, "x y", 7), (2, None, 8), (None, "z", 9), (3, "w", 1)], "doc_id long, text string, times int")
    copies = spark.createDataFrame([(1, 2), (2, 1), (3, 0), (None, 2)], "doc_id long, copies long")
    assert sorted(map(tuple, mixing.mixed(docs, copies).collect())) == [(1, "x y", 7), (1, "x y", 7), (2, None, 8)]


def test_all_documents_are_mixed(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = mixing.mix_documents(spark, odd)
    assert got.count() == docs.count() and got.where("taken > 2 * size").count() == 0
    sources = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    assert sources.where("abs(taken - target) > 0.01 * target + 10").count() == 0
    nothing = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.copies_for_targets(nothing, spark.createDataFrame([], "source string, target double")).count() == 0
    assert mixing.target_shares(nothing.select("source", F.col("size").alias("source_size")), 1.5).count() == 0
