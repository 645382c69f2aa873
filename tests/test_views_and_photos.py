"""From files to views, predictions and a trained head, on small images and tables
made up here."""

from __future__ import annotations

import itertools
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from verdure.functions import pixels as px
from verdure.operators.images import view_tensor
from verdure.operators.membership import rows_maybe_in, rows_not_in, rows_numbered
from verdure.plans import review
from verdure.plans.labels import current_labels, split_manifest_files
from verdure.plans.scores import current_scores
from verdure.sources.images import read_photo_folder
from verdure.sources.manifests import INDICATORS


@pytest.fixture(scope="module")
def images(spark):
    rng = np.random.default_rng(3)
    rows = [(f"i{k}", k % 4, 6 + k, 9, rng.integers(0, 256, (6 + k, 9, 3)).astype(np.uint8).tobytes()) for k in range(11)]
    return spark.createDataFrame(rows, "image_id string, label int, height int, width int, pixels binary")


def test_photos_keep_size_and_colour_order(spark, scratch_dir):
    jvm = spark.sparkContext._jvm
    colours = {"red": (230, 30, 20), "blue": (20, 40, 220)}
    for name, (r, g, b) in colours.items():
        image = jvm.java.awt.image.BufferedImage(24, 16, 1)
        for x, y in itertools.product(range(24), range(16)):
            image.setRGB(x, y, (r << 16) + (g << 8) + b)
        jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(f"{scratch_dir}/{name}.jpg"))
    with open(f"{scratch_dir}/text.jpg", "w") as out:
        out.write("no photo, made up for this test")
    got = {r.image_id: r for r in read_photo_folder(spark, scratch_dir).collect()}
    assert got.keys() == {"red", "blue", "text"} and got["text"].pixels is None and got["text"].height is None
    for name, colour in colours.items():
        found = px.to_image(got[name].height, got[name].width, got[name].pixels)
        assert found.shape == (16, 24, 3) and np.abs(found.astype(int) - colour).max() <= 4


def test_a_jittered_view_is_the_composition_of_its_steps():
    img = np.random.default_rng(5).integers(0, 256, (9, 9, 3)).astype(np.uint8)
    for angle, hflip, vflip, first in [(0.0, False, False, True), (17.5, True, False, False), (-90.0, False, True, True), (200.0, True, True, False)]:
        want = px.color_jitter(px.flip(px.rotate_nearest(img, angle), hflip, vflip), 0.9, 1.2, first)
        got = view_tensor(px.level_planes(img), 9, angle, hflip, vflip, 0.9, 1.2, first)
        assert (got == px.normalize(px.to_tensor(want))).all()


def test_wanted_rows_are_never_missed(spark):
    rows = spark.range(40_000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("bits"))
    found = rows_maybe_in(rows, "k", rows.where("k % 7 = 0").select("k"))
    assert found.where("k % 7 = 0").count() == 5715 and found.count() < 5715 + 400 and found.columns == rows.columns


def test_revision_impact_equals_a_walk(spark, odd):
    from verdure.sources.manifests import label_decisions

    decided: dict[str, dict] = {}
    for r in label_decisions(spark.read.parquet(f"{odd}/leaf_labels.parquet")).collect():
        decided.setdefault(r.image_id, {}).setdefault(r.labelled_at, set()).add(r.label)

    def label(image_id, until=None):
        at = [t for t in decided.get(image_id, {}) if until is None or t <= until]
        found = decided[image_id][max(at)] if at else set()
        return next(iter(found)) if len(found) == 1 else None

    want: dict[tuple, list] = {}
    for r in current_scores(spark, odd).where("split <> 'test'").collect():
        then, now = label(r.image_id, r.scored_at), label(r.image_id)
        best = int(np.argmax(r.logits))
        sums = want.setdefault((r.run_id, r.epoch, r.split), [0, 0, 0, 0, 0])
        for k, x in enumerate((then is not None, then == best, now is not None, now == best, None not in (then, now) and then != now)):
            sums[k] += x
    got = {(r.run_id, r.epoch, r.split): [r.n_then, round((r.accuracy_then or 0) * r.n_then), r.n_now, round((r.accuracy_now or 0) * r.n_now), r.changed] for r in review.label_revision_impact(spark, odd).collect()}
    assert got == {k: v for k, v in want.items() if v[0] + v[2]}


def test_blends_equal_pair_counting(spark, sf0001):
    labels = {r.image_id: r.label for r in current_labels(spark, sf0001).collect()}
    runs: dict[int, dict] = {}
    for r in current_scores(spark, sf0001).where("split = 'valid'").collect():
        runs.setdefault(r.run_id, {}).setdefault(r.epoch, {})[r.image_id] = np.exp(r.logits) / np.exp(r.logits).sum()
    last = {run: epochs[max(epochs)] for run, epochs in runs.items()}
    got = review.rank_run_blends(spark, sf0001).toPandas()
    assert len(got)
    for r in got.itertuples():
        both = [i for i in last[r.run_a] if i in last[r.run_b] and i in labels]
        p = np.array([r.weight_a * last[r.run_a][i] + (1 - r.weight_a) * last[r.run_b][i] for i in both])
        y = np.array([labels[i] for i in both])
        assert r.n == len(y) and r.accuracy == pytest.approx((p.argmax(axis=1) == y).mean())
        aucs = [np.mean([(a > b) + (a == b) / 2 for a in p[y == c, c] for b in p[y != c, c]]) if 0 < (y == c).sum() < len(y) else None for c in range(4)]
        assert np.isnan(r.auc_mean) if None in aucs else r.auc_mean == pytest.approx(np.mean(aucs))
    ranked = got.dropna(subset=["auc_mean"])
    assert ranked["rank"].tolist() == [1 + (ranked.auc_mean.round(9) > round(x, 9)).sum() for x in ranked.auc_mean]


def test_exact_membership_keeps_null_and_repeated_keys(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, null, id div 2) as k", "id as row")
    odd = rows.where("k % 3 = 0").select("k")
    assert sorted(r.row for r in rows_not_in(rows, "k", odd).collect()) == [i for i in range(3000) if i % 10 == 0 or i // 2 % 3]
    assert sorted(r.row for r in rows_numbered(rows, "row", rows.where("row % 7 = 0").select("row")).collect()) == list(range(0, 3000, 7))
