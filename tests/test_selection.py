"""Calibration, blend weights and resampled AUC against brute force on rows made
up for the tests."""

import numpy as np
import pytest

from verdure.operators.blending import fit_blend
from verdure.operators.calibration import best_temperatures
from verdure.operators.resampling import image_weights, resampled_mean_auc
from verdure.plans import selection
from verdure.plans.evaluation import best_epoch


def made_up_rows(seed, n, sharpness, ties=False):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 4, n)
    logits = rng.normal(size=(n, 4)) + 1.2 * np.eye(4)[labels]
    logits = np.round(logits) if ties else logits
    return labels, logits * sharpness


def mean_loss(labels, logits, temperature):
    z = logits / temperature
    z = z - z.max(axis=1, keepdims=True)
    return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]).mean())


def test_temperatures_have_the_least_loss_and_scale_with_the_logits(spark):
    labels, logits = made_up_rows(1, 300, 3.0)
    groups = {1: logits, 2: logits * 2 + 5, 3: np.zeros((300, 4)), 4: 9.0 * np.eye(4)[labels], 5: -9.0 * np.eye(4)[labels]}
    rows = [(g, int(y), [float(v) for v in z]) for g, zs in groups.items() for y, z in zip(labels, zs, strict=True)]
    found = {r.run_id: r for r in best_temperatures(spark.createDataFrame(rows, "run_id long, label int, logits array<double>"), ["run_id"]).collect()}
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 6001))
    best = grid[np.argmin([mean_loss(labels, logits, t) for t in grid])]
    assert found[1].n == 300
    assert found[1].temperature == pytest.approx(best, rel=2e-3)
    assert found[1].loss_after == pytest.approx(mean_loss(labels, logits, best), abs=1e-6)
    assert found[1].loss_before == pytest.approx(mean_loss(labels, logits, 1), abs=1e-9)
    assert found[2].temperature == pytest.approx(2 * found[1].temperature, rel=1e-3)
    assert [found[g].temperature for g in (3, 4, 5)] == [1, 0.05, 20]


def test_temperatures_of_no_rows(spark):
    assert best_temperatures(spark.createDataFrame([], "run_id long, label int, logits array<double>"), ["run_id"]).count() == 0


def weighted_auc(scores, positive, weights):
    above = (scores[:, None] > scores[None, :]) + 0.5 * (scores[:, None] == scores[None, :])
    up, down = weights * positive, weights * ~positive
    return up @ above @ down / (up.sum() * down.sum())


@pytest.mark.parametrize("ties", [False, True])
def test_resampled_auc_equals_pair_counting(spark, monkeypatch, ties):
    monkeypatch.setattr("verdure.operators.resampling.SLICE", 7)
    ids = [f"trn{i}" for i in range(80)]
    runs = {run: made_up_rows(run, 80, 1.0, ties) for run in (1, 2)}
    rows = [(run, i, int(y), [float(v) for v in z]) for run, (ys, zs) in runs.items() for i, y, z in zip(ids, ys, zs, strict=True)]
    table = spark.createDataFrame(rows, "run_id long, image_id string, label int, logits array<double>").repartition(3)
    found = {(r.run_id, r.resample): r.auc_mean for r in resampled_mean_auc(table, 5, 23).collect()}
    weights = image_weights(ids, 5, 23)
    assert len(found) == 10
    for run, (labels, logits) in runs.items():
        for b in range(5):
            expected = np.mean([weighted_auc(logits[:, c], labels == c, weights[:, b]) for c in range(4)])
            assert found[run, b] == pytest.approx(expected, abs=1e-9)


def test_resampled_auc_is_null_without_a_class(spark):
    rows = [(1, f"trn{i}", i % 3, [float(i), 1.0, 0.0, 2.0]) for i in range(9)]
    found = resampled_mean_auc(spark.createDataFrame(rows, "run_id long, image_id string, label int, logits array<double>"), 2, 23).collect()
    assert [r.auc_mean for r in found] == [None, None]


def test_blend_reaches_the_least_loss(spark):
    labels, _ = made_up_rows(0, 400, 1.0)
    rng = np.random.default_rng(5)
    logs = []
    for strength in (0.5, 1.0, 1.5, 0.0):
        z = rng.normal(size=(400, 4)) + strength * np.eye(4)[labels]
        logs.append(z[np.arange(400), labels] - np.log(np.exp(z).sum(axis=1)))
    # The last model repeats the third one, so that several weightings are best.
    logs = np.array([*logs, logs[2]]).T
    weights, loss = fit_blend(spark.createDataFrame([([float(v) for v in row],) for row in logs], "logs array<double>"), 5)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert loss == pytest.approx(-np.log(np.exp(logs) @ weights).mean(), abs=1e-9)
    slow = np.full(5, 0.2)
    for _ in range(20000):
        slow = slow * (np.exp(logs) / (np.exp(logs) @ slow)[:, None]).mean(axis=0)
    assert loss <= -np.log(np.exp(logs) @ slow).mean() + 1e-4


def test_blend_of_one_model_and_of_impossible_ones(spark):
    weights, loss = fit_blend(spark.createDataFrame([([-2.0],), ([-4.0],)], "logs array<double>"), 1)
    assert list(weights) == [1] and loss == pytest.approx(3)
    # Each model all but rules out what the other one is sure of.
    weights, loss = fit_blend(spark.createDataFrame([([-2000.0, 0.0],), ([0.0, -2000.0],)], "logs array<double>"), 2)
    assert weights == pytest.approx([0.5, 0.5]) and loss == pytest.approx(np.log(2))


def test_intervals_hold_the_best_epochs_of_the_leaderboard(spark, sf001):
    rows = {r.run_id: r for r in selection.leaderboard_intervals(spark, sf001, resamples=40).collect()}
    best = {r.run_id: r for r in best_epoch(spark, sf001).where("best_epoch is not null").collect()}
    assert rows.keys() == best.keys()
    for run, r in rows.items():
        assert (r.best_epoch, r.auc_mean) == (best[run].best_epoch, pytest.approx(best[run].best_auc_mean, abs=1e-9))
        assert r.low <= r.high
    assert sum(r.best_share for r in rows.values()) >= 1 - 1e-9
