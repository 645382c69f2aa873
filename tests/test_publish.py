"""Published files read back with explicit schemas equal the jobs' rows."""

from __future__ import annotations

import os

import pytest

from tests.oracle import _close, _norm, _sort_key
from verdure.plans import evaluation, publish


def _rows(df, cols):
    return sorted([tuple(_norm(r[c]) for c in cols) for r in df.collect()], key=_sort_key)


def test_f1_history_round_trip(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "f1")
    publish.publish_f1_histories(spark, sf0001, path)
    back = publish.read_f1_history(spark, path)
    assert back.columns[:6] == ["Epoch", "Accuracy", "F1 Weighted", "F1 Macro", "F1 Micro", "Loss"]
    hist = evaluation.f1_history(spark, sf0001)
    want = _rows(hist, ["run_id", "split", "epoch", "accuracy", "loss"])
    got = _rows(back.selectExpr("run_id", "split", "Epoch AS epoch", "Accuracy AS accuracy", "Loss AS loss"),
                ["run_id", "split", "epoch", "accuracy", "loss"])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w, 1e-12, 1e-12)
