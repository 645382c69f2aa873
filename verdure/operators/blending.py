"""Weights of a blend of models, fitted to the labels of the images they scored.

The log loss of a blend is convex in its weights.  Spark sums the loss, its slope
and its curvature over all images; only these numbers, whose count depends on the
models alone, reach the driver, which picks the next weights from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Measured:
    """Mean loss at some weights; ``ratio`` is minus its slope for each model."""

    loss: float
    ratio: np.ndarray
    curvature: np.ndarray

    @property
    def gap(self) -> float:
        """The loss is no more than this above the least one, as it is convex."""
        return float(self.ratio.max() - 1)


def measure(rows: DataFrame, weights: np.ndarray) -> Measured:
    """The blend's loss over ``rows``, whose ``logs`` hold each model's log
    probability of the true class."""
    m = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + m + m * m)
        for batch in batches:
            if batch.num_rows:
                logs = batch.column(0).flatten().to_numpy().reshape(-1, m)
                top = logs.max(axis=1, keepdims=True)
                with np.errstate(divide="ignore", invalid="ignore"):
                    likely = np.exp(logs - top)
                    blend = likely @ weights
                    ratio = likely / blend[:, None]
                    total += np.r_[len(logs), -(top[:, 0] + np.log(blend)).sum(), ratio.sum(axis=0), (ratio.T @ ratio).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    sums = rows.select("logs").mapInArrow(run, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    total = np.array([r.value for r in sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])
    total = total[1:] / total[0]
    return Measured(float(total[0]), total[1 : m + 1], total[m + 1 :].reshape(m, m))


def onto_simplex(x: np.ndarray) -> np.ndarray:
    """The nearest weights of 0 or more that sum to 1."""
    falling = np.sort(x)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(x) + 1)
    return np.maximum(x - excess[np.flatnonzero(falling > excess)[-1]], 0)


def least_of_model(weights: np.ndarray, at: Measured, rounds: int = 2000) -> np.ndarray:
    """Weights with about the least value of the quadratic model around ``weights``,
    by accelerated projected gradient steps."""
    size = np.linalg.norm(at.curvature, 2)
    now = ahead = weights
    pace = 1.0
    for _ in range(rounds):
        slope = at.curvature @ (ahead - weights) - at.ratio
        after = onto_simplex(ahead - slope / size)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = after + (pace - 1) / faster * (after - now)
        now, pace = after, faster
    return now


def fit_blend(rows: DataFrame, models: int, tolerance: float = 5e-5) -> tuple[np.ndarray, float]:
    """Weights whose loss is at most ``tolerance`` above the least, and that loss.

    Steps go to the least point of a quadratic model, halved until the loss falls.
    Where that fails, scaling each weight by its ratio never makes the loss rise.
    """
    weights = np.full(models, 1 / models)
    at = measure(rows, weights)
    while at.gap > tolerance:
        towards = least_of_model(weights, at) - weights
        for step in (1.0, 0.5, 0.25, 0.125, 0.0):
            trial = weights + step * towards if step else weights * at.ratio
            trial = trial / trial.sum()
            found = measure(rows, trial)
            if found.loss < at.loss - 0.01 * step * float(at.ratio @ towards) or not step:
                break
        weights, at = trial, found
    return weights, at.loss
