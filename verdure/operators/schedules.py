"""Learning-rate schedules as column expressions over a step column.

* cosine warm-up: factor t / max(1, w) while t < w, then
  max(0, 0.5 * (1 + cos(pi * (t - w) / max(1, T - w))));
* one-cycle: linear from lr/6 up to lr over U = floor(H/2) steps, linear back
  down until H = floor(T/2), then hold lr/6 (a zero-length phase is skipped);
* constant: the base rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine_warmup_lr(base_lr: Column, t: Column, total: Column, warmup: Column) -> Column:
    t = t.cast("double")
    warm = t / F.greatest(F.lit(1.0), warmup)
    decay = F.greatest(
        F.lit(0.0),
        0.5 * (1.0 + F.cos(F.lit(math.pi) * (t - warmup) / F.greatest(F.lit(1.0), total - warmup))),
    )
    return base_lr * F.when(t < warmup, warm).otherwise(decay)


def one_cycle_lr(base_lr: Column, t: Column, total: Column) -> Column:
    h = F.floor(total / 2)
    u = F.floor(h / 2)
    hi = base_lr
    lo = base_lr / 6.0
    t = t.cast("double")
    return (
        F.when(t < u, lo + (hi - lo) * t / u)
        .when(t < h, hi - (hi - lo) * (t - u) / (h - u))
        .otherwise(lo)
    )


def schedule_lr(schedule: Column, base_lr: Column, t: Column, total: Column, warmup: Column) -> Column:
    """Rate at step ``t`` for a run's declared schedule; null if unknown."""
    return (
        F.when(schedule == "cosine_warmup", cosine_warmup_lr(base_lr, t, total, warmup))
        .when(schedule == "one_cycle", one_cycle_lr(base_lr, t, total))
        .when(schedule == "constant", base_lr)
    )


def geometric_sweep_lr(step: Column, start: float, end: float, steps: int) -> Column:
    """start * (end / start) ** (step / (steps - 1)): a rising rate sweep."""
    return F.lit(start) * F.pow(F.lit(end / start), step.cast("double") / float(steps - 1))
