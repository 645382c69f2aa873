"""ROC AUC under many weightings of the images at once.

Scores are sorted once over the whole cluster.  Each task walks through its
stretch of the order in batches and adds up, for every weighting, what the
stretch holds; the stretches of a group are joined by prefix sums over a small
table.  A large group thus spreads over many tasks, and no task holds more than
one batch of weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.operators.metrics import per_class_scores

#: Rows whose weights are in memory together.
SLICE = 4096


def image_weights(ids: Sequence[str], resamples: int, seed: int) -> np.ndarray:
    """One row of exponential weights per id, the same wherever the id occurs."""
    prefixes = [f"{seed}:boot:{b}:".encode() for b in range(resamples)]
    draws = np.empty((len(ids), resamples))
    for i, name in enumerate(ids):
        raw = name.encode()
        digests = b"".join(hashlib.md5(p + raw).digest()[:4] for p in prefixes)
        draws[i] = np.frombuffer(digests, dtype=">u4")
    return -np.log1p(-draws / 2**32)


class Stretch:
    """Sums over rows of one group and class in ascending order of score.

    ``won`` adds up, for every positive, the negatives below it and half of those
    at its score, all by weight.
    """

    def __init__(self, group: int, class_id: int, first: float, resamples: int):
        self.key, self.first, self.score = (group, class_id), first, first
        self.positives, self.negatives, self.won, self.tied_positives, self.tied_negatives = np.zeros((5, resamples))

    def add(self, scores: np.ndarray, positive: np.ndarray, weights: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
        up = np.add.reduceat(weights * positive[:, None], starts)
        down = np.add.reduceat(weights * ~positive[:, None], starts)
        if scores[0] == self.score:
            up[0] += self.tied_positives
            down[0] += self.tied_negatives
        else:
            self.close()
        # The last score may go on in the next batch.
        below = self.negatives + np.cumsum(down, axis=0) - down
        self.won += (up[:-1] * (below[:-1] + down[:-1] / 2)).sum(axis=0)
        self.positives += up[:-1].sum(axis=0)
        self.negatives += down[:-1].sum(axis=0)
        self.score, self.tied_positives, self.tied_negatives = scores[-1], up[-1], down[-1]

    def close(self) -> None:
        self.won += self.tied_positives * (self.negatives + self.tied_negatives / 2)
        self.positives += self.tied_positives
        self.negatives += self.tied_negatives
        self.tied_positives = self.tied_negatives = np.zeros(len(self.won))

    def record(self) -> dict:
        self.close()
        return {"run_id": self.key[0], "class_id": self.key[1], "first": self.first, "p": self.positives.tolist(), "n": self.negatives.tolist(), "won": self.won.tolist()}


def resampled_mean_auc(scored: DataFrame, resamples: int, seed: int) -> DataFrame:
    """``(run_id, resample, auc_mean)`` of rows ``(run_id, image_id, label, logits)``:
    the plain mean of the one-vs-rest AUCs, null if one of them has no weight on
    either side."""
    schema = "run_id long, class_id int, first double, p array<double>, n array<double>, won array<double>"
    columns = ["run_id", "class_id", "first", "p", "n", "won"]
    types = pa.schema([("run_id", pa.int64()), ("class_id", pa.int32()), ("first", pa.float64()), *[(c, pa.list_(pa.float64())) for c in columns[3:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = None
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                group, class_id, score, positive = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
                weights = image_weights(batch.column(4).to_pylist(), resamples, seed)
                new = np.r_[True, (group[1:] != group[:-1]) | (class_id[1:] != class_id[:-1])]
                starts = np.flatnonzero(new)
                for a, b in zip(starts, [*starts[1:], len(group)], strict=True):
                    key = (int(group[a]), int(class_id[a]))
                    if stretch is None or stretch.key != key:
                        if stretch is not None:
                            yield pa.RecordBatch.from_pylist([stretch.record()], types)
                        stretch = Stretch(*key, float(score[a]), resamples)
                    stretch.add(score[a:b], positive[a:b], weights[a:b])
        if stretch is not None:
            yield pa.RecordBatch.from_pylist([stretch.record()], types)

    order = ["run_id", "class_id", "score"]
    # Adding zero makes a negative zero equal to zero for the sort as well.
    long = per_class_scores(scored, ["run_id", "image_id"], "logits").select(
        "run_id", "class_id", (F.col("score") + F.lit(0.0)).alias("score"), (F.col("pos") == 1).alias("positive"), "image_id"
    )
    stretches = long.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)
    each = stretches.select("run_id", "class_id", "first", F.posexplode(F.arrays_zip("p", "n", "won")).alias("resample", "of")).select("run_id", "class_id", "first", "resample", "of.*")
    earlier = Window.partitionBy("run_id", "class_id", "resample").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("below", F.coalesce(F.sum("n").over(earlier), F.lit(0.0)))
    sums = each.groupBy("run_id", "class_id", "resample").agg(F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(F.col("won") + F.col("p") * F.col("below")).alias("won"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("won") / (F.col("p") * F.col("n")))
    return sums.groupBy("run_id", "resample").agg(F.when(F.count(auc) == F.count("*"), F.avg(auc)).alias("auc_mean"))
