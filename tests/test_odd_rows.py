"""Rows of odd shape must neither stop a job nor remove other rows."""

from __future__ import annotations

import glob

import numpy as np

from verdure.functions import pixels
from verdure.functions.columns import elements, usable_vector
from verdure.plans import labels
from verdure.streaming import jobs


def test_short_score_arrays_are_unusable_not_fatal(spark):
    df = spark.createDataFrame([(1, [0.1, 0.2]), (2, [0.1, 0.2, 0.3, 0.4]), (3, None), (4, [])], "id int, logits array<double>")
    found = {r["id"]: r for r in df.select("id", usable_vector("logits").alias("ok"), elements("logits")[3].alias("last")).collect()}
    assert {k for k, r in found.items() if r["ok"]} == {2}
    assert found[1]["last"] is None and found[2]["last"] == 0.4


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/leaf_labels.parquet").repartition(3).write.parquet(f"{scratch_dir}/leaf_labels.parquet")
    streamed = jobs.stream_label_upserts(spark, scratch_dir)
    assert streamed.count() == labels.ingest_labels(spark, sf0001).count() > 0


def test_no_patches_from_an_image_smaller_than_the_window():
    assert pixels.extract_patches(np.zeros((3, 1, 1)), 5, 5, 1, 1).size == 0


def test_flips_and_a_quarter_turn_move_pixels():
    x = np.arange(27, dtype=np.uint8).reshape(3, 3, 3)
    assert (pixels.flip(x, True, False) == x[:, ::-1]).all()
    assert (pixels.flip(x, False, True) == x[::-1]).all()
    assert (pixels.rotate_nearest(x, 90) == np.rot90(x)).all()
