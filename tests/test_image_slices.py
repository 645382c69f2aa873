"""Image jobs hold few images at a time, whatever the size of their input batches."""

from __future__ import annotations

import pandas as pd

from verdure.operators import images as ops
from verdure.sources import images as source


def test_decoded_pixels_leave_in_small_slices():
    found = [len(part) for part in source._decode_batches(iter([pd.Series([b""] * 150), pd.Series([b""])]))]
    assert found == [64, 64, 22, 1]


def test_patches_leave_as_rows_not_as_one_list_an_image(spark):
    images = spark.createDataFrame([("a", 2, 3, bytes(range(18)))], "image_id string, height int, width int, pixels binary")
    patches = ops.extract_patches(images)
    assert "Generate" not in patches._jdf.queryExecution().toString()
    assert [(r.out_y, r.out_x) for r in patches.orderBy("out_y", "out_x").collect()] == [(y, x) for y in range(2) for x in range(3)]


def test_an_image_is_resized_once_for_all_of_its_views(monkeypatch):
    calls = []
    resize = ops.px.resize
    monkeypatch.setattr(ops.px, "resize", lambda *args: calls.append(args) or resize(*args))
    views = [ops.resized_pixels(2, 3, bytes(range(1, 19)), 8) for _ in range(3)]
    assert len(calls) == 1 and all(v.shape == (8, 8, 3) for v in views)
