"""Plan-shape checks: metric jobs stay in the JVM, per-image operators do
not shuffle, and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from verdure.operators import images as image_ops
from verdure.plans import evaluation, scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_plans_have_no_python_stage(spark, sf001):
    for df in (evaluation.classification_metrics(spark, sf001), evaluation.roc_auc_by_class(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_image_operators_do_not_shuffle(spark):
    rows = spark.createDataFrame([("a", 2, 2, bytes(range(12)))], "image_id string, height int, width int, pixels binary")
    for df in (image_ops.box_filter(rows), image_ops.to_normalized_tensor(rows), image_ops.rotate_images(rows)):
        assert "Exchange" not in _plan(df)


def test_score_scan_is_pruned_and_filtered(spark, sf001):
    df = scores.current_scores(spark, sf001).where(F.col("split") == "test").select("run_id", "image_id")
    plan = _plan(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in scan
    assert "scored_at" in scan  # the resolution rule needs it; unused columns are pruned
    assert "epoch" in scan and "notes" not in scan


def test_score_resolution_shuffles_once(spark, sf001):
    plan = _plan(scores.current_scores(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_stored_files_are_fetched_whatever_their_name(spark, sf0001, scratch_dir):
    from pathlib import Path

    from verdure.plans import images

    current = images.image_catalog(spark, sf0001).select("path", "image_id")
    files = spark.read.parquet(f"{sf0001}/image_files.parquet").drop("image_id").join(current, "path")
    row = files.where("lower(path) LIKE '%.png'").first()
    path = Path(scratch_dir, "reupload", f"{row.image_id}.PNG")
    path.parent.mkdir()
    path.write_bytes(row.content)
    spark.createDataFrame([(f"file:{path}",)], "path string").write.parquet(f"{scratch_dir}/image_files.parquet")
    for name in ("leaf_labels", "test_manifest"):
        spark.createDataFrame([(row.image_id,), ("none",)], "image_id string").write.parquet(f"{scratch_dir}/{name}.parquet")
    got = images.fetch_images(spark, scratch_dir).collect()
    assert sorted((r.image_id, r.error is None, r.pixels is None) for r in got) == sorted([(row.image_id, True, False), ("none", False, True)] * 2)
