"""Laws: results do not depend on row order, partitioning or repeated exact
copies; splits are disjoint and complete; probabilities sum to one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import _close, _norm, _sort_key
from verdure.functions.columns import softmax
from verdure.sources import manifests, scores
from verdure.sources.tables import read_table


def _rows(df):
    cols = df.columns
    return sorted([tuple(_norm(r[c]) for c in cols) for r in df.collect()], key=_sort_key)


def _same(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y, 1e-12, 1e-12), (x, y)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_label_resolution_ignores_order_partitioning_and_copies(spark, odd, parts):
    raw = read_table(spark, odd, "leaf_labels")
    shuffled = raw.unionByName(raw).repartition(parts).orderBy(F.rand(parts))
    _same(manifests.current_labels(raw), manifests.current_labels(shuffled))


@pytest.mark.parametrize("parts", [1, 5])
def test_score_resolution_ignores_order_partitioning_and_copies(spark, odd, parts):
    raw = read_table(spark, odd, "image_scores")
    shuffled = raw.unionByName(raw.sample(0.3, seed=parts)).repartition(parts)
    a = scores.current_scores(raw).drop("copies")
    b = scores.current_scores(shuffled).drop("copies")
    _same(a, b)


def test_probabilities_sum_to_one_and_are_shift_invariant(spark, odd):
    s = scores.current_scores(read_table(spark, odd, "image_scores"))
    shifted = s.withColumn("shifted", F.transform("logits", lambda x: x + 1000.0))
    for r in shifted.select(softmax("logits").alias("p"), softmax("shifted").alias("q")).collect():
        assert sum(r.p) == pytest.approx(1.0, abs=1e-12)
        assert r.p == pytest.approx(r.q, abs=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_file_is_current_or_quarantined_once(spark, request, which):
    from verdure.plans import images

    root = request.getfixturevalue(which)
    files = read_table(spark, root, "image_files").select("path")
    quarantined = images.quarantine_image_files(spark, root).select("path")
    current_known = (
        images.image_catalog(spark, root)
        .join(images.known_ids(spark, root), on="image_id", how="left_semi")
        .select("path")
    )
    assert quarantined.count() == quarantined.distinct().count()
    assert current_known.join(quarantined, on="path", how="inner").count() == 0
    assert files.count() == quarantined.count() + current_known.count()
