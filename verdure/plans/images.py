"""Jobs linking manifests and stored image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions.columns import trim_id
from verdure.session import cut_lineage
from verdure.plans.labels import current_labels
from verdure.sources import images as image_source
from verdure.sources import manifests
from verdure.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def probed_files(spark: SparkSession, root: str) -> DataFrame:
    """Probe metadata of every stored file, materialised once (it is reused
    by the catalog, quarantine and report branches)."""
    return cut_lineage(image_source.probe_files(_files(spark, root)))


def image_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current usable file per image id, without pixels."""
    return image_source.catalog(probed_files(spark, root))


def decode_image_files(spark: SparkSession, root: str) -> DataFrame:
    """One RGB pixel row per image id from its newest usable upload."""
    return image_source.decode_current(_files(spark, root), probed_files(spark, root))


def known_ids(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, non-empty ids of the label and test manifests."""
    lab = manifests.labelled_ids(read_table(spark, root, "leaf_labels"))
    tst = manifests.test_ids(read_table(spark, root, "test_manifest")).select("image_id")
    return lab.unionByName(tst).distinct()


def quarantine_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Files giving no current image, or an image in no manifest, with why."""
    return image_source.quarantine(probed_files(spark, root), known_ids(spark, root))


def ingest_test_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned test manifest with a flag for ids that have a usable image."""
    return manifests.clean_test_manifest(
        read_table(spark, root, "test_manifest"), image_catalog(spark, root).select("image_id")
    )


def labelled_image_table(spark: SparkSession, root: str) -> DataFrame:
    """Current labels paired with decoded images (the training input)."""
    labels = current_labels(spark, root).select("image_id", "label", "class_name")
    images = decode_image_files(spark, root).select("image_id", "height", "width", "pixels")
    return labels.join(images, on="image_id").select("image_id", "label", "class_name", "height", "width", "pixels")


def missing_image_report(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and test ids without a usable image: no file, or undecodable."""
    labelled = current_labels(spark, root).select(F.lit("labelled").alias("manifest"), "image_id")
    test = manifests.test_ids(read_table(spark, root, "test_manifest")).select(
        F.lit("test").alias("manifest"), "image_id"
    )
    ids = labelled.unionByName(test)
    probed = probed_files(spark, root)
    have_image = image_source.catalog(probed).select("image_id")
    have_file = probed.select("image_id").distinct().select("image_id", F.lit(True).alias("has_file"))
    missing = ids.join(have_image, on="image_id", how="left_anti")
    return missing.join(have_file, on="image_id", how="left").select(
        "manifest",
        "image_id",
        F.when(F.col("has_file"), F.lit("undecodable")).otherwise(F.lit("no_file")).alias("reason"),
    )


def image_paths(
    spark: SparkSession, root: str, dir: str = "file:/mnt/leafdata/images", ext: str = ".bmp"
) -> DataFrame:
    """Expected file path of every manifest id and whether it exists."""
    lab = read_table(spark, root, "leaf_labels").select(F.lit("labelled").alias("manifest"), trim_id("image_id").alias("image_id"))
    tst = read_table(spark, root, "test_manifest").select(F.lit("test").alias("manifest"), trim_id("image_id").alias("image_id"))
    ids = lab.unionByName(tst).where(F.col("image_id") != "").distinct()
    with_path = ids.withColumn("path", F.concat(F.lit(dir.rstrip("/") + "/"), F.col("image_id"), F.lit(ext)))
    stored = _files(spark, root).select("path", F.lit(True).alias("exists"))
    return with_path.join(stored, on="path", how="left").select(
        "manifest", "image_id", "path", F.coalesce("exists", F.lit(False)).alias("exists")
    )


def class_exemplars(spark: SparkSession, root: str) -> DataFrame:
    """The smallest labelled image id of each class, with its size."""
    labels = current_labels(spark, root).select("image_id", "label", "class_name")
    images = image_catalog(spark, root).select("image_id", "height", "width")
    rows = labels.join(images, on="image_id")
    best = rows.groupBy("label", "class_name").agg(F.min(F.struct("image_id", "height", "width")).alias("b"))
    return best.select(
        F.col("label").cast("int").alias("class_id"),
        "class_name",
        F.col("b.image_id").alias("image_id"),
        F.col("b.height").alias("height"),
        F.col("b.width").alias("width"),
    )


# DuckDB SQL stating the same results where no pixel decoding is involved.
IMAGE_PATHS_SQL = r"""
WITH ids AS (
  SELECT DISTINCT 'labelled' AS manifest, regexp_replace(image_id, '^[ \t]+|[ \t]+$', '', 'g') AS image_id FROM leaf_labels
  UNION
  SELECT DISTINCT 'test', regexp_replace(image_id, '^[ \t]+|[ \t]+$', '', 'g') FROM test_manifest)
SELECT manifest, image_id, 'file:/mnt/leafdata/images/' || image_id || '.bmp' AS path,
       ('file:/mnt/leafdata/images/' || image_id || '.bmp') IN (SELECT path FROM image_files) AS exists
FROM ids WHERE image_id <> ''
"""


def fetch_images(spark: SparkSession, root: str, dir: str = "file:/mnt/leafdata/images", ext: str = ".bmp") -> DataFrame:
    """Fetch and decode every stored file of every manifest id by URL; for ids
    without one, the expected file is tried."""
    from verdure.sources.fetch import fetch_images as fetch

    expected = image_paths(spark, root, dir, ext).select("manifest", "image_id", "path")
    stored = _files(spark, root).select(image_source.image_id_of_path("path").alias("image_id"), F.col("path").alias("_stored")).distinct()
    urls = expected.join(stored, "image_id", "left").select("manifest", "image_id", F.coalesce("_stored", "path").alias("url"))
    return fetch(urls, "url")
