"""Jobs over the label manifest: current labels, quarantine, class balance,
the stratified split and per-epoch batches.

Each job takes the SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdure.classes import NUM_CLASSES
from verdure.functions.columns import class_name
from verdure.operators import sampling
from verdure.sources import manifests
from verdure.sources.tables import read_table


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """The current label of every labelled image (see ``sources.manifests``)."""
    return manifests.current_labels(read_table(spark, root, "leaf_labels"))


def ingest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Validated, revision-resolved label table, one row per image id."""
    return current_labels(spark, root)


def quarantine_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw label rows that give no label, with the reason and copy count."""
    return manifests.quarantine_label_rows(read_table(spark, root, "leaf_labels"))


def label_classes(spark: SparkSession, root: str) -> DataFrame:
    """Label vector, class index, name and one-hot of every distinct raw row."""
    return manifests.label_classes(read_table(spark, root, "leaf_labels"))


def class_support(spark: SparkSession, root: str) -> DataFrame:
    """Images per class (all classes, zeros included) and their share."""
    labels = current_labels(spark, root)
    counts = labels.groupBy(F.col("label").alias("class_id")).agg(F.count(F.lit(1)).alias("images"))
    classes = spark.range(NUM_CLASSES).select(F.col("id").cast("int").alias("class_id"))
    out = F.broadcast(classes).join(counts, on="class_id", how="left").withColumn(
        "images", F.coalesce("images", F.lit(0)).cast("bigint")
    )
    # k rows only, so one window over all of them is cheap.
    out = out.withColumn("total", F.sum("images").over(Window.partitionBy()))
    return out.select(
        "class_id",
        class_name("class_id").alias("class_name"),
        "images",
        F.when(F.col("total") > 0, F.col("images") / F.col("total")).alias("share"),
    )


def stratified_split(spark: SparkSession, root: str, seed: int = 23, valid_fraction: float = 0.2) -> DataFrame:
    """Seeded train/valid assignment with exact per-class valid quotas."""
    return sampling.stratified_split(current_labels(spark, root), seed, valid_fraction)


def split_sizes(spark: SparkSession, root: str, seed: int = 23, valid_fraction: float = 0.2) -> DataFrame:
    """Images per split and class after the stratified split."""
    return sampling.split_sizes(stratified_split(spark, root, seed, valid_fraction))


def epoch_batches(
    spark: SparkSession, root: str, seed: int = 23, epochs: int = 30, batch_size: int = 16
) -> DataFrame:
    """Per-epoch reshuffle of the train ids into mini-batches."""
    split = stratified_split(spark, root, seed)
    train = split.where(F.col("split") == "train").select("image_id")
    return sampling.epoch_batches(train, seed, epochs, batch_size)


def split_manifest_files(
    spark: SparkSession, labelled_csv: str, test_csv: str, dir: str = "images", seed: int = 23, valid_fraction: float = 0.2
) -> DataFrame:
    """``(manifest, image_id, path, label, split)`` from a labelled CSV (id and one
    indicator per class) and a test CSV (id only), with the seeded split of the
    labelled ids.  An id in both files gives two rows."""
    labelled = manifests.read_manifest_csv(spark, labelled_csv)
    indicators = F.array(*manifests.INDICATORS)
    labelled = labelled.select("image_id", (F.array_position(indicators, 1) - 1).cast("int").alias("label"))
    split = sampling.stratified_split(labelled, seed, valid_fraction).select(F.lit("labelled").alias("manifest"), "image_id", "label", "split")
    test = manifests.read_manifest_csv(spark, test_csv, labelled=False)
    test = test.select(F.lit("test").alias("manifest"), "image_id", F.lit(None).cast("int").alias("label"), F.lit("test").alias("split"))
    path = F.concat(F.lit(f"{dir}/"), "image_id", F.lit(".jpg"))
    return split.unionByName(test).select("manifest", "image_id", path.alias("path"), "label", "split")


# DuckDB SQL stating the same results over the raw tables (used by tests).
CURRENT_LABELS_CTE = r"""
lbl_raw AS (
  SELECT regexp_replace(image_id, '^[ \t]+|[ \t]+$', '', 'g') AS id,
         healthy AS h, multiple_diseases AS m, rust AS r, scab AS s, labelled_at, image_id AS raw_id
  FROM leaf_labels),
lbl_dec AS (
  SELECT DISTINCT id AS image_id, labelled_at,
         CASE WHEN h = 1 THEN 0 WHEN m = 1 THEN 1 WHEN r = 1 THEN 2 ELSE 3 END AS label
  FROM lbl_raw
  WHERE id <> '' AND h IN (0, 1) AND m IN (0, 1) AND r IN (0, 1) AND s IN (0, 1) AND h + m + r + s = 1),
lbl_latest AS (
  SELECT image_id, count(*) AS revisions, max(labelled_at) AS labelled_at FROM lbl_dec GROUP BY image_id),
lbl_at AS (
  SELECT d.image_id, min(d.label) AS lo, max(d.label) AS hi
  FROM lbl_dec d JOIN lbl_latest l ON d.image_id = l.image_id AND d.labelled_at = l.labelled_at
  GROUP BY d.image_id),
current_labels AS (
  SELECT l.image_id, a.lo::INTEGER AS label,
         (['healthy', 'multiple_diseases', 'rust', 'scab'])[a.lo + 1] AS class_name,
         (a.lo = 0)::INTEGER AS healthy, (a.lo = 1)::INTEGER AS multiple_diseases,
         (a.lo = 2)::INTEGER AS rust, (a.lo = 3)::INTEGER AS scab,
         l.labelled_at, l.revisions::BIGINT AS revisions
  FROM lbl_latest l JOIN lbl_at a USING (image_id) WHERE a.lo = a.hi)
"""

CURRENT_LABELS_SQL = f"WITH {CURRENT_LABELS_CTE} SELECT * FROM current_labels"

QUARANTINED_LABEL_ROWS_SQL = f"""
WITH {CURRENT_LABELS_CTE},
ties AS (SELECT l.image_id AS id, l.labelled_at AS tied_at FROM lbl_latest l JOIN lbl_at a USING (image_id) WHERE a.lo <> a.hi),
rows AS (
  SELECT image_id, healthy, multiple_diseases, rust, scab, labelled_at, count(*)::BIGINT AS copies
  FROM leaf_labels GROUP BY ALL),
flag AS (
  SELECT r.*, regexp_replace(image_id, '^[ \\t]+|[ \\t]+$', '', 'g') AS id FROM rows r)
SELECT image_id, healthy, multiple_diseases, rust, scab, labelled_at,
  CASE WHEN id = '' THEN 'blank_id'
       WHEN healthy IS NULL OR multiple_diseases IS NULL OR rust IS NULL OR scab IS NULL THEN 'null_indicator'
       WHEN NOT (healthy IN (0, 1) AND multiple_diseases IN (0, 1) AND rust IN (0, 1) AND scab IN (0, 1)
                 AND healthy + multiple_diseases + rust + scab = 1) THEN 'not_one_hot'
       WHEN labelled_at = t.tied_at THEN 'tied_revision' END AS reason,
  copies
FROM flag LEFT JOIN ties t USING (id)
WHERE reason IS NOT NULL
"""

CLASS_SUPPORT_SQL = f"""
WITH {CURRENT_LABELS_CTE},
c AS (SELECT range::INTEGER AS class_id FROM range(4)),
n AS (SELECT label AS class_id, count(*) AS images FROM current_labels GROUP BY label)
SELECT c.class_id, (['healthy', 'multiple_diseases', 'rust', 'scab'])[c.class_id + 1] AS class_name,
       coalesce(n.images, 0)::BIGINT AS images,
       CASE WHEN sum(coalesce(n.images, 0)) OVER () > 0
            THEN coalesce(n.images, 0) / sum(coalesce(n.images, 0)) OVER () END AS share
FROM c LEFT JOIN n USING (class_id)
"""

STRATIFIED_SPLIT_CTE = f"""
{CURRENT_LABELS_CTE},
sp_base AS (
  SELECT image_id, label,
         ('0x' || substr(md5('23:split:' || image_id), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM current_labels),
sp_counts AS (
  SELECT c.range::INTEGER AS label, coalesce(n.n_k, 0) AS n_k
  FROM range(4) c LEFT JOIN (SELECT label, count(*) AS n_k FROM sp_base GROUP BY label) n ON n.label = c.range),
sp_tot AS (SELECT sum(n_k)::BIGINT AS n FROM sp_counts),
sp_v AS (SELECT n, ((n + 4) // 5)::BIGINT AS v FROM sp_tot),
sp_base_q AS (
  SELECT label, n_k, CASE WHEN n > 0 THEN (v * n_k) // n ELSE 0 END AS base,
         CASE WHEN n > 0 THEN (v * n_k) - ((v * n_k) // n) * n ELSE 0 END AS rem, v
  FROM sp_counts, sp_v),
sp_quota AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= v - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM sp_base_q),
split AS (
  SELECT b.image_id, b.label::INTEGER AS label,
         CASE WHEN row_number() OVER (PARTITION BY b.label ORDER BY b.u, b.image_id) <= q.quota THEN 'valid' ELSE 'train' END AS split,
         b.u
  FROM sp_base b JOIN sp_quota q USING (label))
"""

STRATIFIED_SPLIT_SQL = f"WITH {STRATIFIED_SPLIT_CTE} SELECT * FROM split"

SPLIT_SIZES_SQL = f"""
WITH {STRATIFIED_SPLIT_CTE},
g AS (SELECT s.split, c.range::INTEGER AS class_id FROM (VALUES ('train'), ('valid')) s(split), range(4) c),
n AS (SELECT split, label AS class_id, count(*) AS images FROM split GROUP BY ALL)
SELECT g.split, g.class_id, coalesce(n.images, 0)::BIGINT AS images,
       (sum(coalesce(n.images, 0)) OVER (PARTITION BY g.split))::BIGINT AS split_total
FROM g LEFT JOIN n USING (split, class_id)
"""

EPOCH_BATCHES_SQL = f"""
WITH {STRATIFIED_SPLIT_CTE},
t AS (SELECT image_id, e.range::INTEGER AS epoch FROM split, range(30) e WHERE split = 'train'),
r AS (SELECT epoch, image_id,
        row_number() OVER (PARTITION BY epoch ORDER BY
          ('0x' || substr(md5('23:batch:' || epoch::VARCHAR || ':' || image_id), 1, 8))::UBIGINT, image_id) AS r
      FROM t)
SELECT epoch, image_id, ((r - 1) // 16)::INTEGER AS batch, ((r - 1) % 16)::INTEGER AS position FROM r
"""

LABEL_CLASSES_SQL = """
WITH r AS (SELECT DISTINCT image_id, healthy, multiple_diseases, rust, scab, labelled_at FROM leaf_labels),
v AS (
  SELECT image_id, labelled_at, [healthy, multiple_diseases, rust, scab] AS label_vector,
         CASE WHEN healthy IS NULL OR multiple_diseases IS NULL OR rust IS NULL OR scab IS NULL THEN NULL
              ELSE (list_position([healthy, multiple_diseases, rust, scab],
                                  greatest(healthy, multiple_diseases, rust, scab)) - 1)::INTEGER END AS class_index
  FROM r)
SELECT image_id, labelled_at, label_vector, class_index,
       (['healthy', 'multiple_diseases', 'rust', 'scab'])[class_index + 1] AS class_name,
       CASE WHEN class_index IS NOT NULL THEN
         [(class_index = 0)::INTEGER, (class_index = 1)::INTEGER, (class_index = 2)::INTEGER, (class_index = 3)::INTEGER] END AS one_hot
FROM v
"""
