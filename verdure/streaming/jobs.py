"""Structured Streaming jobs that keep derived tables current as rows land.

Every job reads its table as a file stream (any order, any batching), and a
``foreachBatch`` function folds each micro-batch into latest-wins state
tables (:mod:`verdure.streaming.versioned`).  The checkpoint location makes a
stopped job resume from its last committed batch; a replayed batch rewrites
only its own partitions.  After the whole input has arrived, each maintained
table equals the batch job over the whole table.

Each job runs with ``trigger(availableNow=True)`` and returns its maintained
table as a DataFrame.  ``source_dir`` is the folder where the table's files
land (files named ``<table>*.parquet``; default: the table folder);
``state_dir`` and ``checkpoint`` default to fresh folders under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions.columns import usable_vector
from verdure.operators import heads as head_ops
from verdure.session import scratch_path, ship_package
from verdure.sources import images as image_source
from verdure.sources import manifests
from verdure.sources import scores as score_source
from verdure.sources.tables import SCHEMAS, read_table
from verdure.streaming.versioned import VersionedTable, null_row, schema_with_present, with_present

LABEL_TABLE = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("healthy", T.IntegerType()),
    T.StructField("multiple_diseases", T.IntegerType()),
    T.StructField("rust", T.IntegerType()),
    T.StructField("scab", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("revisions", T.LongType()),
])
DECISIONS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
])
LABEL_QUARANTINE = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("healthy", T.IntegerType()),
    T.StructField("multiple_diseases", T.IntegerType()),
    T.StructField("rust", T.IntegerType()),
    T.StructField("scab", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def _stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None):
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Matches files as well as folders of part files.
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _dirs(spark, name, state_dir, checkpoint):
    base = state_dir or scratch_path(spark, name)
    return base, checkpoint or f"{base}/_checkpoint"


# ------------------------------------------------------------------ labels


def stream_label_upserts(
    spark: SparkSession, root: str, source_dir: str | None = None, state_dir: str | None = None,
    checkpoint: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Keep the current label table up to date from streamed label rows.

    Valid decisions are kept as a set; each batch recomputes the labels of
    the ids it touched from their full decision set, so a late older
    decision never replaces a newer one and repeats change nothing.  Rows
    that can never give a label are quarantined as they arrive.
    """
    base, ck = _dirs(spark, "stream_label_upserts", state_dir, checkpoint)
    decisions = VersionedTable(spark, f"{base}/decisions", DECISIONS, ["image_id", "labelled_at", "label"])
    labels = VersionedTable(spark, f"{base}/labels", schema_with_present(LABEL_TABLE), ["image_id"])
    quarantine = VersionedTable(spark, f"{base}/quarantine", LABEL_QUARANTINE, list(manifests.RAW_LABEL_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = manifests.with_validity(batch)
        any_null = F.lit(False)
        for c in manifests.INDICATORS:
            any_null = any_null | F.col(c).isNull()
        bad = flagged.where(~F.col("valid")).withColumn(
            "reason",
            F.when(F.col("id") == "", "blank_id").when(any_null, "null_indicator").otherwise("not_one_hot"),
        )
        quarantine.write(bad, batch_id)
        new = manifests.label_decisions(batch)
        decisions.write(new, batch_id)
        touched = new.select("image_id").distinct()
        history = decisions.versions(before=batch_id + 1).drop("batch_id").join(touched, on="image_id", how="left_semi").distinct()
        current = manifests.current_labels_from_decisions(history)
        gone = touched.join(current.select("image_id"), on="image_id", how="left_anti")
        labels.write(with_present(current).unionByName(null_row(gone, schema_with_present(LABEL_TABLE))), batch_id)

    _run(_stream(spark, source_dir or root, "leaf_labels", max_files), handle, ck)
    return labels.current()


# ------------------------------------------------------------------ images

WINNERS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
])
IMAGE_TABLE = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("modified_at", T.TimestampType()),
])
FILE_QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("length", T.LongType()),
])


def stream_decode_new_files(
    spark: SparkSession, root: str, source_dir: str | None = None, state_dir: str | None = None,
    checkpoint: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Decode image files as they land, keeping the newest usable upload per id.

    Each batch probes its files, quarantines unusable ones, compares its best
    usable file per id with the current winner (key-only state) and decodes
    only files that become current; a file with an older ``modified_at``
    arriving later never replaces the current image.
    """
    base, ck = _dirs(spark, "stream_decode_new_files", state_dir, checkpoint)
    winners = VersionedTable(spark, f"{base}/winners", WINNERS, ["image_id"])
    images = VersionedTable(spark, f"{base}/images", schema_with_present(IMAGE_TABLE), ["image_id"])
    quarantine = VersionedTable(spark, f"{base}/quarantine", FILE_QUARANTINE, ["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        probed = image_source.probe_files(batch).persist()
        bad = probed.where(F.col("status") != "ok").select("path", "image_id", F.col("status").alias("reason"), "length")
        quarantine.write(bad, batch_id)
        best = image_source.catalog(probed).select("image_id", "modified_at", "path")
        prev = winners.current(before=batch_id).join(best.select("image_id"), on="image_id", how="left_semi")
        cand = best.alias("b").join(prev.alias("p"), on="image_id", how="left")
        newer = F.col("p.path").isNull() | (F.col("b.modified_at") > F.col("p.modified_at")) | (
            (F.col("b.modified_at") == F.col("p.modified_at")) & (F.col("b.path") > F.col("p.path"))
        )
        new_winners = cand.where(newer).select("image_id", F.col("b.modified_at").alias("modified_at"), F.col("b.path").alias("path"))
        winners.write(new_winners, batch_id)
        to_decode = batch.join(new_winners.select("path"), on="path", how="left_semi")
        decoded = image_source.decode_current(to_decode, materialize=False)
        images.write(with_present(decoded), batch_id)
        probed.unpersist()
        batch.unpersist()

    _run(_stream(spark, source_dir or root, "image_files", max_files), handle, ck)
    return images.current()


# ------------------------------------------------------------------ scores

EXTRACTIONS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])
SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])


def stream_score_features(
    spark: SparkSession, root: str, source_dir: str | None = None, state_dir: str | None = None,
    checkpoint: str | None = None, max_files: int | None = None, heads: DataFrame | None = None,
) -> DataFrame:
    """Score feature vectors with fixed saved heads as they are extracted.

    Heads are loaded once (model-sized, broadcast).  Each batch re-resolves
    the latest usable vector of the (image, backbone) keys it touched and
    replaces their scores; a key left without a usable vector loses them.
    """
    base, ck = _dirs(spark, "stream_score_features", state_dir, checkpoint)
    if heads is None:
        heads = head_ops.load_heads(read_table(spark, root, "checkpoints"), read_table(spark, root, "model_runs"))[0]
    heads = heads.persist()
    extractions = VersionedTable(spark, f"{base}/extractions", EXTRACTIONS, ["image_id", "backbone", "extracted_at"])
    scores = VersionedTable(spark, f"{base}/scores", schema_with_present(SCORES), ["run_id", "tag", "image_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        extractions.write(batch.select(*[f.name for f in EXTRACTIONS.fields]).distinct(), batch_id)
        touched = batch.select("image_id", "backbone").distinct()
        rows = extractions.versions(before=batch_id + 1).drop("batch_id").join(
            touched, on=["image_id", "backbone"], how="left_semi"
        )
        scored = head_ops.score_features(head_ops.resolve_features(rows), heads)
        pairs = touched.join(F.broadcast(heads.select("run_id", "tag", "backbone")), on="backbone").select(
            "run_id", "tag", "image_id"
        )
        gone = pairs.join(scored.select("run_id", "tag", "image_id"), on=["run_id", "tag", "image_id"], how="left_anti")
        scores.write(with_present(scored).unionByName(null_row(gone, schema_with_present(SCORES))), batch_id)

    _run(_stream(spark, source_dir or root, "image_features", max_files), handle, ck)
    return scores.current()


# ------------------------------------------------------------------ training log

STEPS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("relogged", T.LongType()),
])


def stream_epoch_loss(
    spark: SparkSession, root: str, source_dir: str | None = None, state_dir: str | None = None,
    checkpoint: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Per run and epoch training loss, maintained as the batch log streams in.

    Deliveries are kept as a set; each batch re-resolves the steps it touched
    (latest delivery wins) so repeats and resumed epochs count once.
    """
    from verdure.plans.training_logs import epoch_loss_of_steps

    base, ck = _dirs(spark, "stream_epoch_loss", state_dir, checkpoint)
    deliveries = VersionedTable(spark, f"{base}/deliveries", SCHEMAS["step_log"], ["log_id"])
    steps = VersionedTable(spark, f"{base}/steps", STEPS, ["run_id", "epoch", "step"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries.write(batch.distinct(), batch_id)
        touched = batch.select("run_id", "epoch", "step").distinct()
        rows = deliveries.versions(before=batch_id + 1).drop("batch_id").join(
            touched, on=["run_id", "epoch", "step"], how="left_semi"
        )
        steps.write(score_source.resolve_step_log(rows), batch_id)

    _run(_stream(spark, source_dir or root, "step_log", max_files), handle, ck)
    return epoch_loss_of_steps(steps.current())


# ------------------------------------------------------------------ scoring volume

VOLUME = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("unusable", T.LongType()),
])
VOLUME_IMAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("image_id", T.StringType()),
])


def stream_scoring_volume(
    spark: SparkSession, root: str, source_dir: str | None = None, state_dir: str | None = None,
    checkpoint: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Score rows per run and hour of ``scored_at`` as they stream in.

    Each batch adds its partial counts per (run, hour) and its distinct
    (run, hour, image) triples; late rows land in their own hour however
    late they arrive, because no watermark ever closes a window.
    """
    base, ck = _dirs(spark, "stream_scoring_volume", state_dir, checkpoint)
    counts = VersionedTable(spark, f"{base}/counts", VOLUME, ["run_id", "window_start"])
    triples = VersionedTable(spark, f"{base}/images", VOLUME_IMAGES, ["run_id", "window_start", "image_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_start", F.window("scored_at", "1 hour").start)
        counts.write(
            rows.groupBy("run_id", "window_start").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum((~usable_vector("logits")).cast("long")).alias("unusable"),
            ),
            batch_id,
        )
        triples.write(rows.select("run_id", "window_start", "image_id").distinct(), batch_id)

    _run(_stream(spark, source_dir or root, "image_scores", max_files), handle, ck)
    totals = counts.versions().groupBy("run_id", "window_start").agg(
        F.sum("rows").alias("rows"), F.sum("unusable").alias("unusable")
    )
    distinct_images = (
        triples.versions().select("run_id", "window_start", "image_id").distinct()
        .groupBy("run_id", "window_start").agg(F.count(F.lit(1)).alias("images"))
    )
    return totals.join(distinct_images, on=["run_id", "window_start"]).select(
        "run_id", "window_start", F.col("rows").cast("bigint"), F.col("unusable").cast("bigint"), F.col("images").cast("bigint")
    )


# DuckDB SQL stating the final scoring-volume table over the raw rows.
SCORING_VOLUME_SQL = """
SELECT run_id, date_trunc('hour', scored_at) AS window_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE NOT coalesce(logits IS NOT NULL AND len(logits) = 4
            AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x))), false))::BIGINT AS unusable,
       count(DISTINCT image_id)::BIGINT AS images
FROM image_scores GROUP BY ALL
"""
