"""Writers that publish job results as files other teams read.

Tables are written as Parquet (partitioned where readers filter); results
files that people open (histories, rate traces, the submission) are CSV in
the layout the training scripts used.  Every writer refuses an existing
target instead of replacing it, so a re-run needs a fresh output path and
nothing a caller pointed at is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.classes import CLASS_NAMES
from verdure.plans import evaluation, images, labels, predictions, training_logs
from verdure.sources import sinks
from verdure.sources.manifests import read_csv

F1_HISTORY_READ_SCHEMA = (
    "Epoch int, Accuracy double, `F1 Weighted` double, `F1 Macro` double, `F1 Micro` double, Loss double"
)
AUC_HISTORY_READ_SCHEMA = (
    "Epoch int, Accuracy double, `Healthy ROC_AUC` double, `Multi ROC_AUC` double, `Rust ROC_AUC` double, "
    "`Scab ROC_AUC` double, `Combined ROC_AUC` double, Loss double"
)


def publish_current_labels(spark: SparkSession, root: str, path: str) -> None:
    """The current label table, as Parquet."""
    labels.ingest_labels(spark, root).write.mode("errorifexists").parquet(path)


def publish_decoded_images(spark: SparkSession, root: str, path: str) -> None:
    """The decoded image table, as Parquet partitioned by format."""
    images.decode_image_files(spark, root).write.mode("errorifexists").partitionBy("format").parquet(path)


def publish_test_manifest(spark: SparkSession, root: str, path: str) -> None:
    """The cleaned test manifest, as Parquet."""
    images.ingest_test_manifest(spark, root).write.mode("errorifexists").parquet(path)


def publish_f1_histories(spark: SparkSession, root: str, path: str) -> None:
    """One CSV per run and split: Epoch, Accuracy, F1 Weighted, F1 Macro,
    F1 Micro, Loss, rows by epoch."""
    sinks.write_history(evaluation.f1_history(spark, root), path, sinks.F1_HISTORY_HEADER, ("run_id", "split"))


def publish_auc_histories(spark: SparkSession, root: str, path: str) -> None:
    """One CSV per run and split with the per-class and combined ROC AUC."""
    sinks.write_history(evaluation.auc_history(spark, root), path, sinks.AUC_HISTORY_HEADER, ("run_id", "split"))


def read_f1_history(spark: SparkSession, path: str) -> DataFrame:
    """Read published F1 histories back with an explicit schema."""
    return spark.read.option("header", True).schema(F1_HISTORY_READ_SCHEMA).csv(path)


def publish_lr_traces(spark: SparkSession, root: str, path: str) -> None:
    """One file per run with its logged learning rate per step, no header."""
    sinks.write_lr_trace(training_logs.lr_trace(spark, root), path, ("run_id",))


def publish_submission(spark: SparkSession, root: str, path: str) -> None:
    """The submission CSV: class probabilities first, image_id last."""
    predictions.write_submission(predictions.predict_tta_ensemble(spark, root), path)


def submission_columns() -> list[str]:
    return [*CLASS_NAMES, "image_id"]


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} double" for c in CLASS_NAMES) + ", image_id string"
    return read_csv(spark, path, schema).select(*[F.col(c) for c in submission_columns()])
