"""Explicit schemas for the project's tables and a reader that applies them.

Reading with a declared schema (rather than trusting file footers or
inference) keeps every job's input types fixed, and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdure.session import ship_package

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("architecture", T.StringType()),
    T.StructField("feature_extract", T.BooleanType()),
    T.StructField("loss_name", T.StringType()),
    T.StructField("smoothing", T.DoubleType()),
    T.StructField("optimizer", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("weight_decay", T.DoubleType()),
    T.StructField("momentum", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("num_epochs", T.IntegerType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("warmup_epochs", T.IntegerType()),
    T.StructField("split_random_state", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

LEAF_LABELS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("healthy", T.IntegerType()),
    T.StructField("multiple_diseases", T.IntegerType()),
    T.StructField("rust", T.IntegerType()),
    T.StructField("scab", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
])

TEST_MANIFEST = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("view", T.IntegerType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

STEP_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

IMAGE_FEATURES = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("extracted_at", T.TimestampType()),
])

CHECKPOINTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("saved_at", T.TimestampType()),
])

SCHEMAS = {
    "model_runs": MODEL_RUNS,
    "leaf_labels": LEAF_LABELS,
    "test_manifest": TEST_MANIFEST,
    "image_files": IMAGE_FILES,
    "image_scores": IMAGE_SCORES,
    "step_log": STEP_LOG,
    "image_features": IMAGE_FEATURES,
    "checkpoints": CHECKPOINTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
