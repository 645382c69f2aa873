"""Shuffling documents into training shards by a two-pass external shuffle.

First pass: a seeded hash scatters the rows uniformly into buckets that fit in
a task's memory.  Second pass: each bucket is put in order, permuted with a
seeded Fisher-Yates shuffle and written.  The buckets one after the other are
one random order of all rows; shard ``s`` of ``n`` is the ``s``-th stretch of
it, so that shards differ by one row at most.

Only the number of rows per bucket is gathered beforehand, one number for each
bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table
from verdure.session import scratch_path


def row_bytes(text: str = "text"):
    """UTF-8 bytes of the text (null: none) and of an eight-byte key."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", bucket_bytes: int = 32 << 20) -> None:
    """Write ``docs`` to the new folder ``path``, partitioned by ``shard``, with
    each row's ``slot`` in its shard.

    Rows are scattered by key; null keys by their place in the input.  All
    columns are kept but those named ``shard``, ``slot`` or ``bucket``.  Repeated
    rows stay; an empty table gives an empty folder.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(row_bytes(text)).alias("n")).first()["n"] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))
    scatter = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(key), F.monotonically_increasing_id())), F.lit(buckets)).cast("int")
    rows = docs.drop("shard", "slot", "bucket").withColumn("bucket", scatter)

    counts = rows.groupBy("bucket").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = counts.select("bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(all_rows).alias("_all"))

    schema = T.StructType([*docs.drop("shard", "slot", "bucket").schema.fields, T.StructField("_place", T.LongType()), T.StructField("_all", T.LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed one first makes the result repeatable.
        bucket = bucket.take(pc.sort_indices(bucket, sort_keys=[(key, "ascending"), (text, "ascending")]))
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket["bucket"][0].as_py()]).shuffle(order)
        place = pa.array(order + bucket["_before"][0].as_py())
        return bucket.drop(["bucket", "_before", "_all"]).append_column("_place", place).append_column("_all", bucket["_all"])

    placed = rows.join(places, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)
    # Shard s begins at ceil(s * rows / shards).
    shard = F.expr(f"_place * {shards} div _all")
    begin = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    out = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - begin)
    out.drop("_place", "_all").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The written rows with ``shard`` and ``slot``; ``schema`` is that of the
    table that was written."""
    fields = [f for f in schema.fields if f.name not in ("shard", "slot", "bucket")]
    return spark.read.schema(T.StructType([*fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to 24 shards of equal row counts, read them back and
    state each document's size, checksum and place."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    path = scratch_path(spark, "shards")
    write_shards(docs, path, shards=24)
    return read_shards(spark, path, docs.schema).select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
