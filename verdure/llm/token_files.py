"""Token ids on disk: Parquet list columns that can be read in part.

Documents are written in ascending key order.  The ids of a document are one
list value, dictionary encoded; keys and positions are delta encoded.  Row
groups are small and Parquet's page indexes are on, so a reader that wants one
document, or only the lengths, reads a few pages.

Each row holds its place within its file part; ``read`` adds the ids of all
parts before it, which are sums over one number per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.digests import ids_crc32
from verdure.llm.encoding import encode
from verdure.llm.tables import corpus_table
from verdure.llm.tokens import vocabulary_path
from verdure.session import scratch_path

#: Writer settings: row groups and pages, delta encoding for numbers that rise,
#: a dictionary for the ids alone.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the ids to the new folder ``path``.

    Rows are sorted by key (nulls first), rows of one key by a hash of their
    text, so that equal keys also spread over the parts.  A null text counts as
    empty; other columns are not read.
    """
    tie = F.xxhash64(F.col(text)).alias("_tie")
    ordered = docs.select(key, text, tie).repartitionByRange(F.col(key), F.col("_tie")).sortWithinPartitions(key, "_tie")
    tokens = encode(ordered, vocabulary, text, key, end_id)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()),
        tokens.schema[key],
        T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        tokens.schema["ids"],
    ])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            count = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(count), part, dtype=np.int32)), batch.column(0), pa.array(ends - count), pa.array(count), batch.column(1)], names=schema.names)
            before = int(ends[-1]) if len(ends) else before

    tokens.mapInArrow(place, schema).write.options(**LAYOUT).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: the ids of all documents before.

    Columns that the caller does not select are not read.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return rows.join(parts, "part").withColumn("start", F.col("_before") + F.col("part_start")).drop("part", "part_start", "_before")


def token_file_index(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's ids and an end mark, read the files back and
    state each document's place, length and the CRC-32 of its ids."""
    path = scratch_path(spark, "token-files")
    write(corpus_table(spark, root, "documents"), path, vocabulary or vocabulary_path("word_bpe_49k.json"), end_id=2)
    return read(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
