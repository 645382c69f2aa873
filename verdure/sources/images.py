"""Raw image files to a decoded image table, one current image per id.

Plan shape, chosen so pixel payloads never cross a shuffle:

1. *probe*: every file is validated inside an Arrow-batched task; only small
   metadata (status, format, size) leaves the task;
2. *catalog*: the current file per image id (latest ``modified_at``, greatest
   path on a tie) is chosen on that key-only metadata;
3. *decode*: files that are not current (a few percent: unusable or
   superseded) are removed with an anti-join, which adaptive execution
   broadcasts when that list is small, and the remaining files are decoded
   where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import codecs

PROBE_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
])

DECODED_TYPE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])

DECODED_COLUMNS = ["image_id", "path", "format", "height", "width", "source_channels", "pixels", "modified_at"]
#: Images that a task holds decoded at a time.
DECODED_AT_ONCE = 64


def image_id_of_path(path) -> Column:
    """File name without directory and without its last extension."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def _probe_batch(content: pd.Series) -> pd.DataFrame:
    out = [codecs.probe(None if c is None else bytes(c)) for c in content]
    return pd.DataFrame(
        {
            "status": [p.status for p in out],
            "format": [p.format for p in out],
            "height": pd.array([p.height for p in out], dtype="Int32"),
            "width": pd.array([p.width for p in out], dtype="Int32"),
            "source_channels": pd.array([p.source_channels for p in out], dtype="Int32"),
        }
    )


def _decode_slice(content: pd.Series) -> pd.DataFrame:
    out = [codecs.decode(None if c is None else bytes(c)) for c in content]
    return pd.DataFrame(
        {
            "format": [d.format if d else None for d in out],
            "height": pd.array([d.height if d else None for d in out], dtype="Int32"),
            "width": pd.array([d.width if d else None for d in out], dtype="Int32"),
            "source_channels": pd.array([d.source_channels if d else None for d in out], dtype="Int32"),
            "pixels": [d.rgb.tobytes() if d else None for d in out],
        }
    )


def _decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Pixels take many times the room of a compressed file, so they leave in
    small slices, whatever the size of the incoming batches."""
    for content in batches:
        for start in range(0, len(content), DECODED_AT_ONCE):
            yield _decode_slice(content.iloc[start : start + DECODED_AT_ONCE])


# Decoding is pure, but the UDFs are marked non-deterministic so the optimizer
# never copies them into pushed-down filters (which would decode twice).
probe_content = F.pandas_udf(_probe_batch, PROBE_TYPE).asNondeterministic()
decode_content = F.pandas_udf(_decode_batches, DECODED_TYPE).asNondeterministic()


def probe_files(files: DataFrame) -> DataFrame:
    """Per file: path, image_id, modified_at, length and probe metadata."""
    return files.select(
        "path",
        image_id_of_path("path").alias("image_id"),
        "modified_at",
        "length",
        probe_content("content").alias("p"),
    ).select(
        "path", "image_id", "modified_at", "length",
        F.when(F.col("length") == 0, F.lit(codecs.EMPTY)).otherwise(F.col("p.status")).alias("status"),
        "p.format", "p.height", "p.width", "p.source_channels",
    )


def catalog(probed: DataFrame) -> DataFrame:
    """The current usable file of every image id (metadata only).

    One aggregation per id keeps the greatest (modified_at, path) together
    with the file's metadata, so the probe result is read once.
    """
    usable = probed.where(F.col("status") == codecs.OK)
    best = usable.groupBy("image_id").agg(
        F.max(F.struct("modified_at", "path", "format", "height", "width", "source_channels", "length")).alias("w")
    )
    return best.select(
        "image_id",
        F.col("w.path").alias("path"),
        F.col("w.modified_at").alias("modified_at"),
        F.col("w.length").alias("length"),
        F.lit(codecs.OK).alias("status"),
        F.col("w.format").alias("format"),
        F.col("w.height").alias("height"),
        F.col("w.width").alias("width"),
        F.col("w.source_channels").alias("source_channels"),
    )


def not_current_paths(probed: DataFrame, current: DataFrame) -> DataFrame:
    """Paths of files that are unusable or superseded."""
    return probed.select("path").join(current.select("path"), on="path", how="left_anti")


def decode_current(files: DataFrame, probed: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """One decoded RGB image per image id, from its current file.

    The key-only probe result is used twice (to pick winners and to list the
    files that are not current); it is materialised once in the shared
    checkpoint folder so the content is probed a single time.
    """
    if probed is None:
        probed = probe_files(files)
        if materialize:
            from verdure.session import cut_lineage

            probed = cut_lineage(probed)
    current = catalog(probed)
    losers = not_current_paths(probed, current)
    kept = files.join(losers, on="path", how="left_anti")
    decoded = kept.select(
        image_id_of_path("path").alias("image_id"), "path", "modified_at", decode_content("content").alias("d")
    ).where(F.col("d.pixels").isNotNull())
    return decoded.select(
        "image_id", "path", "d.format", "d.height", "d.width", "d.source_channels", "d.pixels", "modified_at"
    )


def quarantine(probed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Every file that gives no current image, or whose image is in no
    manifest, with the first reason that applies."""
    current = catalog(probed).select("path", F.lit(True).alias("is_current"))
    known = known_ids.select("image_id").distinct().select("image_id", F.lit(True).alias("known"))
    flagged = probed.join(current, on="path", how="left").join(known, on="image_id", how="left")
    reason = (
        F.when(F.col("status") == codecs.EMPTY, F.lit("empty"))
        .when(F.col("status") == codecs.NOT_IMAGE, F.lit("not_image"))
        .when(F.col("status") == codecs.CORRUPT, F.lit("corrupt"))
        .when(F.col("is_current").isNull(), F.lit("superseded"))
        .when(F.col("known").isNull(), F.lit("unknown_id"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "image_id", "reason", F.col("length").cast("bigint"))
    )


def read_image_folder(spark, path: str, recursive: bool = True) -> DataFrame:
    """List and read raw files under ``path`` with Spark's ``binaryFile``
    source, in the stored-files layout (path, modified_at, length, content),
    so the probe, catalog and decode steps run on a folder as well."""
    from verdure.session import ship_package

    ship_package(spark)
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length").cast("long").alias("length"),
        "content",
    )


def read_photo_folder(spark, path: str) -> DataFrame:
    """``(image_id, height, width, pixels)`` of every photo under ``path``, in RGB.

    Spark's image source decodes JPEG, PNG, GIF and BMP files in the JVM.  Grey
    photos give three equal channels, and transparency is left out.  A file that
    is no photo keeps its row, with null size and pixels.
    """
    from verdure.session import ship_package

    ship_package(spark)
    photos = spark.read.format("image").option("recursiveFileLookup", "true").load(path).select("image.*")

    @F.pandas_udf(T.BinaryType())
    def rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
        def one(blue_first: bytes, n: int) -> bytes | None:
            if n < 1:
                return None
            pixels = np.frombuffer(blue_first, dtype=np.uint8).reshape(-1, n)
            return (np.repeat(pixels, 3, axis=1) if n == 1 else pixels[:, 2::-1]).tobytes()

        return pd.Series([one(d, n) for d, n in zip(data, channels)], dtype=object)

    def known(size: str) -> Column:
        return F.when(F.col("nChannels") > 0, F.col(size)).alias(size)

    return photos.select(image_id_of_path("origin").alias("image_id"), known("height"), known("width"), rgb("data", "nChannels").alias("pixels"))
