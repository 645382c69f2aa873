"""Fetching images by URL inside Arrow-batched tasks.

Each URL is read with the standard library (``file:``, ``http:`` and
``https:``) and decoded with :mod:`verdure.functions.codecs`; a failure of
either step gives null pixels and the error text, never a failed task.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from verdure.functions import codecs

#: Images held at once; their size is not known before they are fetched.
BATCH_ROWS = 8

FETCHED = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _fetch_one(url: str | None, timeout: float):
    if url is None:
        return (None, None, None, None, "null url")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            content = resp.read()
    except Exception as exc:  # any network or file error becomes a row-level error
        return (None, None, None, None, f"{type(exc).__name__}: {exc}")
    d = codecs.decode(content)
    if d is None:
        return (None, None, None, None, f"undecodable: {codecs.probe(content).status}")
    return (d.format, d.height, d.width, d.rgb.tobytes(), None)


def fetch_images(df: DataFrame, url_col: str = "url", timeout: float = 10.0) -> DataFrame:
    """Add fetched and decoded image columns and an ``error`` column."""
    types = [f.type for f in to_arrow_schema(FETCHED)]
    schema = T.StructType([*df.schema.fields, *FETCHED.fields])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows = [_fetch_one(u, timeout) for u in part.column(url_col).to_pylist()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return df.mapInArrow(fetch, schema)
