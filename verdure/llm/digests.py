"""Checksums of token ids, computed on Arrow columns."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
    ends = 4 * np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.int64())
