"""Packing documents' token ids into training sequences of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open
windows.  A document gives whole windows first; its rest goes into the open
window that it fills best.  When it fits into none, the fullest window is
filled up with its beginning and emitted.  At the partition's end the windows
left open are merged into full ones, and what then remains is split at powers
of two, the lengths that need no padding.  So no sequence holds padding, and
each emitted window cuts one document at most.

Memory per task is bounded by the open windows; no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdure.llm.digests import ids_crc32
from verdure.llm.encoding import encode
from verdure.llm.tables import corpus_table
from verdure.llm.tokens import id_lists, offsets_of, vocabulary_path

#: (document, start in it, ids, ids of the whole document)
Piece = tuple[object, int, np.ndarray, int]


class Window:
    """An open sequence: its pieces and how many ids they hold."""

    def __init__(self) -> None:
        self.pieces: list[Piece] = []
        self.filled = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.filled += len(piece[2])


def split(piece: Piece, at: int) -> tuple[Piece, Piece]:
    key, start, ids, whole = piece
    return (key, start, ids[:at], whole), (key, start + at, ids[at:], whole)


def windows(documents: Iterator[Piece], capacity: int, open_windows: int) -> Iterator[list[Piece]]:
    """The sequences of one partition, each a list of pieces."""
    held: list[Window] = []
    for rest in documents:
        while len(rest[2]) >= capacity:
            full, rest = split(rest, capacity)
            yield [full]
        while len(rest[2]):
            best = min((w for w in held if w.filled + len(rest[2]) <= capacity), key=lambda w: -w.filled, default=None)
            if best is None and len(held) < open_windows:
                held.append(best := Window())
            if best is None:
                best = max(held, key=lambda w: w.filled)
                head, rest = split(rest, capacity - best.filled)
                best.add(head)
            else:
                best.add(rest)
                rest = split(rest, len(rest[2]))[1]
            if best.filled == capacity:
                held.remove(best)
                yield best.pieces
    yield from merged([p for w in sorted(held, key=lambda w: -w.filled) for p in w.pieces], capacity)


def merged(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Leftover pieces as full sequences, then as sequences of falling powers of two."""
    left = sum(len(p[2]) for p in pieces)
    size, out = 0, Window()
    for rest in pieces:
        while len(rest[2]):
            if not out.filled:
                size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
            head, rest = split(rest, min(len(rest[2]), size - out.filled))
            out.add(head)
            if out.filled == size:
                yield out.pieces
                left -= size
                out = Window()


def pack(tokens: DataFrame, key: str = "doc_id", ids: str = "ids", capacity: int = 4096, open_windows: int = 16) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``sequence_id`` and ``offset`` say where the piece ``ids`` lies; it begins
    at ``start`` in its document, which has ``doc_tokens`` ids.  Every id lies
    in one piece.  Rows with null or no ids give no piece; repeated rows are
    packed each; other columns are not read.
    """
    schema = T.StructType([
        tokens.schema[key],
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ])
    key_type = pa.int64() if schema[0].dataType == T.LongType() else None

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            lists = batch.column(1)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            at = offsets_of(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            for k, name in enumerate(batch.column(0).to_pylist()):
                # A copy, so that an open window doesn't keep the whole batch.
                yield name, 0, flat[at[k] : at[k + 1]].copy(), at[k + 1] - at[k]

    def rows(found: list[tuple[int, int, Piece]]) -> pa.RecordBatch:
        names, starts, parts, whole = zip(*(p for _, _, p in found), strict=True)
        length = np.array([len(p) for p in parts], dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, key_type), pa.array(starts, pa.int64()), pa.array(length), pa.array(whole, pa.int64()), pa.array([s for s, _, _ in found], pa.int64()), pa.array([o for _, o, _ in found], pa.int64()), id_lists(offsets_of(length), np.concatenate(parts).astype(np.int32))],
            names=schema.names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        found: list[tuple[int, int, Piece]] = []
        held = 0
        for pieces in windows(documents(batches), capacity, open_windows):
            offset = 0
            for piece in pieces:
                found.append((number, offset, piece))
                offset += len(piece[2])
            number, held = number + 1, held + offset
            if held >= 1 << 20:
                yield rows(found)
                found, held = [], 0
        if found:
            yield rows(found)

    return tokens.select(key, ids).mapInArrow(run, schema)


def pack_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's ids and an end mark, packed into sequences of 4096: one
    row per piece with its place and the CRC-32 of its ids."""
    tokens = encode(corpus_table(spark, root, "documents"), vocabulary or vocabulary_path("word_bpe_49k.json"), end_id=2)
    return pack(tokens).select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

