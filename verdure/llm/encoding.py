"""Token ids of documents and back: byte-pair encoding with chunk reuse.

Texts are cut into chunks where a rolling hash of the last bytes says so, so
that equal passages give equal chunks wherever they stand.  A Python worker
encodes each distinct chunk once and keeps it in a bounded store.  A cut may
fall inside a word, so every join of two chunks is repaired: the text from the
last certain pre-token start before the cut to the first one after it is
encoded again, and that window grows over whole chunks until both of its ends
agree with the chunks beside it.  The result equals the ids of the whole text.

No rows move between tasks; a lost task is repeated from its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table
from verdure.llm.tokens import (
    PieceEncoder,
    encoder,
    id_lists,
    offsets_of,
    slices,
    take_ragged,
    text_slices,
    tokenizer,
    vocabulary_path,
)

#: Bytes that decide on a cut, and the mean number of bytes between two cuts.
WINDOW, CHUNK_BYTES = 8, 1024
#: Chunks kept by a worker before the store starts afresh.
MAX_CHUNKS = 20_000


def encode(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", end_id: int | None = None) -> DataFrame:
    """``(key, ids)`` for every row: the ids of its whole text, then ``end_id``
    if given.  A null text counts as empty; repeated rows stay; other columns
    are not read."""
    schema = T.StructType([df.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            for a, texts in text_slices(batch.column(1)):
                at, ids = known.encode(texts)
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), id_lists(at, ids)], names=[key, "ids"])

    return df.select(key, text).mapInArrow(run, schema)


def content_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ascending chunk starts for texts that begin at ``starts`` in ``data``.

    A cut stands after ``WINDOW`` bytes whose polynomial hash falls in one of
    ``CHUNK_BYTES`` classes, before the first byte of a character, and never
    so close to a text's start that the text before it has a say.
    """
    hashed, width = data.astype(np.uint32), 1
    while width < WINDOW:
        hashed[width:] += hashed[:-width] * np.uint32(pow(2654435761, width, 1 << 32))
        width *= 2
    hashed *= np.uint32(2246822519)
    found = np.flatnonzero((hashed[:-1] >> np.uint32(32 - CHUNK_BYTES.bit_length() + 1) == 0) & ((data[1:] & 0xC0) != 0x80)) + 1
    text = np.searchsorted(starts, found, side="right") - 1
    return np.union1d(starts, found[found - starts[text] >= WINDOW])


class ChunkEncoder:
    """Encodes texts chunk by chunk; a chunk is kept as its first piece, the
    ids between, and its last piece."""

    def __init__(self, pieces: PieceEncoder):
        self.pieces = pieces
        self.store: dict[str, tuple[str, bytes | None, str]] = {}

    def _learn(self, chunks: list[str]) -> None:
        texts = pa.array(chunks, pa.large_string())
        for a, b in slices(texts):
            of_chunk, pieces, of_piece, ids = self.pieces.pieces(texts.slice(a, b - a))
            first = pieces.take(pa.array(of_chunk[:-1])).to_pylist()
            last = pieces.take(pa.array(of_chunk[1:] - 1)).to_pylist()
            data, count = ids.tobytes(), np.diff(of_chunk)
            begin, end = of_piece[of_chunk[:-1] + 1] * 4, of_piece[of_chunk[1:] - 1] * 4
            for k in range(b - a):
                self.store[chunks[a + k]] = (first[k], data[begin[k] : end[k]], last[k]) if count[k] > 1 else (first[k], None, "")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(token offsets per text, ids)`` of a slice of texts."""
        if self.pieces.needs_whole(texts).any() or not texts.buffers()[2]:
            return self.pieces.encode(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        starts = offsets - offsets[0]
        if not len(data):
            return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint32)
        cuts = np.union1d(content_cuts(data, np.unique(starts[:-1][starts[:-1] < len(data)])), [len(data)])
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.store) > MAX_CHUNKS:
            self.store = {}
        self._learn([c for c in distinct if c not in self.store])
        known = [self.store[c] for c in distinct]

        # Each text is window, chunk middle, window, ..., window.
        windows: list[str] = []
        parts: list[list[bytes | int]] = []
        of_text = np.searchsorted(cuts, starts)
        index = coded.indices.to_pylist()
        for k in range(len(texts)):
            own: list[bytes | int] = []
            window = ""
            for i in index[of_text[k] : of_text[k + 1]]:
                first, middle, last = known[i]
                window += first
                if middle is not None:
                    own += [len(windows), middle]
                    windows.append(window)
                    window = last
            own.append(len(windows))
            windows.append(window)
            parts.append(own)
        at, ids = self.pieces.encode(pa.array(windows, pa.large_string()))
        repaired, at = ids.tobytes(), (at * 4).tolist()
        out = [b"".join(repaired[at[p] : at[p + 1]] if isinstance(p, int) else p for p in own) for own in parts]
        return offsets_of(np.fromiter(map(len, out), dtype=np.int64, count=len(out)) >> 2), np.frombuffer(b"".join(out), dtype=np.uint32)


@lru_cache(maxsize=2)
def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    """The chunk encoder of this worker."""
    return ChunkEncoder(encoder(vocabulary))


def encode_by_chunks(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, ids)`` for every row, by reuse of content-defined chunks.

    A null or empty text has no ids; repeated rows stay; other columns are not
    read.  ``vocabulary`` is a ``tokenizers`` file that every executor can open.
    """
    schema = T.StructType([df.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_encoder(vocabulary)
        for batch in batches:
            for a, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), id_lists(*chunks.encode(texts))], names=[key, "ids"])

    return df.select(key, text).mapInArrow(run, schema)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)``: the bytes that each token id of a byte-level
    vocabulary stands for."""
    library = tokenizer(vocabulary)
    letters = {c: b for b, c in encoder(vocabulary).alphabet.items()}
    tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    spelt = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in tokens]
    return offsets_of(np.array([len(s) for s in spelt], dtype=np.int64)), np.frombuffer(b"".join(spelt), dtype=np.uint8)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text of its token ids in the column ``into``.

    For byte-level vocabularies.  Bytes that are not UTF-8, as after a cut
    inside a character, become U+FFFD; null ids become the empty text.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(into, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt_at, spelt = token_bytes(vocabulary)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            step = max(1, min(256, (8 << 20) // max(1, 4 * len(column.flatten()) // max(1, len(column)))))
            for a in range(0, len(column), step):
                lists = column.slice(a, step)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                count = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                length = spelt_at[flat + 1] - spelt_at[flat]
                text_at = offsets_of(length)[offsets_of(count)]
                data = take_ragged(spelt, spelt_at[flat], length)
                texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(text_at), pa.py_buffer(data))
                try:
                    texts.validate(full=True)
                except pa.ArrowInvalid:
                    whole = data.tobytes()
                    texts = pa.array([whole[x:y].decode("utf-8", "replace") for x, y in zip(text_at, text_at[1:], strict=False)], pa.large_string())
                yield pa.RecordBatch.from_arrays([*batch.slice(a, step).columns, texts.cast(pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)


def encode_and_decode_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: per document the number of
    ids, the SHA-256 of the ids joined by commas and that of the decoded text."""
    vocabulary = vocabulary or vocabulary_path("byte_bpe_50k.json")
    ids = encode_by_chunks(corpus_table(spark, root, "documents"), vocabulary)
    return decode(ids, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
