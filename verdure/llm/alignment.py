"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
everything before belongs together: these places cut both sequences into *groups*,
the smallest stretches that both sides spell with whole tokens.  How often an id of
one side stands in a group with an id of the other shows which tokens mean the
same, as needed to carry embeddings or token losses over to another vocabulary.

Texts are worked on in slices.  In each, ``pandas.merge_asof``, keyed by document,
finds for every token start the token of the other side that covers it; both
directions together give all overlapping pairs, and those that end alike close a
group.

A corpus has far more token pairs than id pairs.  A slice therefore lists each of
its id pairs once, with the number of its documents that hold it; these lists are
added up over the corpus, and the sums go back to the slices, where the documents
know their pairs by the place in the list.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table, stored
from verdure.llm.tokens import PieceEncoder, byte_alphabet, offsets_of, slices, take_ragged, text_slices, vocabulary_path

#: Groups with more pairs than this count their distinct ids first.
PLAIN_PAIRS = 64
#: Bytes of text that are aligned at a time; work space is about a hundredfold.
ALIGNED_BYTES = 1 << 20


def ragged(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of byte strings laid end to end."""
    return offsets_of(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))), np.frombuffer(b"".join(parts), dtype=np.uint8)


class ByteLevelTokens:
    """A byte-level ``tokenizers`` file; special tokens in a text are plain text.

    ``tiktoken`` gives the same ids several times as fast where ids follow the order
    of the merges.  Its splitting overflows on very long runs of white space, so
    very long texts stay with ``tokenizers``.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    LONG = 100_000

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = True
        letters = {c: b for b, c in byte_alphabet().items()}
        model = json.loads(self.library.to_str())["model"]
        tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        spelt = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in tokens]
        self.spelt = ragged(spelt)
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        ranks = {spelt[i]: i for i in model["vocab"].values() if i < len(letters) + len(merged)}
        self.fast = tiktoken.Encoding("", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={}) if merged == list(range(len(letters), len(ranks))) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(token offsets per text, ids)`` of a slice of texts."""
        found = [self.fast.encode_ordinary(t) if self.fast and len(t) < self.LONG else self.library.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        at = offsets_of(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        return at, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=at[-1])


class SentencePieceTokens(PieceEncoder):
    """A ``sentencepiece`` file that sets a space before each text.

    No piece of the usual vocabularies goes on after a word into the next space,
    so texts are cut there, and a worker encodes each distinct part once.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.spelt = ragged([bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)])
        self.crosses = any(re.search("[^\u2581]\u2581", p) for p in pieces)
        self.known: dict[str, bytes] = {}

    def needs_whole(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), True) if self.crosses else pc.match_substring(texts, "\x00").to_numpy(zero_copy_only=False)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text[1:], num_threads=1), dtype=np.uint32)

    def _cut(self, texts: pa.Array) -> pa.Array:
        return pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", "\\1\x00 "), "\x00")

    def _learn(self, pieces: list[str]) -> None:
        found = self.library.encode([p[1:] for p in pieces], num_threads=1)
        self.known.update(zip(pieces, [array("I", ids).tobytes() for ids in found], strict=True))
        # Without a text, the library does not set the space.
        self.known[" "] = array("I", [self.library.piece_to_id("\u2581")]).tobytes()


@lru_cache(maxsize=4)
def tokens_of(path: str) -> ByteLevelTokens | SentencePieceTokens:
    """This worker's encoder for a vocabulary file."""
    return ByteLevelTokens(path) if path.endswith(".json") else SentencePieceTokens(path)


@dataclass
class Side:
    """One tokenizer's tokens of a slice: ids, first bytes, ends, documents, and
    the group of each token, counted over the slice."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    group: np.ndarray | None = None


def tokens_in(texts: pa.Array, path: str) -> tuple[Side, np.ndarray]:
    """The slice's tokens, and which texts they spell exactly."""
    encoder = tokens_of(path)
    at, ids = encoder.encode(texts)
    ids = ids.astype(np.int64)
    spelt_at, spelt = encoder.spelt
    length = spelt_at[ids + 1] - spelt_at[ids]
    ends = np.cumsum(length)
    data = take_ragged(spelt, spelt_at[ids], length)
    want_at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    want = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[want_at[0] : want_at[-1]]
    want_at = want_at - want_at[0]
    got_at = offsets_of(length)[at]
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    if len(data) == len(want) and np.array_equal(got_at, want_at) and np.array_equal(data, want):
        exact = np.ones(len(texts), dtype=bool)
    else:
        exact = np.array([np.array_equal(data[a:b], want[c:d]) for a, b, c, d in zip(got_at, got_at[1:], want_at, want_at[1:], strict=False)], dtype=bool)
    shift = (want_at[:-1] - got_at[:-1])[doc]
    keep = exact[doc]
    return Side(ids[keep], (ends - length + shift)[keep], (ends + shift)[keep], doc[keep]), exact


def covering(starts: Side, cover: Side) -> np.ndarray:
    """For each token start of one side, the token of the other side around it."""
    left = pd.DataFrame({"at": starts.start, "doc": starts.doc})
    right = pd.DataFrame({"at": cover.start, "doc": cover.doc, "token": np.arange(len(cover.ids))})
    return pd.merge_asof(left, right, on="at", by="doc")["token"].to_numpy()


def only(side: Side, keep: np.ndarray) -> Side:
    held = keep[side.doc]
    return Side(side.ids[held], side.start[held], side.end[held], side.doc[held])


def align(texts: pa.Array, path_a: str, path_b: str) -> tuple[Side, Side]:
    """Both sides of a slice of texts with their groups.  Texts that one side does
    not spell exactly have no tokens."""
    (a, exact_a), (b, exact_b) = tokens_in(texts, path_a), tokens_in(texts, path_b)
    if not (exact_a & exact_b).all():
        a, b = only(a, exact_a & exact_b), only(b, exact_a & exact_b)
    if not len(a.ids):
        a.group = b.group = np.zeros(0, dtype=np.int64)
        return a, b
    # Overlapping pairs that end alike; each is found from the later start.
    closes_a, closes_b = np.zeros(len(a.ids) + 1, dtype=np.int64), np.zeros(len(b.ids) + 1, dtype=np.int64)
    by_a, by_b = covering(a, b), covering(b, a)
    from_a = np.flatnonzero(a.end == b.end[by_a])
    from_b = np.flatnonzero(b.end == a.end[by_b])
    closes_a[from_a + 1] = closes_a[by_b[from_b] + 1] = 1
    closes_b[from_b + 1] = closes_b[by_a[from_a] + 1] = 1
    a.group, b.group = np.cumsum(closes_a)[:-1], np.cumsum(closes_b)[:-1]
    return a, b


def distinct_in(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, id, times)``, one for each distinct id of a group."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def linked_ids(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(pairs, document, place, times)``: the slice's distinct pairs of ids that
    share a group, as ``a << 32 | b``, and each document's pairs by their place."""
    if not len(a.ids):
        return (np.zeros(0, dtype=np.int64),) * 4
    groups, width, ids_b = int(a.group[-1]) + 1, int(a.doc[-1]) + 1, int(b.ids.max()) + 1
    doc = np.zeros(groups, dtype=np.int64)
    doc[a.group] = a.doc
    many = np.bincount(a.group, minlength=groups) * np.bincount(b.group, minlength=groups) > PLAIN_PAIRS

    def crossed(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        (group, ids, times), (other_group, other, other_times) = left, right
        count = np.bincount(other_group, minlength=groups)
        each = count[group]
        partner = take_ragged(np.arange(len(other)), (np.cumsum(count) - count)[group], each)
        keys = (np.repeat(ids, each) * ids_b + other[partner]) * width + doc[np.repeat(group, each)]
        return keys, times if times is None else np.repeat(times, each) * other_times[partner]

    few = [(s.group, s.ids, None) if not many.any() else (s.group[~many[s.group]], s.ids[~many[s.group]], None) for s in (a, b)]
    keys, times = np.unique(crossed(*few)[0], return_counts=True)
    if many.any():
        more, more_times = crossed(*[distinct_in(s.group[many[s.group]], s.ids[many[s.group]]) for s in (a, b)])
        keys, index = np.unique(np.concatenate([keys, more]), return_inverse=True)
        times = np.bincount(index, weights=np.concatenate([times, more_times])).astype(np.int64)
    # Keys ascend by pair, then by document.
    pair = keys // width
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    place = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pair)))
    of_doc = keys - pair * width
    by_doc = np.argsort(of_doc.astype(np.uint16 if width < 1 << 16 else np.int64), kind="stable")
    pairs = pair[starts]
    return (pairs // ids_b) << 32 | pairs % ids_b, of_doc[by_doc], place[by_doc], times[by_doc]


def spelt_groups(a: Side, b: Side, texts: int) -> list[bytes]:
    """The groups of each text in writing: ``a1,a2|b1;a3|b2``."""
    tokens, others = len(a.ids), len(b.ids)
    if not tokens:
        return [b""] * texts
    groups = int(a.group[-1]) + 1
    count_a, count_b = np.bincount(a.group, minlength=groups), np.bincount(b.group, minlength=groups)
    ids = np.empty(tokens + others, dtype=np.int64)
    sign = np.zeros(tokens + others, dtype=np.int64)
    at_a = np.arange(tokens) + (np.cumsum(count_b) - count_b)[a.group]
    at_b = np.arange(others) + np.cumsum(count_a)[b.group]
    ids[at_a], ids[at_b] = a.ids, b.ids
    ends = np.cumsum(count_a + count_b)
    sign[ends - count_b - 1], sign[ends - 1] = 1, 2
    offsets, data = numerals(1 + int(ids.max()) // 65536)
    entry = 3 * ids + sign
    length = offsets[entry + 1] - offsets[entry]
    written = take_ragged(data, offsets[entry], length).tobytes()
    per_text = np.bincount(a.doc, minlength=texts) + np.bincount(b.doc, minlength=texts)
    at = offsets_of(length)[offsets_of(per_text)].tolist()
    return [written[x : max(x, y - 1)] for x, y in zip(at, at[1:], strict=False)]


@lru_cache(maxsize=1)
def numerals(blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal numbers below ``blocks * 65536``, each followed by every sign."""
    return ragged([b"%d%c" % (i, sign) for i in range(blocks * 65536) for sign in b",|;"])


def int_lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), pa.array(values, kind))


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with a space before each; an empty one stays empty."""
    return pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.large_string())


def small_slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` of a batch's text column."""
    for at, texts in text_slices(column):
        for a, b in slices(texts, ALIGNED_BYTES):
            yield at + a, texts.slice(a, b - a)


def token_groups(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, a_ids, b_ids, a_group, b_group)`` for every row: the ids of both
    tokenizers over a space and the text, and each token's group, from 0.

    ``path_a`` and ``path_b`` name byte-level ``tokenizers`` files (``.json``) or
    ``sentencepiece`` models.  A null or empty text has no tokens, nor has one that
    a tokenizer changes, so that its tokens spell something else.  Repeated rows
    stay; other columns are not read.
    """
    lists = ["a_ids", "b_ids", "a_group", "b_group"]
    schema = T.StructType([docs.schema[key], *[T.StructField(c, T.ArrayType(T.IntegerType(), False)) for c in lists]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in small_slices(batch.column(1)):
                sides = align(spaced(texts), path_a, path_b)
                counts = [np.bincount(s.doc, minlength=len(texts)) for s in sides]
                first = np.full(len(texts), 0)
                first[sides[0].doc[::-1]] = sides[0].group[::-1]
                columns = [int_lists(n, s.ids, pa.int32()) for n, s in zip(counts, sides, strict=True)]
                columns += [int_lists(n, s.group - first[s.doc], pa.int32()) for n, s in zip(counts, sides, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns], names=[key, *lists])

    return docs.select(key, text).mapInArrow(run, schema)


def link_statistics(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``(key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``: how well its tokens match, judged by the whole corpus.

    A link is a pair of tokens in one group, and its count is the number of rows in
    which its two ids are linked.  ``n_best`` are the links whose count is the
    highest that the id of ``path_a`` has with any other; ``groups_sha256`` is the
    digest of the groups in writing.  Rows are treated as by ``token_groups``; one
    without tokens has zeros and an empty digest.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([
        docs.schema[key],
        *[T.StructField(c, T.LongType()) for c in numbers],
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("slice", T.LongType()),
        # The row's pairs by their place in the slice's list, and how often each.
        T.StructField("places", T.ArrayType(T.IntegerType(), False)),
        T.StructField("times", T.ArrayType(T.IntegerType(), False)),
        # On the first row of a slice: its pairs, and how many rows have each.
        T.StructField("pairs", T.ArrayType(T.LongType(), False)),
        T.StructField("holders", T.ArrayType(T.IntegerType(), False)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in small_slices(batch.column(1)):
                n = len(texts)
                a, b = align(spaced(texts), path_a, path_b)
                pairs, of_doc, place, each = linked_ids(a, b)
                groups = np.zeros(n, dtype=np.int64)
                if len(a.group):
                    last = np.flatnonzero(np.diff(a.group, append=-1))
                    groups = np.bincount(a.doc[last], minlength=n)
                digests = [hashlib.sha256(s).hexdigest() if s else "" for s in spelt_groups(a, b, n)]
                counts = np.bincount(of_doc, minlength=n)
                one = np.zeros(n, dtype=np.int64)
                one[0] = len(pairs)
                columns = [np.bincount(a.doc, minlength=n), np.bincount(b.doc, minlength=n), groups, np.bincount(of_doc, weights=each, minlength=n).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        *[pa.array(c, pa.int64()) for c in columns],
                        pa.array(digests),
                        pa.array(np.full(n, number)),
                        int_lists(counts, place, pa.int32()),
                        int_lists(counts, each, pa.int32()),
                        int_lists(one, pairs, pa.int64()),
                        int_lists(one, np.bincount(place, minlength=len(pairs)), pa.int32()),
                    ],
                    names=schema.names,
                )
                number += 1

    rows = stored(docs.select(key, text).mapInArrow(run, schema), "aligned")
    listed = rows.select("slice", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of")).select("slice", "place", "of.pairs", "of.holders")
    counts = stored(listed.groupBy("pairs").agg(F.sum("holders").alias("count")), "pair-counts")
    # One row for each id of the first vocabulary, so its size bounds the broadcast.
    first_id = F.shiftright("pairs", 32)
    highest = counts.groupBy(first_id.alias("id")).agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), first_id == F.col("id")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    judged = listed.select(F.col("slice").alias("of_slice"), "place", "pairs").join(judged, "pairs").select("of_slice", "place", "count", "best")

    kept = [key, *numbers, "groups_sha256"]
    out = T.StructType([*[schema[c] for c in kept], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def judge(own: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        places, times = (own[c].combine_chunks() for c in ("places", "times"))
        at, times = offsets_of(places.value_lengths().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(of[places.flatten().to_numpy()] * times)]) for of in (best, count)]
        return pa.Table.from_arrays([*[own[c] for c in kept], *[pa.array((s[at[1:]] - s[at[:-1]]).astype(np.int64)) for s in sums]], names=out.names)

    return rows.select(*kept, "slice", "places", "times").groupBy("slice").cogroup(judged.groupBy("of_slice")).applyInArrow(judge, out)


def align_documents(spark: SparkSession, root: str, vocabulary_a: str | None = None, vocabulary_b: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    a, b = vocabulary_a or vocabulary_path("byte_bpe_50k.json"), vocabulary_b or vocabulary_path("piece_bpe_32k.model")
    return link_statistics(corpus_table(spark, root, "documents"), a, b)
