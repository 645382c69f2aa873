"""Byte-pair token ids of whole texts, as the ``tokenizers`` library gives them.

Natural text repeats its words, so every text is cut at places where the
tokenizer starts a new pre-token whatever stands around, and each distinct
piece is encoded once per Python worker.  The concatenation equals the
library's ids of the whole text.  Everything here runs on Arrow columns inside
Spark tasks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks a cut; a text that holds it is encoded in one go.
_CUT = "\x00"
#: Texts are worked on in slices of about so many bytes.
SLICE_BYTES = 4 << 20
#: Distinct pieces remembered per worker; beyond it the memory starts afresh.
MAX_PIECES = 400_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this worker for the tokenizer file ``path``."""
    return PieceEncoder(path)


def take_ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    at = np.repeat(starts - before, lengths)
    at += np.arange(len(at), dtype=at.dtype)
    return flat[at]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def string_column(column: pa.Array) -> pa.Array:
    """The column as strings with 64-bit offsets, null as the empty text.

    Built anew: compute functions misread a cast slice whose first offset is
    not zero.
    """
    return pa.array([text or "" for text in column.to_pylist()], pa.large_string())


def text_slices(column: pa.Array, rows: int = 1000) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` of a batch's text column, in slices of a few
    megabytes, so that no task holds work space for a whole batch."""
    for start in range(0, len(column), rows):
        texts = string_column(column.slice(start, rows))
        for a, b in slices(texts):
            yield start + a, texts.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield at, to
        at = to


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PieceEncoder:
    """Encodes texts piece by piece with a bounded memory of known pieces."""

    #: One word of Latin letters, which is one pre-token and needs no splitting.
    WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-įı-ž]+)")

    def __init__(self, path: str):
        self.library = tokenizer(path)
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.alphabet = byte_alphabet()
        self.lower = self._form("A") == "a"
        self.space = self._form(" a")[:-1]

    def _form(self, word: str) -> str:
        normal = self.library.normalizer
        word = normal.normalize_str(word) if normal else word
        return self.library.pre_tokenizer.pre_tokenize_str(word)[-1][0]

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Words go straight to the merge model, other pieces through the library."""
        rest, merge = [], self.library.model.tokenize
        for piece in pieces:
            if m := self.WORD.fullmatch(piece):
                word = m[2].lower() if self.lower else m[2]
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.alphabet)
                self.known[piece] = array("I", [t.id for t in merge(self.space + word if m[1] else word)]).tobytes()
            else:
                rest.append(piece)
        for piece, found in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[piece] = array("I", found.ids).tobytes()

    def _ids(self, pieces: list[str]) -> list[bytes]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MAX_PIECES:
            self.known, new = {}, pieces
        self._learn(new)
        return [self.known[p] for p in pieces]

    def needs_whole(self, texts: pa.Array) -> np.ndarray:
        """Texts holding the cut mark, or an added token: white space before
        such a token is tokenized as at the end of a text."""
        odd = pc.match_substring(texts, _CUT)
        for token in self.added:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        return odd.to_numpy(zero_copy_only=False)

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Cuts stand before a space that a letter, digit or ASCII sign follows
        (such a space always starts a pre-token), and between a letter and a
        full stop or comma that white space follows.  A tokenizer that drops
        white space lets every space and line end be a cut."""
        if not self.space:
            cut = pc.replace_substring(pc.replace_substring(texts, "\n", _CUT), " ", _CUT)
        else:
            cut = pc.replace_substring_regex(texts, r" ([!-~\pL\pN])", _CUT + r" \1")
        cut = pc.replace_substring_regex(cut, r"([^\PLİ])([.,][\x00\n])", r"\1" + _CUT + r"\2")
        return pc.split_pattern(cut, _CUT)

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """``(piece offsets per text, pieces, token offsets per piece, ids)``."""
        lists = self._cut(texts)
        at = lists.offsets.to_numpy().astype(np.int64)
        values = lists.values.slice(at[0], at[-1] - at[0])
        coded = values.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) >> 2
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        index = coded.indices.to_numpy()
        starts = (np.cumsum(lengths) - lengths)[index]
        return at - at[0], values, offsets_of(lengths[index]), take_ragged(flat, starts, lengths[index])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(token offsets per text, ids)`` of a slice of texts."""
        odd = self.needs_whole(texts)
        if odd.any():
            found = [None] * len(texts)
            for i in np.flatnonzero(odd):
                found[i] = self.whole(texts[int(i)].as_py())
            rest = np.flatnonzero(~odd)
            if len(rest):
                at, ids = self.encode(texts.take(pa.array(rest)))
                for k, i in enumerate(rest):
                    found[i] = ids[at[k] : at[k + 1]]
            return offsets_of(np.array([len(x) for x in found], dtype=np.int64)), np.concatenate(found)
        of_text, _, of_piece, ids = self.pieces(texts)
        return of_piece[of_text], ids


def id_lists(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """An Arrow list column over the flat ids, without copying them per row."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
