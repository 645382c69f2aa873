"""Aligned tokens against a walk along both sequences, on texts made up here."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from verdure.llm import alignment
from verdure.llm.tokens import byte_alphabet, vocabulary_path

A, B = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    long = "zusammengesetzt, überall  und 12345 \n" * 3000
    odd = [None, "", " ", "a", "  a  ", "a\x00b", "<|endoftext|> plain", "<s> <0x41>", "▁ changed", "数字…é é 🙂🙂", "x" * 3001, "\n \n\t", "=" * 777 + " -" * 99]
    return dict(enumerate([*odd, long, "same text", "same text", "the same text again"]))


def walked(texts: dict[int, str | None]) -> dict[int, list[tuple[list[int], list[int]]]]:
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = {c: x for x, c in byte_alphabet().items()}

    def spelt(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    out = {}
    for k, text in texts.items():
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        right = [(i, spelt(i)) for i in b.encode(text)] if text else []
        out[k] = []
        if b"".join(x for _, x in left) != b"".join(x for _, x in right) or not text:
            continue
        ahead, group = 0, ([], [])
        while left or right:
            side = int(ahead > 0)
            i, own = (left, right)[side].pop(0)
            group[side].append(i)
            ahead += len(own) if not side else -len(own)
            if not ahead:
                out[k].append(group)
                group = ([], [])
    return out


def test_groups_and_statistics_equal_a_walk(spark, texts):
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, slice int").repartition(3)
    want = walked(texts)
    for r in alignment.token_groups(docs, A, B).collect():
        groups = defaultdict(lambda: ([], []))
        for side, (ids, of) in enumerate(((r.a_ids, r.a_group), (r.b_ids, r.b_group))):
            for i, g in zip(ids, of, strict=True):
                groups[g][side].append(i)
        assert [groups[g] for g in range(len(groups))] == want[r.doc_id], r.doc_id

    links = {k: Counter() for k in want}
    for k, groups in want.items():
        for left, right in groups:
            for (i, n), (j, m) in ((x, y) for x in Counter(left).items() for y in Counter(right).items()):
                links[k][i, j] += n * m
    count = Counter(p for found in links.values() for p in found)
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    rows = {r.doc_id: r for r in alignment.link_statistics(docs, A, B).collect()}
    assert rows.keys() == want.keys()
    for k, r in rows.items():
        spelt = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in want[k])
        assert r.groups_sha256 == (hashlib.sha256(spelt.encode()).hexdigest() if spelt else "")
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in want[k]), sum(len(g[1]) for g in want[k]), len(want[k]))
        assert (r.n_links, r.count_sum) == (sum(links[k].values()), sum(m * count[p] for p, m in links[k].items()))
        assert r.n_best == sum(m for p, m in links[k].items() if count[p] == highest[p[0]])


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.token_groups(nothing, A, B).count() == 0 == alignment.link_statistics(nothing, A, B).count()
    one = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in alignment.link_statistics(one, A, B).collect()] == [(1, 0, 0, 0, 0, "", 0, 0)]
