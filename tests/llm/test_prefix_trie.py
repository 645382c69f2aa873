"""The prefix trie against a walk over all prefixes, on turns made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from verdure.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(set), defaultdict(lambda: [0, 0])
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        below[node][0] += not children[node]
        below[node][1] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            below[node[:-1]] = [x + y for x, y in zip(below[node[:-1]], below[node], strict=True)]

    def ends(node: tuple) -> str:
        return hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below[n], ends(n)) for n, m in members.items()}


@pytest.mark.parametrize("cell_rows", [1000, 2])
def test_subtrees_equal_a_walk(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(trie, "CELL_ROWS", cell_rows)  # children linked in one cell, and across many
    rng = random.Random(cell_rows)
    made_up = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "a", ""])) for _ in range(rng.randrange(1, 6))] for c in range(3, 90)}
    made_up |= {100 + k: [("user", "hello there")] * 40 for k in range(6)}  # equal and long
    made_up |= {200: [("user", "hello there")] * 7}
    rows = [(c, t if t else None, r or None, x or None, 5) for c, turns in made_up.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 5)], SCHEMA).repartition(4)
    members = spark.createDataFrame([(c,) for c in [*made_up, 1, 700]], "conv_id long")
    got = trie.prefix_trie(turns, members).collect()
    assert {tuple(r)[:8] for r in got} == walked(made_up | {1: [], 700: []}) and len(got) == len({tuple(r)[:2] for r in got})
    # The tour enters and leaves every node once, children between their parent's arcs.
    assert sorted([r.enter for r in got] + [r.leave for r in got]) == list(range(2 * len(got)))
    arcs = {(r.conv_id, r.depth): r for r in got}
    for r in got:
        if r.depth:
            up = arcs[r.parent_conv_id, r.depth - 1]
            assert up.enter < r.enter < r.leave < up.leave


def test_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(nothing).count() == 0
    root = trie.prefix_trie(nothing, spark.createDataFrame([(4,), (11,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 2, 0, 1, 0)] and root[0].ends_sha256 == hashlib.sha256(b"4,11").hexdigest()
