"""Tries of conversations against dictionaries of their openings."""

import hashlib
import random
from collections import defaultdict

import pytest

from itemflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, name string, depth int"


def expected(rows, ids=()):
    """One tuple per node, from all openings of all conversations."""
    sequences = {c: [] for c in [*ids, *(r[0] for r in rows)] if c is not None}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            sequences[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    found = []
    for node, convs in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = [n for n in below[node] if len(below[n]) == 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                      saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.build_trie(turns, ids).collect()), key=lambda r: r[:2])


def conversations(seed, count, longest):
    """Made-up chats over a few short texts, so that many openings are shared."""
    rng = random.Random(seed)
    return [(c, t, "user" if t % 2 else "assistant", rng.choice(["", "a", "bb", "漢字🙂"][:2 + t % 3]))
            for c in range(count) for t in range(rng.randint(1, longest))]


# Made-up odd rows: no id, no turn number, missing roles and texts, repeated rows and turn numbers.
ODD = [(None, 1, "user", "x"), (1, None, None, None), (1, None, "", ""), (1, 2, "user", "b"), (1, 2, "user", "a"), (2, 1, "", ""),
       (2, 2, None, None), (2, 2, None, None), (-3, 1, None, "long " * 5000)]


@pytest.mark.parametrize("rows,ids", [(ODD, [1, 5, None, 5, 12]), (ODD, None), ([], [7, 8]), ([], None), (conversations(1, 60, 9), [99])])
def test_trie_equals_dictionaries(spark, rows, ids):
    assert found(spark, rows, ids) == expected(rows, ids or ())


def test_long_conversations_are_joined_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK", 4)
    rows = [*conversations(2, 20, 12), *((c, t, "user", "z" if t < 30 else str(c)) for c in (50, 51) for t in range(37))]
    assert found(spark, rows) == expected(rows)
