"""The prefix trie against one built in plain Python."""

import collections
import hashlib

import numpy as np
import pytest

from retailstar.llm import prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_trie(paths):
    """``paths``: conversation id to its (role, text) turns."""
    members = collections.defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)

    def row(node):
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        spared = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        return members[node][0], len(node), parent, len(members[node]), len(children), len(leaves), spared, sha

    return sorted(map(row, members), key=lambda r: r[:2])


@pytest.mark.parametrize("piece", [3, 256])
def test_trie_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(prefixes, "PIECE", piece)
    rng = np.random.default_rng(4)
    # Made-up turns; few different ones, so that conversations share prefixes.
    said = [("user", "hi"), ("assistant", "héllo 😀"), ("user", ""), ("", "hi"), ("user", "bye " * 9)]
    paths = {int(c): tuple(said[i] for i in rng.choice(5, rng.integers(0, 9), p=[0.6, 0.2, 0.1, 0.05, 0.05])) for c in range(80)}
    paths |= {c: tuple(said[:2]) * 4 for c in range(100, 130)}  # many copies of one conversation
    rows = [(c, i or None, r or None, t or None, "x") for c, p in paths.items() for i, (r, t) in enumerate(p)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame([tuple(r) for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    got = sorted(map(tuple, prefixes.prefix_trie(turns, ids).collect()), key=lambda r: r[:2])
    assert got == brute_trie(paths)


def test_empty_and_single_conversations(spark):
    turns = spark.createDataFrame([(5, 1, "user", "hi", ""), (5, 1, "user", "hi", "")], TURNS)
    got = sorted(map(tuple, prefixes.prefix_trie(turns).collect()), key=lambda r: r[1])
    assert got == brute_trie({5: (("user", "hi"),) * 2})
    assert prefixes.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_gapless_and_distinct():
    digests = np.random.default_rng(0).integers(0, 40, (5000, 2))
    slots, n = prefixes.assign_slots(digests)
    pairs = {tuple(d): s for d, s in zip(digests.tolist(), slots.tolist(), strict=True)}
    assert n == len(pairs) and sorted(pairs.values()) == list(range(n))
    assert all(pairs[tuple(d)] == s for d, s in zip(digests.tolist(), slots.tolist(), strict=True))
