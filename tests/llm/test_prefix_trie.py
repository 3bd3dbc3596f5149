"""The prefix trie against one built in plain Python from all prefixes.  All conversations are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tabfit.llm import prefix_trie

DDL = "conv_id long, turn long, role string, text string, path int"


def plain_trie(rows, extra=()):
    """{(smallest member, depth): (parent's smallest member, members, children, leaves, saved words, ids that end here)}."""
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()} | {c: () for c in extra if c not in talks}
    members = defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        ends = sorted(c for c in ids if talks[c] == node)
        out[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), children, len(leaves), saved, ends)
    return out


def built(spark, rows, extra=None):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, DDL), None if extra is None else spark.createDataFrame([(c,) for c in extra], "conv_id long"))
    ids = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.conv_ids[0]):
        ids[r.conv_id, r.depth] += r.conv_ids
    found = [((r.conv_id, r.depth), (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ids[r.conv_id, r.depth])) for r in nodes.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def shared_openings(seed):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(1000), 150):
        same = rng.random() < 0.35  # a third of all conversations are equal
        for t in range(4 if same else rng.randint(0, 6)):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", "the same" if same else rng.choice(["a b", "c", ""]), 0))
    return rows


@pytest.mark.parametrize("samples, turns", [(4, 64), (2, 2)])
def test_equals_plain_trie(spark, monkeypatch, samples, turns):
    """Many small shards, so that nodes reach over several of them; short splitters and short pieces too."""
    monkeypatch.setattr(prefix_trie, "FEWEST", 12)
    monkeypatch.setattr(prefix_trie, "SAMPLES", samples)
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", turns)
    monkeypatch.setattr(prefix_trie, "PIECE", 5)
    rows = shared_openings(samples)
    extra = list(range(1000, 1010))
    assert built(spark, rows, extra) == plain_trie(rows, extra)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, 0, "user", "x", 2), (1, 0, "user", "x", 2), (1, 0, "user", "a", 2), (2, 5, "", "", None),
            (None, 0, "user", "x", 1), (3, 0, "user", "long " * 50_000, 1), (4, 0, "userl", "ong " + "long " * 49_999, 1), (5, 1, "user", "long " * 50_000, 1)]
    assert built(spark, rows) == plain_trie(rows)


def test_no_conversations(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], DDL))
    assert nodes.count() == 0 and ends.count() == 0
