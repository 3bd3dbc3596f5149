"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tabfit.llm import simhash
from tabfit.llm.components import smallest_reachable

MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values, links):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {v: find(v) for v in values}


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(4))
    base = [" ".join(word() for _ in range(150)) for _ in range(12)]
    out = [None, "", " \n", "One", "one two three", "A b C d", "a B c D", "x " * 3000]
    for text in base:
        out += [text, text.upper(), text + " end"]
        words = text.split()
        words[70] = "changed"
        out.append(" ".join(words))
    return out


def test_groups_match_all_pairs(spark):
    rows = [(i * 7 % 100, t) for i, t in enumerate(made_up_texts())] + [(None, "one"), (0, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), radius=4).collect()
    values = {plain_fingerprint(t) for _, t in rows}
    links = [(a, b) for a in values for b in values if a < b and bin(a ^ b).count("1") <= 4]
    roots = plain_roots(values, links)
    least = {}
    for i, t in rows:
        if i is not None:
            r = roots[plain_fingerprint(t)]
            least[r] = min(i, least.get(r, i))
    want = sorted((i is None, i or 0, f"{plain_fingerprint(t):016x}", least[roots[plain_fingerprint(t)]]) for i, t in rows)
    assert sorted((r.id is None, r.id or 0, r.fingerprint, r.component_id) for r in got) == want
    assert sum(r.kept for r in got) == len(set(roots.values()))
    assert len(links) > 10


def test_links_keep_components_of_clustered_fingerprints(spark, monkeypatch):
    """Small tiles, so that cells are cut and tile pairs compared apart."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = [int(centres[0])]
    for c in np.concatenate([centres, np.repeat(centres[:2], 150)]):
        flips = rng.choice(64, rng.integers(0, 5), replace=False)
        values.append(int(c) ^ sum(1 << int(b) for b in flips))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    want = plain_roots(values, [(a, b) for a in values for b in values if a < b and bin((a ^ b) & MASK).count("1") <= 4])
    assert {v: got.get(v, v) for v in values} == want


def test_long_chain_ends_at_its_smallest_node(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in smallest_reachable(links).collect()} == {(n, 0) for n in chain} | {(100, 100), (101, 100)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string, fp int")).count() == 0
