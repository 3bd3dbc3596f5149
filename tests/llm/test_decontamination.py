"""Spaced-seed overlaps: substituted passages are found, unrelated text is not."""

from __future__ import annotations

import itertools
import random

import pytest

from tabfit.llm import decontamination

RNG = random.Random(11)
#: Made-up words.
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(3000)]


def passage(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def overlaps(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, overlaps int, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.mark_overlaps(docs, items)
    assert out.columns == ["doc_id", "text", "item_id", "overlaps"]
    return {r.doc_id: [(o.item, o.tokens, o.equal) for o in r.overlaps] for r in out.collect()}


def test_planted_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 200)  # several blocks
    items = [passage(n) for n in (40, 60, 30, 25, 9, 5, 45)]
    changed = list(items[1])
    for i in range(3, 60, 7):
        changed[i] = "different"
    filler = lambda: " ".join(passage(80))
    docs = {
        1: filler() + " " + " ".join(items[0]).upper().replace(" ", ",  ") + "! " + filler(),
        2: " ".join(changed),
        3: filler() + " " + " ".join(items[2][:14]) + " " + filler(),
        4: filler() + " " + " ".join(items[3][:9]) + " " + filler(),
        5: " ".join(items[4]) + " " + " ".join(items[5]),
        6: None, 7: "", 8: " ".join(passage(60_000)),
        9: " ".join(items[6]) + " " + " ".join(items[0]) + " " + " ".join(items[0]),
    }
    got = overlaps(spark, [(i, t, 0, "x") for i, t in docs.items()], [(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "")])
    assert got[1] == [(0, 40, 40)]
    assert [o[0] for o in got[2]] == [1] and got[2][0][2] >= 48
    assert [(i, n >= 14) for i, n, _ in got[3]] == [(2, True)]
    assert got[5] == [(4, 9, 9)]
    assert got[4] == got[6] == got[7] == got[8] == []
    assert sorted(got[9]) == [(0, 40, 40), (6, 45, 45)]


@pytest.mark.parametrize("n", range(8, 26))
def test_a_fifth_may_differ_anywhere(n):
    """Items with substituted tokens are found up to a fifth, at the ends too, and not beyond."""
    item = passage(n)
    index = decontamination.SeedIndex([(0, item), (1, passage(30))])

    def found(places):
        words = [*passage(20), *("different" if i in places else t for i, t in enumerate(item)), *passage(20)]
        return [o["item"] for o in index.overlaps(" ".join(words), 13, 0.8)]

    patterns = list(itertools.combinations(range(n), n // 5))
    for places in patterns if len(patterns) < 500 else RNG.sample(patterns, 500):
        assert found(places) == [0], places
    if n <= 13:
        assert found(RNG.sample(range(n), n // 5 + 1)) == []


def test_one_early_token_differs():
    item = passage(15)
    found = decontamination.SeedIndex([(7, item)]).overlaps(" ".join([*item[:3], "different", *item[4:]]), 13, 0.8)
    assert found == [{"item": 7, "tokens": 15, "equal": 14, "at": 0}]


def test_empty_tables(spark):
    assert overlaps(spark, [(1, "a b c", 0, "x")], []) == {1: []}
    assert overlaps(spark, [], [(1, "a b c d e f g h i j")]) == {}
