"""Spelling variants against a comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabfit.llm import spelling


def one_apart(a, b):
    """Equal after taking one letter out of the longer word, or at one place out of both."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(b[:i] + b[i + 1:] == (a if len(a) < len(b) else a[:i] + a[i + 1:]) and (len(a) < len(b) or a[:i] == b[:i]) for i in range(len(b)))


def plain_variants(texts, min_letters=5, min_count=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    form, out = {}, {}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    for w, n in words.items():
        top = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = top if top and words[top] >= 2 * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def found(spark, texts):
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n int, word string")
    rows = spelling.variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_equals_comparison_of_all_pairs(spark):
    """Few letters, so that pairs repeat within words, and chains of forms."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=300)) for _ in range(40)]
    want = plain_variants(texts)
    assert len(want) > 200 and any(root != form is not None for form, root, *_ in want.values())
    assert found(spark, texts) == want


def test_odd_texts(spark):
    texts = [None, "", "  ", "colour Colour COLOUR color-color_color9colors", "colour " * 4, "École École École école école école",
             "aaaaa " * 3 + "aaaaaa " * 9 + "aaaaaaa " * 30, "x" * 200_000, "word" * 3, "日本語日本 " * 3, "naive naive naive naïve " * 2]
    assert found(spark, texts) == plain_variants(texts)
    assert found(spark, [None]) == {}


def test_pivots_weigh_least():
    rng = random.Random(5)
    for _ in range(200):
        places = sorted(rng.sample(range(12), rng.randint(3, 8)))
        weight = {p: rng.randint(0, 9) for p in places}
        a, b = spelling.pivots(places, weight)
        assert b - a >= 2 and weight[a] + weight[b] == min(weight[p] + weight[q] for p in places for q in places if q - p >= 2)
