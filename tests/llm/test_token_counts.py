"""Token counts after random edits equal those of encoding the whole text."""

from __future__ import annotations

import os
import random

from tabfit.llm import token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up(rng, n):
    return "".join(rng.choice(["a", "Word", " ", "  ", "\n", "7", "12", "'s", "'", "'r", "e", "é", "漢", "🙂", "!!", ". "]) for _ in range(n))


def test_random_edits_match_full_encoding():
    with open(RANKS, "rb") as f:
        tokenizer = token_counts.Tokenizer(f.read())
    full = lambda t: len(tokenizer.encoding.encode_ordinary(t))
    rng = random.Random(2)
    for length in (0, 1, 5, 400, 3000):
        for _ in range(12):
            text = made_up(rng, length)
            tree = token_counts.TokenTree(list(tokenizer.leaves(text)))
            assert tree.total == full(text)
            for _ in range(25):
                start = rng.randint(0, len(text) + 1)
                end = start + rng.choice([0, 0, 1, 3, 60, 1500])
                text, _ = tree.edit(text, start, end, made_up(rng, rng.choice([0, 1, 2, 40, 900])), tokenizer)
                assert tree.total == full(text) and tree.sums[0, 1] == len(text)


def test_documents(spark):
    long = "All work and no play. " * 4000
    rows = [(1, long, [(40_000, 40_003, "new"), (0, 0, "Start ")], 1), (2, None, None, 1), (3, "", [(0, 5, "two words")], 1), (3, "", [None], 1), (None, "x y", [], 1)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}, n_tokens int")
    counted = token_counts.count_tokens(docs)
    after = {(r.doc_id, r.text): r for r in token_counts.apply_edits(counted).collect()}
    assert len(after) == 5
    changed = "Start " + long[:40_000] + "new" + long[40_003:]
    assert after[1, changed].recounted < 4 * token_counts.LEAF
    assert after[1, changed].n_tokens == token_counts.count_tokens(spark.createDataFrame([(changed,)], "text string")).first().n_tokens
    assert after[3, "two words"].n_tokens == 2 and after[2, None].n_tokens == 0 and after[None, "x y"].n_tokens == 2
    assert token_counts.apply_edits(token_counts.count_tokens(docs.where("false"))).count() == 0
