"""Repeated passages against a brute-force search, and the suffix arrays behind it."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tabfit.llm import repeated_passages, suffix_arrays


def plain(rows, size=50):
    """(id, bytes, removed, spans, kept) of each row by looking up every string."""
    first = {}
    key = lambda i: float("inf") if i is None else i
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - size + 1):
            s = b[p:p + size]
            first[s] = min(first.get(s, float("inf")), key(i))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - size + 1):
            if first[b[p:p + size]] < key(i):
                gone[p:p + size] = b"\1" * size
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()), key=str)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh \0", "é🙂x"])
def test_suffix_order_and_prefixes(letters):
    rng = random.Random(1)
    text = "".join(rng.choice(letters) for _ in range(1500))
    text = np.frombuffer((text[:700] + text[:500] + text).encode(), np.uint8)
    raw = text.tobytes()
    order = suffix_arrays.suffix_array(text)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = suffix_arrays.common_prefixes(text, order, 50)
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert n == len(os.path.commonprefix([raw[a:a + 50], raw[b:b + 50]]))


@pytest.fixture
def made_up_rows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    words = lambda n: " ".join(word() for _ in range(n))
    passage, texts = [words(14) for _ in range(6)], []
    for _ in range(60):
        texts.append(" ".join(rng.choice([words(12), rng.choice(passage), rng.choice(passage)[rng.randint(0, 30):]]) for _ in range(rng.randint(1, 6))))
    texts += [texts[3], texts[3], texts[5] + "x", None, "", "z" * 49, "z" * 50, "z" * 51, "z" * 700, "ab" * 400, "q" + "ab" * 100, "\0" * 120, "\0" * 60 + "b"]
    ids = [i * 37 % 101 for i in range(len(texts))]
    return [*zip(ids, texts), (ids[4], texts[9]), (ids[4], texts[4]), (None, texts[7]), (None, passage[0] * 2)]


@pytest.mark.parametrize("shard", [1 << 23, 700])
def test_matches_brute_force(spark, made_up_rows, monkeypatch, shard):
    """With small shards the merging between them decides."""
    monkeypatch.setattr(repeated_passages, "RANGE", 4000)
    docs = spark.createDataFrame(made_up_rows, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    assert found(repeated_passages.remove_repeats(docs)) == plain(made_up_rows)
    if shard == 700:  # the workers keep their own constants, so this one runs here
        packed = []
        for at in range(2):
            part = made_up_rows[at::2]
            ids = np.array([repeated_passages.LAST if i is None else i for i, _ in part])
            texts, numbers = [(t or "").encode() for _, t in part], np.arange(len(part)) * 2 + at
            filed = [repeated_passages._runs(np.frombuffer(t, np.uint8), np.array([len(t)]), 50) for t in texts]
            runs = [(first, (hashes.astype(np.int64) & 0xFFFFFF) << 8 | count) for first, count, hashes in filed]
            packed += [p for r, p in repeated_passages.cut_runs(ids, numbers, texts, runs, 50, 1) if r == 0]
        one = repeated_passages.repeated_stretches(packed, 50)
        monkeypatch.setattr(repeated_passages, "SHARD", 1 << 23)
        assert [x.tolist() for x in one] == [x.tolist() for x in repeated_passages.repeated_stretches(packed, 50)]


def test_rows_that_share_an_id_keep_their_own_stretches(spark):
    """Many made-up texts without an id; every third one repeats a passage of document 1."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage = words(12)
    rows = [(1, passage)] + [(None, words(12 + i % 5) + (passage if i % 3 == 0 else "")) for i in range(3000)]
    assert found(repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_documents(spark, data_root, which):
    docs = spark.read.parquet(os.path.join(data_root, which, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(repeated_passages.remove_repeats(docs)) == plain(rows)
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


def test_filed_runs_take_little_room():
    """What is shuffled for every run of a text stays below six bytes."""
    rng = np.random.default_rng(4)
    texts = [bytes(rng.integers(97, 123, 2000, np.uint8)) for _ in range(500)]
    ids = np.arange(500) * 3
    runs = sum(len(repeated_passages._runs(np.frombuffer(t, np.uint8), np.array([len(t)]), 50)[0]) for t in texts)
    packed = [p for _, p in repeated_passages.file_runs(ids, ids, texts, 50, 4)]
    assert sum(map(len, packed)) < 5.6 * runs
    hashes = np.sort(np.concatenate([repeated_passages._unpack(p, repeated_passages.FILED)[0] for p in packed]))
    filed = [repeated_passages._runs(np.frombuffer(t, np.uint8), np.array([len(t)]), 50)[2] for t in texts]
    assert hashes.tolist() == np.sort(np.concatenate(filed) & np.uint64(0xFFFFFF)).tolist()
