"""Exact deduplication against a plain Python grouping, and the persistence of its index."""

from __future__ import annotations

import hashlib
import re

import pytest

from tabfit import session
from tabfit.llm import exact_dedup

ROWS = [(1, "a b  c"), (2, "abc"), (3, "ab\tc\n"), (4, None), (5, ""), (6, " \x0b"), (7, "é x"), (8, "éx"), (9, "a b"), (9, "ab"),
        (10, "same"), (10, "same"), (None, "same "), (11, "w " * 5000)]


def expected(rows):
    groups = {}
    for n, (i, t) in enumerate(rows):
        groups.setdefault(re.sub(r"[ \t-\r]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, n, i))
    out = []
    for key, members in groups.items():
        best = min(members)
        out += [(i, best[4], len(members), n == best[3], hashlib.sha256(key.encode()).hexdigest()) for _, _, _, n, i in members]
    return sorted(out, key=str)


def found(df):
    return sorted(((r.id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect()), key=str)


@pytest.fixture
def index(spark):
    return exact_dedup.DigestIndex(spark, session.output_path(spark, "test-index", run_scoped=True), buckets=3)


def test_matches_plain_grouping(spark, index):
    # one partition keeps the order of rows, which decides between full repeats
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    assert found(exact_dedup.deduplicate(docs, index)) == expected(ROWS)


def test_later_batches_yield_to_the_index(spark, index):
    first = spark.createDataFrame([(5, "one"), (6, "two")], "doc_id long, text string")
    assert all(r.kept for r in exact_dedup.deduplicate(first, index).collect())
    again = exact_dedup.DigestIndex(spark, index.path)  # opened anew, as a later session would
    assert again.buckets == 3
    second = spark.createDataFrame([(1, "o n e"), (2, "three")], "doc_id long, text string")
    assert {(r.id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(second, again).collect()} == {(1, 5, False), (2, 2, True)}
    assert again.read().count() == 3


def test_index_is_joined_without_a_shuffle(spark, index):
    exact_dedup.deduplicate(spark.createDataFrame([(1, "a")], "doc_id long, text string"), index).collect()
    new = spark.createDataFrame([(bytearray(b"x"),)], "digest binary").groupBy("digest").count()
    plan = new.repartition(3, "digest").join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") <= 2


def test_empty_table(spark, index):
    assert exact_dedup.deduplicate(spark.createDataFrame([], "doc_id long, text string, digest int, row int"), index).count() == 0


def test_repeated_batch_keeps_its_documents(spark, index):
    exact_dedup.deduplicate(spark.createDataFrame([(0, "abc")], "doc_id long, text string"), index, batch="monday")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    first = found(exact_dedup.deduplicate(docs, index, batch="tuesday"))
    assert any(kept for *_, kept, _ in first)
    size = index.read().count()
    # the first attempt stopped after it had recorded its texts
    assert found(exact_dedup.deduplicate(docs, index, batch="tuesday")) == first and index.read().count() == size
    assert not any(kept for *_, kept, _ in found(exact_dedup.deduplicate(docs, index, batch="wednesday")))
