"""The rules' spans against Python's regular expressions; everything in these texts is made up for the test."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from tabfit.llm import jobs, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


TEXTS = [
    None, "", "a@b.c", "🙂 x.y+z@mail-1.example.com. next", "a@b.c@d.e f@g..h i@j.k..l @m.n o@-.- a.@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111", "+1 (555) 010-9999x +49 30 1234567 +1 2 +123456789012345678", "+1 555 010 9999 4111111111111111",
    "a@b.c+x@d.e", "x" * 50_000 + "@" + "y." * 20_000 + "z", "1 2 " * 20_000, "7" * 60_000, "1." * 30_000, "é1.1.1.1é", "5500-0000 0000 0004-", "0.0.0.0@x.y",
    "order 5500000000000005 and key 0a1b2c3d4e5f60718293a4b5c6d7e8f9", "a%b@c-d.e-f 12\t34 1-2--3",
]


def test_rules_match_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, "a@b.c")], "doc_id long, text string").selectExpr("*", "1 as kind", "2 as row")
    got = personal_data.find(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        text = TEXTS[r.id] if r.id is not None else "a@b.c"
        assert [(s.start, s.rank, s.end, s.kind) for s in r.spans if s.rule] == plain_spans(text), r.id
    assert personal_data.find(docs.where("false")).count() == 0


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_documents(spark, data_root, which):
    folder = os.path.join(data_root, which)
    texts = sorted((r.doc_id or -1, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").fillna("", ["text"]).collect())
    want = [(i, hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, e, k in plain_spans(t)).encode()).hexdigest()) for i, t in texts]
    rows = jobs.personal_spans(spark, folder).collect()
    assert sorted((r.doc_id or -1, r.base_sha256) for r in rows) == sorted(want)


def test_trees_redact_what_looks_alike(spark):
    """Cards, and numbers of the same shape with a wrong check digit among prices and dates."""
    cards = [str(10 ** 15 * 4 + i * 7919) for i in range(4000)]
    right = [c for c in cards if luhn(c)]
    rows = [(i, f"paid with {c} on 2021-03-{i % 28 + 1:02d}, order 12-34567") for i, c in enumerate(right)] + [(9999, f"paid with {next(c for c in cards if not luhn(c))} today")]
    found = {r.id: [s.kind for s in r.spans] for r in personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9999] == ["number"]
    assert all(found[i] == ["card"] for i in range(len(right)))


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    """Each text has one card number and one order number, both proposed to the trees."""
    learn, seen = personal_data.GBTClassifier.fit, []
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: seen.append(rows.count()) or learn(self, rows))
    docs = spark.range(30_000).selectExpr("id as doc_id", "'paid with 4111111111111111, order 12-34567' as text")
    assert personal_data.find(docs).count() == 30_000
    assert 44_000 < seen[0] < 46_000  # all but the quarter that sets the threshold
