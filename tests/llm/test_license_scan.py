"""Licence scan: the same text in other spellings is found, other texts are not."""

from __future__ import annotations

import pathlib

from tabfit.llm import license_scan


def license_texts():
    folder = pathlib.Path(license_scan.__file__).parent / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir()}


def test_whole_licenses(spark):
    """Each text as it is, in one line and in capitals; and common ways to shorten a text."""
    texts = license_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-3-Clause"} <= set(texts)
    apache, bsd = texts["Apache-2.0"], texts["BSD-3-Clause"]
    rows = [(name, text) for name, text in texts.items()] + [(name, text.upper().replace("\n\n", "\n")) for name, text in texts.items()]
    rows += [("Apache-2.0", apache[:apache.index("APPENDIX")]), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")),
             ("BSD-3-Clause", bsd.split("\n\n", 1)[1].replace("<owner>", "Somebody\nAll rights reserved.")), ("GPL-3.0-only", texts["GPL-3.0-only"].replace("https:", "http:"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {(r["doc_id"], r["license"]) for r in license_scan.scan(docs).where("line = 0").collect()}
    assert got == {(i, name.split(" ")[0]) for i, (name, _) in enumerate(rows)}


def test_known_texts_in_other_spellings(spark):
    texts = license_texts()
    mit = texts["MIT"]
    rows = [(1, mit), (2, mit.upper().replace("\n\n", "\n").replace("<YEAR> <COPYRIGHT HOLDERS>", "2021 Somebody")),
            (3, mit.replace("sublicense", "sub-licence").replace('"', "'")), (4, mit + "\nNo evil."), (5, texts["ISC"].replace("\n", " \n  ")),
            (6, "Some code.\n  released under the MIT Licence\nMore."), (7, "Released under the MIT License."), (8, None), (9, ""), (10, "\n\n"),
            (10, "Copyright 2020 A"), (11, "word " * 20_000), (7, "Released under the MIT License.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    got = sorted((r["doc_id"], r["license"], r["line"]) for r in license_scan.scan(docs).collect())
    assert got == [(1, "MIT", 0), (2, "MIT", 0), (3, "MIT", 0), (5, "ISC", 0), (6, "MIT", 2), (7, "MIT", 0), (7, "MIT", 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "MIT")], "doc_id long, text string")
    known = spark.createDataFrame([], "license string, text string")
    assert license_scan.scan(docs.where("false")).count() == 0 and license_scan.scan(docs, known).count() == 0


def test_lines_stay_where_they_are_while_known_digests_are_few(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "MIT\nReleased under the MIT License.")], "doc_id long, text string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    few = license_scan.scan(docs)
    assert "BroadcastHashJoin" in plan(few) and "BuildRight" in plan(few)
    monkeypatch.setattr(license_scan, "SENT_DIGESTS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        many = license_scan.scan(docs)
        assert "BroadcastHashJoin" not in plan(many) and many.collect() == few.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
