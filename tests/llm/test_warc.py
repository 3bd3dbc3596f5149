"""WARC archives: round trip through files, and damaged segments."""

from __future__ import annotations

import hashlib
import random

from tabfit import session
from tabfit.llm import jobs, warc


def made_up_bodies():
    rng = random.Random(8)
    return [b"", b"a", b"\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\n", bytes(rng.randrange(256) for _ in range(70_000)), "é".encode() * 20_001, b"x" * warc.CHUNK]


def test_round_trip(spark):
    bodies = made_up_bodies()
    rows = [(f"urn:r:{i}", f"http://a/{i}\r\nx" if i else None, b, hashlib.sha1(b).hexdigest(), None) for i, b in enumerate(bodies)]
    rows.append(("urn:r:again", "http://b", bodies[3], rows[3][3], "urn:r:3"))
    path = session.output_path(spark, "test-archives", run_scoped=True)
    warc.write_archives(spark.createDataFrame(rows, "record_id string, uri string, payload binary, digest string, refers_to string"), path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows) and all(r.complete for r in got.values())
    for i, body in enumerate(bodies):
        assert bytes(got[f"urn:r:{i}"].payload) == body and got[f"urn:r:{i}"].digest == hashlib.sha1(body).hexdigest()
    again = got["urn:r:again"]
    assert (again.type, again.refers_to, again.length, again.payload) == ("revisit", "urn:r:3", 70_000, None)


def segments(body):
    return [r for s in warc.encode("urn:x", "http://x", body, "d", None) for r in warc.parse(s + b"\r\n\r\n")]


def test_missing_and_repeated_segments():
    parts = segments(bytes(range(256)) * 300)
    assert len(parts) > 3
    assert warc.assemble(parts[::-1] + parts[1:2])["payload"] == bytes(range(256)) * 300
    for lost in range(len(parts)):
        whole = warc.assemble(parts[:lost] + parts[lost + 1:])
        assert not whole["complete"] and whole["payload"] is None


def test_broken_framing():
    assert warc.unchunked(b"5\r\nhello\r\n0\r\n\r\n") == b"hello"
    for broken in (b"", b"5\r\nhel", b"5\r\nhelloXX0\r\n\r\n", b"zz\r\n", b"5\r\nhello\r\n"):
        assert warc.unchunked(broken) is None


def test_pages_with_equal_content(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "y" * 1000
    rows = [(1, "u", long), (5, "u", long), (3, None, long), (2, "v", "short"), (4, "v", "short"), (6, "w", None), (7, "w", other), (7, "w", other), (None, "n", other)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.page_archives(spark, str(tmp_path)).collect()
    kinds = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in got), key=str)
    assert kinds == sorted([(1, "revisit", 5, 1800), (5, "response", None, 1800), (3, "revisit", 5, 1800), (2, "response", None, 5), (4, "response", None, 5),
                            (6, "response", None, 0), (7, "response", None, 1000), (7, "revisit", 7, 1000), (0, "revisit", 7, 1000)], key=str)
    assert {r.payload_digest for r in got if r.payload_bytes == 1800} == {hashlib.sha1(long.encode()).hexdigest()}
