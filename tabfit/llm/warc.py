"""WARC archives: writing records in segments and putting them together again.

A record longer than a segment is split: the first part carries segment
number 1, continuation records name it as their origin, and the last one
states the total length.  Bodies use chunked transfer framing.  Reading
groups the segments by origin, orders them by number, verifies the length
and removes the framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit import session

#: Bytes of content in one segment, in one chunk of the transfer framing, and records in one archive file.
SEGMENT = 1 << 14
CHUNK = 1 << 12
PER_FILE = 4096
DATE = "2026-01-01T00:00:00Z"

PARSED = "record_id string, type string, uri string, digest string, refers_to string, origin string, segment int, total long, block binary"
WHOLE = "record_id string, type string, uri string, digest string, refers_to string, payload binary, length long, complete boolean"


def chunked(body: bytes) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(body[i:i + CHUNK]), body[i:i + CHUNK]) for i in range(0, len(body), CHUNK)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The body inside chunked framing, or None if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        if end < 0:
            return None
        try:
            size = int(framed[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        part = framed[end + 2:end + 2 + size]
        if len(part) < size or framed[end + 2 + size:end + 4 + size] != b"\r\n":
            return None
        parts.append(part)
        at = end + 4 + size


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def encode(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one capture: a response in segments, or a revisit that only points at one."""
    common = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", DATE), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield _record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", f"<{refers_to}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")], head)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    yield _record([("WARC-Type", "response"), *common, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{n}>"), ("WARC-Date", DATE), ("WARC-Target-URI", uri),
                       ("WARC-Segment-Number", n), ("WARC-Segment-Origin-ID", f"<{record_id}>"),
                       ("WARC-Segment-Total-Length", len(block) if n == len(parts) else None)], part)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write (record_id, uri, payload, digest, refers_to) as gzip-compressed WARC files under ``path``.

    ``payload`` is binary (null: empty), ``digest`` its SHA-1.  Rows with
    ``refers_to`` become revisit records of that record.
    """
    session.ship_package(captures.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                captured = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                yield pa.RecordBatch.from_arrays([pa.array([r for i, u, p, d, t in captured for r in encode(i, u, p or b"", d, t)], pa.binary())], ["value"])

    # the text writer puts its line separator after every row, which is how WARC records end
    (captures.select("record_id", "uri", "payload", "digest", "refers_to").mapInArrow(rows, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", PER_FILE).text(path))


def parse(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, plain or gzip-compressed, in order; a cut-off record ends the file."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields.get("content-length", 0))
        block = data[end + 4:end + 4 + size]
        bare = lambda name: fields[name].strip("<>") if name in fields else None
        number = lambda name: int(fields[name]) if name in fields else None
        yield {"record_id": bare("warc-record-id"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
               "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "refers_to": bare("warc-refers-to"),
               "origin": bare("warc-segment-origin-id"), "segment": number("warc-segment-number") or 1,
               "total": number("warc-segment-total-length"), "block": block}
        at = end + 8 + size


def assemble(segments: list[dict]) -> dict:
    """One record from its segments: payload, its length, and whether every part was there."""
    parts = {s["segment"]: s for s in reversed(sorted(segments, key=lambda s: s["segment"]))}
    first = parts.get(1)
    block = b"".join(parts[n]["block"] for n in sorted(parts))
    totals = {s["total"] for s in parts.values() if s["total"] is not None}
    complete = first is not None and sorted(parts) == list(range(1, len(parts) + 1)) and (totals == {len(block)} if len(parts) > 1 or totals else True)
    first = first or {}
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    length = None
    if first.get("type") == "revisit":
        length, body = int(fields.get(b"content-length", b"0")), None
    elif not complete:
        body = None
    elif fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunked(body)
        complete = body is not None
    if body is not None:
        length = len(body)
    return {k: first.get(k) for k in ("record_id", "type", "uri", "digest", "refers_to")} | {"payload": body, "length": length, "complete": complete}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += 200 + len(row.get("block") or row.get("payload") or b"")
        if n > size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_PARSED = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in map(str.split, PARSED.split(", "))])
_WHOLE = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in map(str.split, WHOLE.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, segments put together.

    Returns record_id, type, uri, digest (as stated by the record), refers_to,
    payload (null for revisits), length (of the payload, for revisits that of
    the one referred to) and complete.  A record of which a segment is missing
    or the length is wrong has complete false and no payload.  Segments may
    lie in different files.  A file is read by one task.
    """
    session.ship_package(spark)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((r for b in batches for f in b.column(0) for r in parse(f.as_py())), _PARSED)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((assemble(s.as_py()) for b in batches for s in b.column(0)), _WHOLE)

    segments = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, PARSED)
    return (segments.groupBy(F.coalesce("origin", "record_id").alias("origin"))
            .agg(F.collect_list(F.struct(*_PARSED.names)).alias("segments")).select("segments").mapInArrow(joined, WHOLE))
