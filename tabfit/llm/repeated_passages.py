"""Removal of byte strings that an earlier document already has.

A byte goes if a string of ``size`` bytes around it also starts in a document
with a smaller id.  Equal strings have to meet in one task for that.  Every
string of ``size`` bytes is filed under the smallest hash among the short
strings inside it, which is the same wherever it occurs; neighbouring strings
mostly share that hash and form one run.  Hashes travel first, and then the
bytes of those runs whose hash several documents have.  The runs of a hash range form
shards; each shard gets a suffix array with common prefixes, which puts equal
strings side by side, and shards of one range are merged by binary search.
Runs that repeat within a task's texts travel once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit import session
from tabfit.llm.common import numbered, text_of
from tabfit.llm.suffix_arrays import common_prefixes, find_sorted, strings_at, suffix_array

#: Bytes of the short strings that choose where a string is filed.
SHORT = 16
#: Bytes of text cut into runs at a time, bytes of text behind one hash range, and bytes in a shard.
UNIT = 4 << 20
RANGE = 4 << 20
SHARD = 8 << 20
LAST = np.iinfo(np.int64).max

#: Positions hashed at a time, few enough for a processor's cache.
BLOCK = 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(BLOCK + 512, _ODD))
_INVERSE = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(BLOCK, np.uint64(pow(int(_ODD), -1, 2 ** 64))))))
_TABLE = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _short_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the SHORT bytes at each position, from hashes of 2, 4, 8 and 16 bytes."""
    level, width, factor = _TABLE[text], 1, _ODD
    widths = {}
    while width <= SHORT:
        widths[width] = level, factor
        level = level[:-width] * factor + level[width:]
        width, factor = 2 * width, np.uint64(int(factor) ** 2 % 2 ** 64)
    out, done = None, 0
    for w in sorted(widths, reverse=True):
        if SHORT - done >= w:
            part, factor = widths[w]
            out = part if out is None else out[:len(part) - done] * factor + part[done:][:len(out)]
            done += w
    return _mixed(out[:len(text) - SHORT + 1])


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(text: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings under one hash: first position, number of strings, hash."""
    if len(text) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    width = size - SHORT + 1
    filed = np.empty(len(text) - size + 1, np.uint64)
    for at in range(0, len(filed), BLOCK):
        part = text[at:at + BLOCK + size - 1]
        filed[at:at + BLOCK] = _least_of(_short_hashes(part), width)
    ends = np.cumsum(lengths)
    new = np.concatenate(([True], filed[1:] != filed[:-1]))
    new[(ends - lengths)[ends - lengths < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.minimum(np.concatenate((first[1:], [len(filed)])), ends[np.searchsorted(ends, first, "right")] - size + 1)
    first, last = first[last > first], last[last > first]
    parts = -(-(last - first) // width)  # a hash that repeats itself can hold on for long
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + step * width, np.repeat(last, parts)
    return first, np.minimum(last - first, width), filed[first]


def _originals(text: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each run the run with the same bytes and the smallest id (itself, if there is none)."""
    longest = 2 * size - SHORT
    padded = np.concatenate((text, np.zeros(longest, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, longest)
    hashes = np.empty(len(first), np.uint64)
    cuts = np.searchsorted(first, np.arange(0, len(text) + BLOCK, BLOCK))
    for at, (a, b) in enumerate(zip(cuts, cuts[1:])):  # sums of powers from the start of a block, brought to the start of the run
        begin = first[a:b] - at * BLOCK
        values = _TABLE[padded[at * BLOCK:(at + 1) * BLOCK + longest]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _POWERS[:len(values)])))
        hashes[a:b] = (sums[begin + count[a:b] + size - 1] - sums[begin]) * _INVERSE[begin]
    order = np.lexsort((first, ids, count, hashes))
    new = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (count[order][1:] != count[order][:-1]))) if len(order) else np.empty(0, bool)
    best = np.empty(len(first), np.int64)
    best[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    other = np.flatnonzero(best != np.arange(len(first)))
    for at in range(0, len(other), 1 << 14):  # equal hashes are not proof
        part = other[at:at + (1 << 14)]
        inside = np.arange(longest) < (count[part] + size - 1)[:, None]
        wrong = ((windows[first[part]] != windows[first[best[part]]]) & inside).any(axis=1)
        best[part[wrong]] = part[wrong]
    return best


def _hashes_of(windows: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The hashes under which the runs at ``first`` are filed, from their first strings in ``windows``."""
    out = np.empty(len(first), np.uint64)
    for at in range(0, len(first), BLOCK // size):
        part = windows[first[at:at + BLOCK // size], :size]
        hashes = np.concatenate((_short_hashes(part.ravel()), np.zeros(SHORT - 1, np.uint64)))
        out[at:at + len(part)] = hashes.reshape(part.shape)[:, :size - SHORT + 1].min(axis=1)
    return out


def _pack(arrays: list[np.ndarray]) -> bytes:
    """The arrays compressed, first bytes of all values first: the high bytes are mostly equal."""
    sizes = np.array([a.nbytes for a in arrays], np.int64)
    return zstandard.compress(b"".join([sizes.tobytes(), *[a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays]]), 3)


def _unpack(data: bytes, kinds: list) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    at = 8 * len(kinds)
    out = []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(kinds)).tolist(), kinds):
        out.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8, size, at).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel())
        at += size
    return out


#: A filed run: part of its hash, id and row number (differences), position in its text, number of strings.
FILED = [np.uint32, np.int64, np.int64, np.int32, np.uint8]
#: The same with the bytes of all runs after it.
RUN = [*FILED, np.uint8]
#: A packed stretch to remove: row number, start, end.
STRETCH = [np.int64, np.int32, np.int32]


def _range_of(filed: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range that each hash belongs to."""
    return (_mixed(filed) % np.uint64(ranges)).astype(np.int64)


def _by_range(place: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The stretches of equal values in a sorted array."""
    cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))).tolist() if len(place) else []
    for a, b in zip(cuts, [*cuts[1:], len(place)]):
        yield int(place[a]), slice(a, b)


def file_runs(ids: np.ndarray, rows: np.ndarray, texts: list[bytes], size: int, ranges: int) -> Iterator[tuple[int, bytes]]:
    """The runs of some texts without their bytes, packed by hash range."""
    lengths = np.array([len(t) for t in texts], np.int64)
    first, count, filed = _runs(np.frombuffer(b"".join(texts), np.uint8), lengths, size)
    ends = np.cumsum(lengths)
    doc = np.searchsorted(ends, first, "right")
    start = first - (ends - lengths)[doc]
    place = _range_of(filed, ranges)
    order = np.lexsort((start, rows[doc], ids[doc], place))
    for number, part in _by_range(place[order]):
        runs = order[part]
        yield number, _pack([(filed[runs] & np.uint64(0xFFFFFF)).astype(np.uint32), np.diff(ids[doc[runs]], prepend=np.int64(0)), np.diff(rows[doc[runs]], prepend=np.int64(0)),
                             start[runs].astype(np.int32), count[runs].astype(np.uint8)])


def _filed_under_several(filed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The runs, in order, whose hash stands in documents with different ids."""
    order = np.argsort(filed, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], filed[order][1:] != filed[order][:-1])))
    several = np.minimum.reduceat(ids[order], cuts) != np.maximum.reduceat(ids[order], cuts)
    return np.sort(order[np.repeat(several, np.diff(np.concatenate((cuts, [len(order)]))))])


def shared_runs(packed: list[bytes]) -> list[np.ndarray]:
    """The filed runs of a range that can repeat in another document: row number, and start and count in one number."""
    parts = [_unpack(p, FILED) for p in packed]
    filed, start, count = (np.concatenate([p[i] for p in parts]) for i in (0, 3, 4))
    ids, rows = (np.concatenate([np.cumsum(p[i]) for p in parts]) for i in (1, 2))
    runs = _filed_under_several(filed, ids)
    return [rows[runs], (start[runs].astype(np.int64) << 8) | count[runs]]


def cut_runs(ids: np.ndarray, rows: np.ndarray, texts: list[bytes], runs: list[tuple[np.ndarray, np.ndarray]], size: int, ranges: int) -> Iterator[tuple[int, bytes]]:
    """Some texts' shared runs (start, and a number with the count in its last byte) with their bytes, packed by hash range.

    Of runs that repeat, the one with the smallest id travels; for those with
    larger ids it is settled that they go, and they are sent as stretches
    under range numbers from ``ranges`` on.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    text = np.frombuffer(b"".join(texts), np.uint8)
    doc = np.repeat(np.arange(len(texts)), [len(s) for s, _ in runs])
    start, count = np.concatenate([s for s, _ in runs]).astype(np.int64), np.concatenate([c for _, c in runs]).astype(np.int64) & 0xFF
    order = np.lexsort((start, doc))
    doc, start, count = doc[order], start[order], count[order]
    first = start + (np.cumsum(lengths) - lengths)[doc]
    longest = 2 * size - SHORT
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(longest, np.uint8))), longest)
    filed = _hashes_of(windows, first, size)
    place = _range_of(filed, ranges)
    gone = ids[doc[_originals(text, first, count, ids[doc], size)]] < ids[doc]
    if gone.any():
        yield ranges + int(place[gone][0]), _pack([rows[doc[gone]], start[gone].astype(np.int32), (start + count + size - 1)[gone].astype(np.int32)])
    left = np.flatnonzero(~gone)
    left = left[np.lexsort((start[left], rows[doc[left]], ids[doc[left]], place[left]))]
    for number, part in _by_range(place[left]):
        one = left[part]
        body = windows[first[one]][np.arange(longest) < (count[one] + size - 1)[:, None]]
        yield number, _pack([(filed[one] & np.uint64(0xFFFFFF)).astype(np.uint32), np.diff(ids[doc[one]], prepend=np.int64(0)), np.diff(rows[doc[one]], prepend=np.int64(0)),
                             start[one].astype(np.int32), count[one].astype(np.uint8), body])


def repeated_stretches(packed: list[bytes], size: int) -> list[np.ndarray]:
    """What goes from the runs of one hash range: row number, start, end of each stretch."""
    parts = [_unpack(p, RUN) for p in packed]
    filed, start, count, text = (np.concatenate([p[i] for p in parts]) for i in (0, 3, 4, 5))
    ids, rows = (np.concatenate([np.cumsum(p[i]) for p in parts]) for i in (1, 2))
    count = count.astype(np.int64)
    first = np.cumsum(count + size - 1) - (count + size - 1)

    runs = _filed_under_several(filed, ids)
    first, count, ids, rows, start = first[runs], count[runs], ids[runs], rows[runs], start[runs]

    original = _originals(text, first, count, ids, size)
    kept = np.unique(original)
    kept = kept[np.argsort(ids[kept], kind="stable")]  # later shards then only look for strings in earlier ones
    goes = np.zeros(len(text) + 1, bool)  # by first byte of a string
    seen: list[tuple[np.ndarray, np.ndarray]] = []
    shard_of = (np.cumsum(count[kept] + size - 1) - 1) // SHARD if len(kept) else np.empty(0, np.int64)
    for shard in range(int(shard_of[-1]) + 1 if len(kept) else 0):
        members = kept[shard_of == shard]
        n = count[members] + size - 1
        begin = np.cumsum(n) - n
        inner = np.arange(n.sum()) - np.repeat(begin, n)
        source = np.repeat(first[members], n) + inner
        body = text[source]
        owner = np.repeat(ids[members], n)
        whole = inner < np.repeat(count[members], n)
        suffixes = suffix_array(body)
        shared = common_prefixes(body, suffixes, size)
        # a string that starts in a run's tail is not one of its own, but may stand between two equal ones
        new = np.flatnonzero(np.concatenate(([True], shared[1:] < size)))
        earliest = np.minimum.reduceat(np.where(whole[suffixes], owner[suffixes], LAST), new)
        if int(shard_of[-1]) > 0:
            owned = np.flatnonzero(np.logical_or.reduceat(whole[suffixes], new))
            complete = suffixes[np.minimum.reduceat(np.where(whole[suffixes], np.arange(len(suffixes)), len(suffixes) - 1), new)[owned]]
            strings = strings_at(body, complete, size)
            for table, ids_of in seen:
                at = find_sorted(strings, table)
                earliest[owned[at >= 0]] = np.minimum(earliest[owned[at >= 0]], ids_of[at[at >= 0]])
            seen.append((strings, earliest[owned]))
        first_id = np.empty(len(body), np.int64)
        first_id[suffixes] = np.repeat(earliest, np.diff(np.concatenate((new, [len(suffixes)]))))
        goes[source] = whole & (first_id < owner)

    # a run with a larger id than its original goes whole, one with the same id like its original
    n = np.repeat(np.arange(len(first)), count)
    inner = np.arange(len(n)) - np.repeat(np.cumsum(count) - count, count)
    gone = goes[first[original][n] + inner] | (ids[original] < ids)[n]
    edge = np.diff(np.concatenate(([0], gone.astype(np.int8), [0])))
    split = np.flatnonzero(gone[1:] & gone[:-1] & (n[1:] != n[:-1])) + 1  # neighbouring runs have nothing to do with each other
    a = np.sort(np.concatenate((np.flatnonzero(edge == 1), split)))
    b = np.sort(np.concatenate((np.flatnonzero(edge == -1), split)))
    return [rows[n[a]], start[n[a]] + inner[a], start[n[a]] + inner[b - 1] + size]


def remove_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text every byte covered by a ``size``-byte string that also starts in a document with a smaller id.

    ``size`` is from 16 to 250.  Texts are read as UTF-8 bytes, null as empty; strings are judged on the
    input, and never reach from one text into another.  Null ids count as the
    largest.  Rows with one id are one document to the others: neither removes
    from the other.

    Returns per row ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept`` (the remaining bytes).  No rows in, no rows out.
    """
    session.ship_package(docs.sparkSession)
    text = text_of(text_col)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = max(8, math.ceil(total / RANGE))

    def units(batches: Iterator[pa.RecordBatch], limit: int = UNIT) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes], list]]:
        """Ids, row numbers, texts and what comes with them, some megabytes of text at a time."""
        held, n = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                if len(row) > 3 and not row[3].is_valid:
                    continue  # nothing comes with this text
                held.append((row[0].as_py(), row[1].as_py(), zstandard.decompress(row[2].as_py()), row[3] if len(row) > 3 else None))
                n += len(held[-1][2])
                if n >= limit:
                    yield columns(held)
                    held, n = [], 0
        if held:
            yield columns(held)

    def columns(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, list[bytes], list]:
        ids, numbers, texts, more = zip(*rows)
        return np.array(ids, np.int64), np.array(numbers, np.int64), list(texts), list(more)

    def by_range(made: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        if made := list(made):
            yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.int32()), pa.array([m[1] for m in made], pa.binary())], ["range", "packed"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, texts, _ in units(batches):
            yield from by_range(file_runs(ids, rows, texts, size, ranges))

    def share(table: pa.Table) -> pa.Table:
        return pa.table([pa.array(f) for f in shared_runs(table.column("packed").to_pylist())], ["row", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, texts, runs in units(batches):
            runs = [(places >> 8, places) for places in (r.values.to_numpy() for r in runs)]
            yield from by_range(cut_runs(ids, rows, texts, runs, size, ranges))

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("packed").to_pylist()
        if table.column("range")[0].as_py() < ranges:
            found = repeated_stretches(values, size)
        else:
            found = [np.concatenate(x) for x in zip(*(_unpack(v, STRETCH) for v in values))]
        return pa.table({"row": pa.array(found[0], pa.int64()), "place": pa.array((found[1].astype(np.int64) << 32) | found[2].astype(np.int64))})

    def pressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts are compressed for the saved copy and for the shuffle that brings them to their stretches."""
        for batch in batches:
            bodies = pa.array([zstandard.compress(body.as_py(), 3) for body in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bodies], batch.schema.names)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [_without(zstandard.decompress(body.as_py()), gone.as_py() or []) for body, gone in zip(part.column(1), part.column(2))]
                numbers = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([part.column(0), *numbers, pa.array([r[3] for r in rows], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("key"), text.cast("binary").alias("body"))
    texts = numbered(texts.mapInArrow(pressed, f"id {kind}, key long, body binary"), "passage-texts")

    def beside_texts(places: DataFrame) -> DataFrame:
        """The places in each text as a list beside it, null if there are none.

        A place is one number, as a list of records takes far more room in the shuffle.
        Both uses keep all texts and columns, so that Spark shuffles the texts once.
        """
        return texts.join(places.groupBy("row").agg(F.collect_list("place").alias("list")), "row", "left")

    shared = texts.select("key", "row", "body").mapInArrow(file, "range int, packed binary").groupBy("range").applyInArrow(share, "row long, place long")
    runs = beside_texts(shared).select("key", "row", "body", "list", "id").mapInArrow(cut, "range int, packed binary")
    gone = runs.groupBy("range").applyInArrow(compare, "row long, place long")
    joined = beside_texts(gone).withColumnRenamed("list", "gone")
    return joined.select("id", "body", "gone", "key", "row").mapInArrow(strip, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(body: bytes, stretches: list[int]) -> tuple[int, int, int, bytes]:
    """Bytes, bytes removed, maximal removed stretches, and what remains; a stretch is its start and end in one number."""
    parts, at, spans = [], 0, 0
    for start, end in ((s >> 32, s & 0xFFFFFFFF) for s in sorted(stretches)):
        if start > at or not spans:
            parts.append(body[at:start])
            spans += 1
        at = max(at, end)
    kept = b"".join(parts) + body[at:]
    return len(body), len(body) - len(kept), spans, kept
