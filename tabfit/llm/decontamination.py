"""Benchmark decontamination with spaced seeds.

A spaced seed hashes only some tokens of a window, so a passage whose other
tokens were substituted still hits.  Hashes of the benchmark are joined with
those of every document, and each hit is verified by aligning the document
with the benchmark item at that offset and comparing them token by token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit import session

#: Token positions that each mask hashes; the positions left out may differ.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 1, 3, 6, 8, 9), (0, 2, 5, 6, 8, 10), (0, 1, 2, 4, 8, 9))
#: Further masks for short items.  With them every passage hits of which a fifth of the tokens differ, wherever they stand.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 2, 4, 5, 6))
#: Items with fewer tokens are short.
SHORT = 13
#: The longest window of a mask.
SPAN = 1 + max(m[-1] for m in MASKS + SHORT_MASKS)
#: Fewest tokens that count as evidence; benchmark items below it are never reported.
LEAST = 8
#: Benchmark tokens held in memory at a time.
BLOCK = 2_000_000

FINDS = "array<struct<item: {0}, tokens: int, equal: int, at: int>>"


def tokens(text: str | None) -> list[str]:
    """Runs of letters and digits, in lower case."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def _hash(ids: np.ndarray, at: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for o in mask:
        out = (out ^ (ids[at + o].astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _known_windows(ids: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Positions at which every token that the mask hashes is in the vocabulary."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64)
    fine = ids >= 0
    every = fine[:n].copy()
    for o in mask[1:]:
        every &= fine[o:o + n]
    return np.flatnonzero(every)


class SeedIndex:
    """Spaced-seed hashes of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, list[str]]]) -> None:
        self.names = [name for name, _ in items]
        self.vocabulary: dict[str, int] = {}
        parts = [np.array([self.vocabulary.setdefault(t, len(self.vocabulary)) for t in words] + [-1] * SPAN, np.int64) for _, words in items]
        self.starts = np.cumsum([0] + [len(p) for p in parts])
        self.lengths = [len(p) - SPAN for p in parts]
        self.ids = np.concatenate(parts) if parts else np.empty(0, np.int64)
        self.tables = []
        short = np.repeat(np.array(self.lengths, np.int64) < SHORT, np.diff(self.starts))
        for mask in MASKS + SHORT_MASKS:
            at = _known_windows(self.ids, mask)
            if mask in SHORT_MASKS:
                at = at[short[at]]
            hashes = _hash(self.ids, at, mask)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((mask, hashes[order], at[order]))

    def hits(self, ids: np.ndarray) -> np.ndarray:
        """Distinct (item, offset of the text against the benchmark) over all masks."""
        found = []
        for mask, hashes, places in self.tables:
            if not len(hashes):
                continue
            at = _known_windows(ids, mask)
            here = _hash(ids, at, mask)
            first, last = np.searchsorted(hashes, here, "left"), np.searchsorted(hashes, here, "right")
            n = last - first
            if n.any():
                place = places[np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                found.append(np.repeat(at, n) - place)
                found[-1] = np.stack([np.searchsorted(self.starts, place, "right") - 1, found[-1]], axis=1)
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)

    def overlaps(self, text: str | None, least_tokens: int, least_equal: float) -> list[dict]:
        """The best verified overlap with each item: item, tokens, equal, at (token position in the text)."""
        ids = np.array([self.vocabulary.get(t, -1) for t in tokens(text)], np.int64)
        best: dict[int, tuple[int, int, int]] = {}
        for item, offset in self.hits(ids).tolist():
            start, length = int(self.starts[item]) + offset, self.lengths[item]
            low, high = max(0, start), min(len(ids), start + length)
            same = ids[low:high] == self.ids[low - offset:high - offset]
            least = max(LEAST, min(least_tokens, length))
            if len(same) < least:
                continue
            # the sum over a window is negative exactly if too few of its tokens are equal
            total = np.concatenate(([0], np.cumsum(same - least_equal)))
            lowest = np.minimum.accumulate(total[:len(total) - least])
            last = int(np.argmax(total[least:] - lowest))
            begin, end = int(np.flatnonzero(total[:last + 1] == lowest[last])[-1]), last + least
            n, equal = end - begin, int(same[begin:end].sum())
            if equal >= least_equal * n and (equal, n) > best.get(item, (0, 0, 0))[:2]:
                best[item] = (equal, n, low + begin)
        return [{"item": self.names[i], "tokens": n, "equal": e, "at": a} for i, (e, n, a) in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[SeedIndex]:
    """The benchmark as indexes of bounded size, one at a time."""
    held, size = [], 0
    for name, text in benchmark.select(item_col, text_col).toLocalIterator():
        words = tokens(text)
        if len(words) < LEAST:
            continue
        if held and size + len(words) > BLOCK:
            yield SeedIndex(held)
            held, size = [], 0
        held.append((name, words))
        size += len(words)
    if held:
        yield SeedIndex(held)


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  least_tokens: int = 13, least_equal: float = 0.8) -> DataFrame:
    """``docs`` with ``overlaps``: the benchmark items of which the text holds a passage.

    An overlap counts from ``least_tokens`` tokens on (a shorter item must
    occur whole, from 8 tokens on) if at least ``least_equal`` of them are equal
    position by position.  ``overlaps`` is an array of (item, tokens, equal,
    at), empty for clean, empty and null texts; a column of that name is
    replaced.  Rows are neither moved nor dropped.  The benchmark is taken in
    blocks of at most 2 million tokens, each sent to the executors.
    """
    session.ship_package(docs.sparkSession)
    spark = docs.sparkSession
    kind = FINDS.format(benchmark.schema[item_col].dataType.simpleString())
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "overlaps"]
    out = docs.select(*kept, F.expr(f"cast(array() as {kind})").alias("overlaps"))
    at = docs.select(*kept).columns.index(text_col)
    schema = out.schema
    for index in _blocks(benchmark, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(index)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                finds = [(before or []) + shared.value.overlaps(text.as_py(), least_tokens, least_equal)
                         for text, before in zip(batch.column(at), batch.column(batch.num_columns - 1).to_pylist())]
                columns = [*batch.columns[:-1], pa.array(finds, batch.column(batch.num_columns - 1).type)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        out = out.mapInArrow(mark, schema)
    return out
