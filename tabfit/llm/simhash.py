"""Near-duplicate detection by SimHash and exact comparison in tiles.

Each text becomes a 64-bit fingerprint.  Fingerprints are compared exactly:
NumPy takes exclusive-ors of whole tiles and counts the bits, and tile pairs
whose population counts differ by more than the radius are skipped, since
such fingerprints differ in more bits than that.

Comparing every tile with every other would grow with the square of the
corpus.  Tiles are therefore cut from cells: of ``radius + spare`` bit blocks
two fingerprints within the radius agree in at least ``spare``, so any such
pair meets in the cell of those blocks, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit import session
from tabfit.llm.common import saved, text_of
from tabfit.llm.components import smallest_reachable

#: Fingerprints in a tile.
TILE = 1024
#: Shingles hashed at a time.
HASHES = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, A-Z read as a-z.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes,
    repeats included.  A text shorter than a shingle is one shingle; a text
    without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = starts[: len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first[at:at + HASHES], last[at:at + HASHES])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.uint64)[0])


def close_links(left: np.ndarray, right: np.ndarray, radius: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs from ``left`` and ``right`` that differ in at most ``radius`` bits.

    Both arrays are sorted by population count; blocks whose counts are
    further apart than the radius are skipped.
    """
    count_l, count_r = np.bitwise_count(left).astype(int), np.bitwise_count(right).astype(int)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0, int))]
    for i in range(0, len(left), block):
        a, low, high = left[i:i + block], count_l[i], count_l[min(i + block, len(left)) - 1]
        for j in range(0, len(right), block):
            if count_r[j] > high + radius or count_r[min(j + block, len(right)) - 1] < low - radius:
                continue
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ right[None, j:j + block]) <= radius)
            found.append((x + i, y + j))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        for side in (a, b):
            np.minimum.at(after, side, least)
            np.minimum.at(after, root[side], least)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def _cells(value: Column, radius: int, spare: int, width: int) -> Column:
    """The cells of a fingerprint: for each choice of ``spare`` blocks, ``width`` of their bits."""
    n = radius + spare
    edges = [64 * i // n for i in range(n + 1)]
    cells = []
    for place, chosen in enumerate(combinations(range(n), spare)):
        key, bits = F.lit(0).cast("long"), 0
        for b in chosen:
            size = edges[b + 1] - edges[b]
            key = F.shiftleft(key, size).bitwiseOR(F.shiftrightunsigned(value, edges[b]).bitwiseAND(F.lit((1 << size) - 1)))
            bits += size
        cells.append(F.shiftrightunsigned(key, max(0, bits - width)) + F.lit(place << width))
    return F.array(*cells)


def linked_fingerprints(values: DataFrame, radius: int, spare: int = 1) -> DataFrame:
    """Links (a, b) that join every pair of ``values`` (distinct bigint column ``fp``) within the radius.

    Of the pairs found in a tile pair only a spanning set is returned, at most
    one link per fingerprint, so large groups of close fingerprints don't
    multiply.  Cells larger than a few tiles are cut in order of population
    count, and each of their tile pairs is a group of its own.  ``spare=1``
    suits up to some 10 million fingerprints, 2 some billions.
    """
    blocks = radius + spare
    room = spare * (64 // blocks)
    width = min(room, max(0, math.ceil(math.log2(max(1, values.count()) / TILE))))
    rows = values.select("fp", F.bit_count("fp").alias("ones"), F.explode(_cells(F.col("fp"), radius, spare, width)).alias("cell"))
    sizes = rows.groupBy("cell", "ones").agg(F.count("*").alias("n"))
    cell = Window.partitionBy("cell")
    upto = lambda last: F.coalesce(F.sum("n").over(cell.orderBy("ones").rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    large = saved(sizes.select("cell", "ones", "n", upto(-1).alias("before"), upto(-radius - 1).alias("low"), upto(radius).alias("high"),
                               F.sum("n").over(cell).alias("total")).where(F.col("total") > 4 * TILE), "large-cells")
    rank = F.col("before") + F.pmod(F.xxhash64("fp"), F.col("n"))
    tile = lambda r: F.floor(r / TILE).cast("int")
    placed = (rows.join(large, ["cell", "ones"], "left")
              .select("fp", "cell", F.coalesce(tile(rank), F.lit(0)).alias("own"),
                      F.explode(F.coalesce(F.sequence(tile(F.col("low")), tile(F.col("high") - 1)), F.array(F.lit(0)))).alias("other"))
              .select("fp", "own", "cell", F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        value = rows["fp"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(value), kind="stable")
        value, own = value[order], rows["own"].to_numpy()[order]
        t, u = rows["t"].iloc[0], rows["u"].iloc[0]
        left, right = np.flatnonzero(own == t), np.flatnonzero(own == u)
        a, b = close_links(value[left], value[right], radius)
        a, b = left[a], right[b]
        root = spanning_links(len(value), a, b)
        new = np.flatnonzero(root != np.arange(len(value)))
        return pd.DataFrame({"a": value[new].view(np.int64), "b": value[root[new]].view(np.int64)})

    return placed.groupBy("cell", "t", "u").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text",
                    row_col: str | None = None) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints link, directly or through others.

    Returns one row per input row: ``row`` (``row_col``, or a number given
    here), ``id``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest
    id of the group) and ``kept`` (true for one row of each group, the one with
    the smallest id, then the first).  Null texts count as empty; texts
    without words share fingerprint 0 and link like any other.  Null ids come
    last.  No rows in, no rows out.  Other columns are not read.
    """
    session.ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.int64())], ["row", "id", "fp"])

    picked = docs.select((F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), F.col(id_col).alias("id"),
                         text_of(text_col).cast("binary").alias("text"))
    rows = saved(picked.mapInArrow(hashed, f"row long, id {picked.schema['id'].dataType.simpleString()}, fp long"), "fingerprints")
    firsts = saved(rows.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(linked_fingerprints(firsts.select("fp"), radius))
    member = firsts.join(roots, firsts["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    member = saved(member, "fingerprint-groups")
    group = saved(member.groupBy("root").agg(F.min("first").alias("first")), "groups")
    member = saved(member.drop("first").join(group, "root").select("fp", "first"), "group-of-fingerprint")
    return rows.join(member, "fp").select(
        "row", "id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))
