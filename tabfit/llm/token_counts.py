"""Token counts that follow edits without encoding whole texts again.

Byte-pair encoding never merges across pre-tokens, so the count of a text is
the sum over its pre-tokens.  Each document keeps a segment tree over runs of
pre-tokens with their lengths and token counts.  An edit finds its place by
descending the tree, encodes again from the run before it until the
pre-tokens fall in step with a later run, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit import session

#: How the vocabulary's authors split texts into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a pre-token may depend on beyond its end.
AHEAD = 3
#: Characters in a run of pre-tokens (a leaf), and pre-tokens whose counts a task remembers.
LEAF = 512
REMEMBERED = 500_000

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, end: int, text: string>>"


class Tokenizer:
    """Counts tokens pre-token by pre-token."""

    def __init__(self, ranks: bytes) -> None:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n

    def leaves(self, text: str, start: int = 0, stops: set[int] = frozenset()) -> Iterator[tuple[int, int]]:
        """(characters, tokens) of runs of pre-tokens from ``start`` to the first of ``stops`` they reach, or the end."""
        at = begin = start
        tokens = 0
        for piece in self.pieces.finditer(text, start):
            tokens += self.count(piece[0])
            at = piece.end()
            if at - begin >= LEAF or at in stops:
                yield at - begin, tokens
                begin, tokens = at, 0
                if at in stops:
                    return
        if at > begin:
            yield at - begin, tokens


class TokenTree:
    """Sums of characters and tokens over the runs of one text; node i has the children 2i and 2i + 1."""

    def __init__(self, leaves: list[tuple[int, int]]) -> None:
        self.room = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.room), np.int64)
        if leaves:
            self.sums[:, self.room:self.room + len(leaves)] = np.array(leaves).T
        width = self.room
        while width > 1:
            self.sums[:, width // 2:width] = self.sums[:, width:2 * width:2] + self.sums[:, width + 1:2 * width:2]
            width //= 2

    @classmethod
    def load(cls, stored: dict) -> TokenTree:
        tree = cls.__new__(cls)
        tree.sums = np.array([stored["chars"], stored["tokens"]], np.int64)
        tree.room = tree.sums.shape[1] // 2
        return tree

    def stored(self) -> dict:
        return {"chars": self.sums[0].tolist(), "tokens": self.sums[1].tolist()}

    @property
    def total(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where that leaf starts."""
        node, start = 1, 0
        while node < self.room:
            node *= 2
            if position >= start + self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.room, start

    def edit(self, text: str, start: int, end: int, new: str, tokenizer: Tokenizer) -> tuple[str, int]:
        """Replace text[start:end] by ``new``; returns the new text and how many characters were encoded again."""
        start = max(0, min(start, len(text)))
        end = max(start, min(end, len(text)))
        first, begin = self.find(max(0, start - AHEAD))
        text, moved = text[:start] + new + text[end:], len(new) - (end - start)
        last, _ = self.find(end)
        ends = np.cumsum(self.sums[0, self.room + last:]) + int(self.sums[0, self.room:self.room + last].sum())
        fresh = list(tokenizer.leaves(text, begin, set((ends[ends >= end] + moved).tolist())))
        done = begin + sum(n for n, _ in fresh)
        after = last + int(np.searchsorted(ends + moved, done, "right")) if done < len(text) else self.room
        if len(fresh) <= after - first:
            self._replace(first, after, fresh)
        else:
            old = self.sums[:, self.room:].T.tolist()
            self.__init__([x for x in [*old[:first], *fresh, *old[after:]] if x[0]])
        return text, done - begin

    def _replace(self, first: int, after: int, fresh: list[tuple[int, int]]) -> None:
        """Put ``fresh`` in the place of leaves first to after - 1 and renew the sums above them."""
        low, high = self.room + first, self.room + after - 1
        self.sums[:, low:high + 1] = 0
        if fresh:
            self.sums[:, low:low + len(fresh)] = np.array(fresh).T
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low:high + 1] = self.sums[:, 2 * low:2 * high + 2:2] + self.sums[:, 2 * low + 1:2 * high + 2:2]


def _mapped(docs: DataFrame, ranks_file: str | None, change, drop: tuple[str, ...], add: str) -> DataFrame:
    """Send ``docs`` through ``change``, which gets (tokenizer, batch) and returns the added columns."""
    spark = docs.sparkSession
    session.ship_package(spark)
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in drop])
    schema = kept.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (x.split(" ", 1) for x in add.split("; "))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            left = [i for i, n in enumerate(batch.schema.names) if n not in drop]
            made = change(tokenizer, batch)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in left], *made], [*[batch.schema.names[i] for i in left], *schema.names[len(left):]])

    return docs.mapInArrow(run, schema)


_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def count_tokens(docs: DataFrame, text_col: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree``, the tree to keep beside the text for later edits.

    ``ranks_file`` is a byte-pair vocabulary of (base64 token, rank) lines and
    defaults to the 50,000-token one in the folder TOKENIZER_DIR.  Null and
    empty texts have 0 tokens.  Input columns of these names are replaced.
    """
    place = [c for c in docs.columns].index(text_col)

    def change(tokenizer: Tokenizer, batch: pa.RecordBatch) -> list[pa.Array]:
        trees = [TokenTree(list(tokenizer.leaves(t.as_py() or ""))) for t in batch.column(place)]
        return [pa.array([t.total for t in trees], pa.int64()), pa.array([t.stored() for t in trees], _TREE)]

    return _mapped(docs, ranks_file, change, ("n_tokens", "token_tree"), f"n_tokens bigint; token_tree {TREE}")


def apply_edits(docs: DataFrame, text_col: str = "text", edits_col: str = "edits", ranks_file: str | None = None) -> DataFrame:
    """Apply each document's edits and bring its counts up to date.

    ``docs`` comes from ``count_tokens`` and has a column of edits (start, end,
    text), applied in order, each to the text its predecessors left; positions
    count characters and are clamped to the text.  Null edits change nothing.
    The text, ``n_tokens`` and ``token_tree`` are replaced, the edits dropped,
    and ``recounted`` says how many characters were encoded again.
    """
    text_at, tree_at, edits_at = (docs.columns.index(c) for c in (text_col, "token_tree", edits_col))

    def change(tokenizer: Tokenizer, batch: pa.RecordBatch) -> list[pa.Array]:
        texts, trees, recounted = [], [], []
        for text, stored, edits in zip(batch.column(text_at), batch.column(tree_at), batch.column(edits_at)):
            text, tree, n = text.as_py(), TokenTree.load(stored.as_py()), 0
            for e in edits.as_py() or []:
                if e is not None:
                    text, again = tree.edit(text or "", e["start"] or 0, e["end"] or 0, e["text"] or "", tokenizer)
                    n += again
            texts.append(text)
            trees.append(tree)
            recounted.append(n)
        return [pa.array(texts, batch.column(text_at).type), pa.array([t.total for t in trees], pa.int64()), pa.array([t.stored() for t in trees], _TREE), pa.array(recounted, pa.int64())]

    return _mapped(docs, ranks_file, change, (text_col, edits_col, "n_tokens", "token_tree", "recounted"),
                   f"{text_col} string; n_tokens bigint; token_tree {TREE}; recounted bigint")
