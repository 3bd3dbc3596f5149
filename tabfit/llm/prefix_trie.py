"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards at splitters, paths
of sampled conversations.  The members of a trie node are neighbours in that
order.  A node that reaches over a cut is therefore a prefix of a splitter.
These nodes are the skeleton: its size is bounded by the number and depth of
the splitters, so it is sent to all tasks.  Each shard finishes all other
nodes in one pass over its sorted rows and adds up what it has of the skeleton
nodes; those partial sums are then reduced, deepest nodes first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tabfit import session
from tabfit.llm.common import WORD, saved, text_of

#: Characters that stand for a turn in a path: 128 bits of its SHA-256, in hexadecimal digits.
TURN = 32
#: Shards: at least, at most, and conversations in each in between.
FEWEST, MOST, SHARD = 32, 4096, 50_000
#: Turns of a splitter at most.  With ``MOST`` it bounds the skeleton.
SPLITTER_TURNS = 64
#: Sampled conversations per shard from which splitters are taken.
SAMPLES = 32
#: Conversations in one row of ``ends``.
PIECE = 10_000

#: What a shard says of a node.  ``kind``: a finished node, a part of a skeleton node, or conversations that end in a node.
_FOUND = ("kind string, shared int, conv_id {id}, depth int, parent_conv_id {id}, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, words long, conv_ids array<{id}>")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns as one string and the words of each turn."""
    turn = F.concat_ws(":", F.octet_length(text_of("role")).cast("string"), F.concat(text_of("role"), text_of("text")))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.substring(F.sha2(turn, 256), 1, TURN).alias("digest"),
                            F.regexp_count(text_of("text"), F.lit(WORD)).alias("words")).alias("t"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "full")
    return paths.select("conv_id", F.coalesce(F.array_join("t.digest", ""), F.lit("")).alias("path"),
                        F.coalesce(F.col("t.words"), F.array().cast("array<int>")).alias("words"))


def _skeleton(splitters: list[tuple]) -> dict[tuple[int, str], int]:
    """Numbers of the skeleton's nodes by parent and turn, parents first; 0 is the root."""
    nodes: dict[tuple[int, str], int] = {}
    for path, _ in splitters:
        at = 0
        for i in range(0, len(path), TURN):
            at = nodes.setdefault((at, path[i:i + TURN]), len(nodes) + 1)
    return nodes


class _Node:
    """A node whose members are still being read."""

    __slots__ = ("children", "ends", "first", "leaves", "n", "saved", "shared", "waiting", "words")

    def __init__(self, shared: int | None, words: int):
        self.shared, self.words = shared, words
        self.first, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list = []
        self.waiting: list[dict] = []


class _Shard:
    """Reads sorted conversations and finishes nodes as their last member has passed."""

    def __init__(self, skeleton: dict[tuple[int, str], int]):
        self.skeleton, self.path, self.open, self.found = skeleton, "", [_Node(0, 0)], []

    def add(self, conv_id, path: str, words: list[int]) -> None:
        same = 0
        if path == self.path:
            same = len(words)
        else:
            while path[same * TURN:(same + 1) * TURN] == self.path[same * TURN:(same + 1) * TURN] != "":
                same += 1
        while len(self.open) > same + 1:
            self.close()
        for d in range(same, len(words)):
            above = self.open[-1].shared
            shared = None if above is None else self.skeleton.get((above, path[d * TURN:(d + 1) * TURN]))
            self.open.append(_Node(shared, words[d]))
        self.path, node = path, self.open[-1]
        node.n += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(conv_id)
        if node.shared is not None and len(node.ends) == PIECE:
            self.end_here(node)

    def end_here(self, node: _Node) -> None:
        """Report the conversations that end in the node, in order of their ids."""
        for i in range(0, len(node.ends), PIECE):
            self.found.append({"kind": "ends", "shared": node.shared, "conv_id": node.first if node.shared is None else None,
                               "depth": len(self.open) - 1, "conv_ids": node.ends[i:i + PIECE]})
        node.ends = []

    def close(self) -> None:
        node, depth = self.open[-1], len(self.open) - 1
        self.end_here(node)
        self.open.pop()
        above = self.open[-1] if self.open else None
        row = {"shared": node.shared, "conv_id": node.first, "depth": depth, "n_convs": node.n, "n_children": node.children}
        if node.shared is None:
            row |= {"kind": "node", "shared": above.shared, "n_leaves": node.leaves or 1, "saved_tokens": node.saved + (node.n - 1) * node.words}
            above.children += 1
            above.leaves += row["n_leaves"]
            above.saved += row["saved_tokens"]
            (above.waiting if above.shared is None else self.found).append(row)
            self.found += [w | {"parent_conv_id": node.first} for w in node.waiting]
        elif node.n:
            self.found.append(row | {"kind": "part", "n_leaves": node.leaves, "saved_tokens": node.saved, "words": node.words})
        if above is not None and node.n:
            above.n += node.n
            above.first = node.first if above.first is None else min(above.first, node.first)

    def taken(self) -> list[dict]:
        found, self.found = self.found, []
        return found


def _reduced(parts: DataFrame, skeleton: dict[tuple[int, str], int]) -> list[tuple]:
    """The skeleton's nodes from their parts in the shards: (shared, and the columns of ``prefix_trie``'s nodes)."""
    total = parts.groupBy("shared").agg(
        F.min("conv_id"), F.min("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.min("words"))
    rows = {r[0]: list(r[1:]) for r in total.collect()}
    above = {node: parent for (parent, _), node in skeleton.items()}
    out = []
    for node in sorted(rows, reverse=True):
        first, depth, n, children, leaves, tokens, words = rows[node]
        leaves, tokens = leaves or 1, tokens + (n - 1) * words
        parent = rows[above[node]] if node else None
        if parent:
            parent[3] += 1
            parent[4] += leaves
            parent[5] += tokens
        out.append((node, first, depth, parent[0] if parent else None, n, children, leaves, tokens))
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text), as two tables.

    A node at depth d stands for a sequence of d turns, equal in role and
    text, with which at least one conversation starts; its members are all
    those conversations.  The root has depth 0.

    * nodes, one row each: ``conv_id`` (smallest member) and ``depth``, which
      name the node; ``parent_conv_id``; ``n_convs`` (members); ``n_children``;
      ``n_leaves`` (childless nodes below it, or itself); ``saved_tokens``
      (words that need no second reading if each node below it, itself
      included, is read once for all members).
    * ends, one row per node and up to 10,000 conversations that end in it:
      ``conv_id`` and ``depth`` of the node, ``conv_ids`` in ascending order.
      The rows of a node don't overlap, so sorting by the first id orders all.

    Turns are ordered by ``turn``, null first, and then by content; repeated
    rows are turns of their own.  Null roles and texts count as empty.  Turns
    without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` (conv_id) adds conversations that have no turns.  Without
    any conversation both tables are empty.  Other columns are not read.  A
    conversation is one row of some 40 bytes for each turn.
    """
    spark = turns.sparkSession
    session.ship_package(spark)
    paths = saved(_paths(turns, conversations), "conversation-paths")
    n = paths.count()
    shards = min(MOST, max(FEWEST, n // SHARD))
    sample = (paths.select(F.substring("path", 1, TURN * SPLITTER_TURNS).alias("path"), "conv_id")
              .orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES * shards).collect())
    ranked = sorted((r["path"], r["conv_id"]) for r in sample)
    splitters = ranked[SAMPLES // 2::max(1, len(ranked) // shards)][:shards - 1]
    skeleton = _skeleton(splitters)

    kind = paths.schema["conv_id"].dataType
    placed = T.StructType([T.StructField("shard", T.IntegerType()), *paths.schema])
    found_ddl = _FOUND.format(id=kind.simpleString())
    found_schema = to_arrow_schema(T.StructType.fromDDL(found_ddl))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [bisect_right(splitters, x) for x in zip(b["path"].to_pylist(), b["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), b["conv_id"], b["path"], b["words"]], ["shard", "conv_id", "path", "words"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(skeleton)
        for b in batches:
            for row in zip(b["conv_id"].to_pylist(), b["path"].to_pylist(), b["words"].to_pylist()):
                shard.add(*row)
            yield pa.RecordBatch.from_pylist(shard.taken(), found_schema)
        while shard.open:
            shard.close()
        yield pa.RecordBatch.from_pylist(shard.taken(), found_schema)

    sorted_rows = (paths.mapInArrow(place, placed).repartitionById(shards, F.col("shard"))
                   .sortWithinPartitions("path", "conv_id").select("conv_id", "path", "words"))
    found = saved(sorted_rows.mapInArrow(finish, found_ddl), "trie-shards")

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    types = {f.name: f.dataType for f in found.schema}
    top = spark.createDataFrame(_reduced(found.where("kind = 'part'"), skeleton),
                                T.StructType([T.StructField("shared", T.IntegerType()), *(T.StructField(c, types[c]) for c in names)]))
    above = F.broadcast(top.select("shared", F.col("conv_id").alias("top_conv_id")))
    nodes = (found.where("kind = 'node'").join(above, "shared", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(names).unionByName(top.select(names)))
    ends = (found.where("kind = 'ends'").join(above, "shared", "left")
            .select(F.coalesce("conv_id", "top_conv_id").alias("conv_id"), "depth", "conv_ids"))
    return nodes, ends
