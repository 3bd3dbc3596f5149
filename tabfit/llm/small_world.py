"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are spread over shards by hash, and each shard gets a graph of its
own: layers of links between near vectors, each layer holding a fraction of
the one below.  A search starts at the top, walks to the nearest vector it can
find there and goes on from it in the layer below; the answers of all shards
are merged.

The graph is stored as flat arrays of neighbour positions.  Vectors are placed
in order of their top layer, so the vectors of a layer are the first ones of
the shard.  Insertion and search work on blocks of vectors at a time in NumPy.
Equal vectors are one node, which knows the rows it stands for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabfit import session
from tabfit.llm.common import saved

#: Links of a node in the upper layers; twice as many in the lowest.
LINKS = 12
#: Nodes that stay in sight during insertion, and during a search.
BREADTH, SEARCH_BREADTH = 40, 64
#: Shards at least, and vectors in each beyond that.
FEWEST, SHARD = 16, 200_000
#: Vectors inserted or searched for at a time.
BLOCK = 512


def _gaps(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to the vectors at its row of positions; infinite where a position is -1."""
    out = np.full(ids.shape, np.inf, np.float32)
    q, m = np.nonzero(ids >= 0)
    diff = vectors[ids[q, m]] - points[q]
    out[q, m] = np.einsum("nd,nd->n", diff, diff)
    return out


def _nearest_first(ids: np.ndarray, gaps: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(gaps, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(gaps, order, 1)


def walk(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` nearest nodes that each point finds over ``links`` from its row of start nodes, with squared distances.

    All points take their steps together: each looks at the links of its
    nearest node not yet looked at, until all nodes in sight have been.
    Missing nodes are -1 at infinite distance.
    """
    q = np.arange(len(points))
    seen = np.zeros((len(points), len(links) + 1), bool)  # the last column is for -1
    seen[q[:, None], start] = True
    ids = np.full((len(points), breadth), -1, np.int32)
    gaps = np.full((len(points), breadth), np.inf, np.float32)
    ids[:, :start.shape[1]], gaps[:, :start.shape[1]] = start, _gaps(vectors, start, points)
    ids, gaps = _nearest_first(ids, gaps, breadth)
    looked = ids < 0
    live = q
    while len(live):
        at = np.argmin(looked[live], axis=1)  # the nearest node not looked at
        looked[live, at] = True
        new = links[ids[live, at]]
        new = np.where(seen[live[:, None], new], -1, new)
        seen[live[:, None], new] = True
        near = _gaps(vectors, new, points[live])
        both = np.concatenate([gaps[live], near], axis=1)
        order = np.argsort(both, axis=1, kind="stable")[:, :breadth]
        gaps[live] = np.take_along_axis(both, order, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], new], axis=1), order, 1)
        looked[live] = np.take_along_axis(np.concatenate([looked[live], new < 0], axis=1), order, 1)
        live = live[~looked[live].all(axis=1)]
    return ids, gaps


def spread(vectors: np.ndarray, ids: np.ndarray, gaps: np.ndarray, most: int) -> np.ndarray:
    """Of each row of candidates, nearest first, up to ``most`` that lie closer to the row's own vector than to each other.

    Places left over go to the nearest candidates passed by, so that nodes
    stay reachable.
    """
    near = vectors[ids]
    norms = np.einsum("qcd,qcd->qc", near, near)
    between = norms[:, :, None] + norms[:, None, :] - 2 * (near @ near.transpose(0, 2, 1))
    taken = np.zeros(ids.shape, bool)
    closest = np.full(ids.shape, np.inf, np.float32)  # of each candidate to those taken
    for c in range(ids.shape[1]):
        taken[:, c] = (ids[:, c] >= 0) & (gaps[:, c] < closest[:, c]) & (taken.sum(axis=1) < most)
        closest = np.where(taken[:, c, None], np.minimum(closest, between[:, c]), closest)
    order = np.argsort(np.where(ids < 0, 2, ~taken), axis=1, kind="stable")[:, :most]
    out = np.full((len(ids), most), -1, np.int32)
    out[:, :order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def _link_back(vectors: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Link the neighbours of the nodes from ``first`` to ``last`` back to them, and thin out where there are too many."""
    most = links.shape[1]
    new = np.repeat(np.arange(first, last, dtype=np.int32), most)
    to = links[first:last].ravel()
    new, to = new[to >= 0], to[to >= 0]
    diff = vectors[new] - vectors[to]
    order = np.lexsort((np.einsum("nd,nd->n", diff, diff), to))
    new, to = new[order], to[order]
    nodes, begin, count = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(begin, count)
    fits = place < most  # the nearest of those that would link to a node
    added = np.full((len(nodes), most), -1, np.int32)
    added[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = new[fits]
    for i in range(0, len(nodes), BLOCK):
        own, more = links[nodes[i:i + BLOCK]], added[i:i + BLOCK]
        more = np.where((more[:, :, None] == own[:, None, :]).any(axis=2), -1, more)
        ids = np.concatenate([own, more], axis=1)
        ids, gaps = _nearest_first(ids, _gaps(vectors, ids, vectors[nodes[i:i + BLOCK]]), 2 * most)
        links[nodes[i:i + BLOCK]] = spread(vectors, ids, gaps, most)


def layers_of(n: int) -> list[int]:
    """Nodes in each layer, the lowest first: each has one in ``LINKS`` of the one below."""
    return [math.ceil(n / LINKS ** k) for k in range(1 + max(0, math.floor(math.log(max(n, 1), LINKS)) - 1))]


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The links of each layer, the lowest first, as arrays (nodes, links) of positions, -1 where there is none.

    Blocks of nodes enter a layer together.  They find their neighbours among
    the nodes already there by ``walk``, and among each other directly.
    """
    layers: list[np.ndarray] = []
    for n in reversed(layers_of(len(vectors))):
        most = LINKS if n < len(vectors) else 2 * LINKS
        links, done = np.full((n, most), -1, np.int32), 0
        while done < n:
            last = min(n, done + min(BLOCK, max(LINKS, done)))
            points = vectors[done:last]
            own = np.broadcast_to(np.arange(done, last, dtype=np.int32), (last - done, last - done))
            norms = np.einsum("nd,nd->n", points, points)
            near = norms[:, None] + norms - 2 * (points @ points.T)
            np.fill_diagonal(near, np.inf)
            ids, gaps = _nearest_first(own, near, BREADTH)
            if done:
                found = walk(vectors, links[:done], points, _entries(vectors, layers, points, done), BREADTH)
                ids, gaps = _nearest_first(np.concatenate([found[0], ids], axis=1), np.concatenate([found[1], gaps], axis=1), BREADTH)
            links[done:last] = spread(vectors, np.where(np.isinf(gaps), -1, ids), gaps, most)
            _link_back(vectors, links, done, last)
            done = last
        layers.insert(0, links)
    return layers


def _entries(vectors: np.ndarray, above: list[np.ndarray], points: np.ndarray, n: int) -> np.ndarray:
    """For each point the nearest node found by going down the layers ``above``, each cut to its first ``n`` nodes."""
    at = np.zeros((len(points), 1), np.int32)
    for links in reversed(above):
        if len(links) <= n:
            at = walk(vectors, links, points, at, 4)[0][:, :1]
    return at


def search(vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray, breadth: int) -> np.ndarray:
    """Positions of the nearest nodes found for each point, nearest first, -1 where there are fewer than ``breadth``."""
    return walk(vectors, layers[0], points, _entries(vectors, layers[1:], points, len(vectors)), breadth)[0]


INDEX = "shard int, node int, vector array<float>, rows array<struct<id:{id},row:long>>, links array<array<int>>"


def build_index(points: DataFrame, k: int, name: str = "small-world-index") -> DataFrame:
    """The graphs over ``points`` (id, row, vector), saved as a table with one row per node.

    ``row`` tells rows apart whose ids are equal.  ``links`` has the node's
    neighbours in each of its layers, the lowest first.  ``rows`` are the
    points that the node's vector stands for, of equal vectors the k + 1 with
    the smallest ids: no search for k neighbours needs more of them.
    """
    session.ship_package(points.sparkSession)
    same = Window.partitionBy("vector").orderBy(F.asc_nulls_last("id"), "row")
    few = points.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = saved(few.groupBy("vector").agg(F.array_sort(F.collect_list(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))).alias("rows"))
                  .select("vector", F.transform("rows", lambda r: F.struct(r["id"].alias("id"), r["row"].alias("row"))).alias("rows"),
                          F.xxhash64("vector").alias("order"), F.size("vector").alias("width")), "distinct-vectors")
    shards = max(FEWEST, math.ceil(nodes.count() / SHARD))
    schema = INDEX.format(id=points.schema["id"].dataType.simpleString())

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own).combine_chunks()
        widths = table["width"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist(), len(widths)]
        for start, end in zip(cuts, cuts[1:]):  # vectors of different length don't meet
            part = table.slice(start, end - start)
            vectors = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1)
            layers = build(vectors)
            for i in range(0, end - start, 10_000):
                piece = part.slice(i, 10_000)
                links = [[layer[node] for layer in layers if node < len(layer)] for node in range(i, i + len(piece))]
                yield pa.RecordBatch.from_arrays(
                    [piece["shard"].combine_chunks(), pa.array(range(i, i + len(piece)), pa.int32()), piece["vector"].combine_chunks(),
                     piece["rows"].combine_chunks(), pa.array(links, pa.list_(pa.list_(pa.int32())))], ["shard", "node", "vector", "rows", "links"])

    placed = nodes.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int")).repartitionById(shards, F.col("shard"))
    return saved(placed.sortWithinPartitions("width", "order", "vector").mapInArrow(graphs, schema), name)


def nearest(queries: DataFrame, index: DataFrame, k: int, breadth: int = SEARCH_BREADTH) -> DataFrame:
    """The ``k`` points of ``index`` found nearest to each of ``queries`` (id, row, vector), itself left out.

    Returns id, row, rank (from 1), near_id and distance (Euclidean, in double
    precision).  Equal distances go by the smaller id, null last.  A task
    holds the graph of a shard while the queries stream past it.
    """
    session.ship_package(queries.sparkSession)
    kind = queries.schema["id"].dataType.simpleString()
    n = (index.agg(F.max("shard")).first()[0] or 0) + 1
    everywhere = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("shard"), F.lit(None).cast("int").alias("node"), "vector",
        F.array(F.struct("id", "row")).alias("rows"), F.lit(None).cast("array<array<int>>").alias("links"))
    stream = (index.unionByName(everywhere).withColumn("width", F.size("vector")).repartitionById(n, F.col("shard"))
              .sortWithinPartitions(F.col("node").isNull(), "width", "node"))
    id_type = to_arrow_type(queries.schema["id"].dataType)
    out_schema = pa.schema([("id", id_type), ("row", pa.int64()), ("near_id", id_type), ("near_row", pa.int64()), ("distance", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, graphs = [], None
        for b in batches:
            asks = b["node"].is_null().to_numpy(zero_copy_only=False)
            cut = int(np.argmax(asks)) if asks.any() else len(asks)
            if cut:
                stored.append(b.slice(0, cut))
            if cut == len(asks):
                continue
            if graphs is None:
                graphs = _loaded(stored)
            b = b.slice(cut)
            for width in set(b["width"].to_pylist()) & set(graphs):
                of_width = b.filter(pc.equal(b["width"], width))
                for i in range(0, len(of_width), BLOCK):
                    yield _answers(graphs[width], of_width.slice(i, BLOCK), k, max(breadth, k + 1), out_schema)

    found = stream.mapInArrow(find, f"id {kind}, row long, near_id {kind}, near_row long, distance double")
    best = Window.partitionBy("row").orderBy("distance", F.asc_nulls_last("near_id"), "near_row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("id", "row", "rank", "near_id", "distance")


def _loaded(stored: list[pa.RecordBatch]) -> dict[int, tuple]:
    """By vector length: vectors, layers of links, and the rows of each node."""
    graphs = {}
    if not stored:
        return graphs
    table = pa.Table.from_batches(stored).combine_chunks()
    widths = table["width"].to_numpy()
    for width in np.unique(widths):
        start, end = np.searchsorted(widths, [width, width + 1])
        part = table.slice(start, end - start)
        vectors = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
        depth = pc.list_value_length(part["links"]).to_numpy()
        flat, first = part["links"].combine_chunks().flatten(), np.concatenate([[0], np.cumsum(depth)[:-1]])
        layers = [flat.take(pa.array(first[depth > k] + k)).flatten().to_numpy(zero_copy_only=False).reshape(int((depth > k).sum()), -1)
                  for k in range(depth.max())]
        graphs[int(width)] = vectors, layers, part["rows"].combine_chunks()
    return graphs


def _answers(graph: tuple, asked: pa.RecordBatch, k: int, breadth: int, schema: pa.Schema) -> pa.RecordBatch:
    """The k nearest rows of a shard for each query: the nodes' rows in order of exact distance and id."""
    vectors, layers, rows = graph
    points = asked["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(asked), -1)
    nodes = search(vectors, layers, points, breadth)
    diff = vectors[nodes].astype(float) - points[:, None, :].astype(float)
    gaps = np.where(nodes < 0, np.inf, np.sqrt(np.einsum("qmd,qmd->qm", diff, diff)))
    nodes, gaps = _nearest_first(nodes, gaps, breadth)
    out = []
    for (asker,), near, far in zip(asked["rows"].to_pylist(), nodes, gaps):
        found: list[tuple] = []
        for node, gap in zip(near.tolist(), far.tolist()):
            if node < 0 or len(found) >= k and gap > found[-1][0]:
                break
            found += [(gap, r["id"] is None, r["id"], r["row"]) for r in rows[node].as_py() if r["row"] != asker["row"]]
        found.sort(key=lambda f: (f[0], f[1], f[2] if f[2] is not None else 0, f[3]))
        out += [{"id": asker["id"], "row": asker["row"], "near_id": i, "near_row": row, "distance": gap} for gap, _, i, row in found[:k]]
    return pa.RecordBatch.from_pylist(out, schema)


def neighbours(vectors: DataFrame, queries: Column | None = None, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
               breadth: int = SEARCH_BREADTH) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` for which the Column ``queries`` holds (null: all).

    Vectors that are null, empty, zero, or hold null or non-finite components
    take no part.  Rows with equal ids are rows of their own and may find each
    other; rows with null ids come last among equally near ones.  Vectors of
    different length don't meet.  A table without usable vectors gives no
    rows.  Other columns are not read, but for those that ``queries`` reads.
    """
    asked = F.lit(True) if queries is None else queries
    v = F.col("vector")
    usable = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = saved(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), asked.alias("asked"))
                 .where(v.isNotNull()).where(usable).withColumn("row", F.monotonically_increasing_id()), "vectors")
    return nearest(rows.where("asked").select("id", "row", "vector"), build_index(rows.select("id", "row", "vector"), k), k, breadth)
