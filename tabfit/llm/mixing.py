"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight.  A
source whose target exceeds its size contributes whole epochs first; the
rest of the target is filled with its documents in key order.  The order is
never materialised: running totals over slices of the key range find the
slice in which a source's budget runs out, only that slice is sorted, and
the result is one threshold per source that every row is compared with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.common import WORD, saved, text_of

#: Slices of the key range in which the keys grow by a factor of e.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def symbol_weight(text: Column) -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of symbols and markup characters."""
    length = F.length(text_of(text))
    symbols = length - F.length(F.translate(text_of(text), "*%$&#|!<>{}[]=~^", ""))
    return F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(length, F.lit(1)))


def key_slice(key: Column) -> Column:
    """The slice of the key range that a key falls into.

    A document's weight only shifts the logarithm of its key.  Slices that are
    even in the logarithm therefore hold at most 1 / (e SLICES) of a source's
    documents each, however light these are.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-18))) * SLICES).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Target per source from (source, source_size), one row per source.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words; no target exceeds ``epochs`` times its source,
    and what is cut off goes to the others by weight.  With the sources in the
    order in which they fill up, the level at which targets stand per unit of
    weight is the largest of (words left) / (weight left).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))) \
        .withColumn("limit", epochs * F.col("source_size").cast("double"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("limit"), F.col("weight") * F.max("level").over(every)).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: int = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        quality: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words the mix takes from the document: its size
    times the epochs it appears in, from 0 to ``epochs``.  The document at
    which a budget runs out is taken when at least half of it fits, so a
    source ends within half a document of its target.  Draws depend on the
    seed, id and text only: reruns agree, and rows that repeat in full are
    taken or left together.  ``quality`` is any positive column and defaults
    to ``symbol_weight``; null counts as 1.

    Null texts have size 0; null sources form one source.  No rows in, no rows
    out.  Input columns called like one of the four results are replaced.
    """
    text = F.col(text_col)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(2 ** 53)
    weight = F.greatest(F.coalesce(quality if quality is not None else symbol_weight(text), F.lit(1.0)), F.lit(1e-6))
    key = -F.log(draw) / weight
    rows = saved(docs.select(F.col(source_col).alias("source"), word_count(text).alias("size"), key.alias("key")), "mix-sizes")

    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
                    .withColumn("whole", F.coalesce(F.least(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(epochs)), F.lit(0)))
                    .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    slices = rows.groupBy("source", key_slice(F.col("key")).alias("slice")).agg(F.sum("size").alias("words"))
    running = slices.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("slice")))
    last = saved(running.join(targets, same(running, targets)).where("upto > budget")
                 .groupBy(running["source"]).agg(F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"), "budget")).alias("s"))
                 .select("source", "s.*"), "mix-slices")
    edge = (rows.join(last, same(rows, last) & (key_slice(rows["key"]) == last["slice"]))
            .groupBy(rows["source"], "key", "before", "budget").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    cuts = (edge.withColumn("upto", upto + F.col("before")).where("upto - words / 2 <= budget")
            .groupBy("source").agg(F.max("key").alias("cut")))
    plan = targets.join(last, same(targets, last), "left").select(targets["*"], last["slice"])
    plan = saved(plan.join(cuts, same(plan, cuts), "left").select(
        plan["source"].alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("whole").alias("_whole"), F.col("slice").alias("_slice"), F.coalesce("cut", F.lit(-1.0)).alias("_cut")), "mix-plan")

    results = ["size", "source_size", "target", "taken"]
    rows = docs.select(F.struct("*").alias("_document"), word_count(text).alias("_size"), key.alias("_key"), F.col(source_col).alias("_own_source"))
    out = rows.join(plan, F.col("_own_source").eqNullSafe(F.col("_source")))
    place = key_slice(F.col("_key"))
    chosen = F.coalesce((place < F.col("_slice")) | ((place == F.col("_slice")) & (F.col("_key") <= F.col("_cut"))), F.lit(False))
    return out.select(*[F.col("_document")[c].alias(c) for c in docs.columns if c not in results], F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                      F.col("_target").alias("target"), (F.col("_size") * (F.col("_whole") + chosen.cast("long"))).alias("taken"))
