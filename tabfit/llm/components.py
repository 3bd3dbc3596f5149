"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.common import saved


def _relink(links: DataFrame, towards: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included, and a link from every neighbour to it.

    The minima are saved first: the join is then between two plain shuffles,
    and Spark can split the rows of a node with very many neighbours.
    """
    least = saved(towards.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    return links.join(least, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node of its component.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones.  Components
    become stars around their smallest node in a number of rounds that grows
    with the logarithm of their size, and no step adds links.  Links may
    repeat or point either way; a link from a node to itself is ignored.
    """
    star = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            roots = star.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return star.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        mark = now
        both = star.union(star.select("b", "a"))
        larger = _relink(both, both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = saved(larger.distinct(), "links")
        smaller = _relink(larger, larger)
        star = saved(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
