"""Links between similar rows, and the groups that links make."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADS = (8, 64, None)  # rows of each list to compare the others with, in turn; the last are all


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node next to it."""
    both = edges.select("node", "to").union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return both.where("to > node").join(least, "node").select(
        F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.select("node", F.col("least").alias("to"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots: the smallest node that links reach.

    ``links`` has two long columns of node ids. Self links and links with a missing end count for
    nothing. Each step cuts lineage with a checkpoint; steps grow with the logarithm of a group's width.
    """
    one, other = links.columns
    edges = links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("to")).distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to")))
    seen = edges.select(mark).first()
    while True:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        now = edges.select(mark).first()
        if now == seen:
            return edges.withColumnRenamed("to", "root")
        seen = now


def turn(node: str) -> Column:
    """An order of nodes that is the same in every list, so that a large group has the same heads in each."""
    return F.struct(F.xxhash64(node), node)


def grouped_by_lists(lists: DataFrame, pair_up: Callable[[DataFrame, DataFrame], DataFrame],
                     compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, root)`` of the groups that similar nodes make, given lists of nodes that may be similar.

    ``lists`` has ``code`` (the list), ``node`` and what ``pair_up`` needs; it gets ``root``, the node's
    group so far. ``pair_up(heads, lists)`` returns the pairs ``(a, b)`` to compare, of nodes from
    different groups; ``compare`` keeps the similar ones. All nodes of a list first meet a few heads,
    then more, then all that are still in other groups: no link between groups is missed, and a large
    group of copies comes together without comparing all its pairs.
    """
    lists = lists.withColumn("root", F.col("node"))
    place = F.row_number().over(Window.partitionBy("code").orderBy(turn("node")))
    groups = links = compared = None
    for heads in HEADS:
        if groups:
            lists = lists.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
            mixed = lists.groupBy("code").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
            lists = lists.join(mixed.select("code"), "code").checkpoint()
        pairs = pair_up(lists.withColumn("place", place).where(F.col("place") <= heads) if heads else lists, lists)
        pairs = (pairs.join(compared, ["a", "b"], "left_anti") if compared else pairs).checkpoint()
        found = compare(pairs).checkpoint()
        compared = compared.union(pairs) if compared else pairs
        links = links.union(found) if links else found
        groups = components(links)
    return groups
