"""Connected groups of an edge list, found by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored
from flightdeck.session import checkpoint_dir


def _ranked(node: str, salt: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(salt)).alias("rank"), F.col(node).alias("node"))


def linked_groups(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbers: every linked ``node`` with one ``root`` for all that links join.

    In each round a node moves to the lowest-ranked of itself and its
    neighbours, with ranks drawn anew from a hash, and the links are rewritten
    between the nodes moved to. The links left shrink by a constant factor a
    round, so long chains take a logarithmic number of rounds. Neighbours are
    reduced by a minimum, which Spark pre-aggregates, so a node with very many
    links is no heavier than others. No links give an empty result.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").where("a <> b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        salt = len(moves)
        moved = (
            edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a")
            .agg(F.min(_ranked("b", salt)).alias("low"))
            .select(F.col("a").alias("node"), F.least("low", _ranked("a", salt))["node"].alias("root"))
            .checkpoint()
        )
        moves.append(moved)
        edges = (
            edges.join(moved.select(F.col("node").alias("a"), F.col("root").alias("from")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("root").alias("to")), "b")
            .where(F.col("from") != F.col("to"))
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0]
    for moved in moves[1:]:
        further = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots


def lowest_linked(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """For ``nodes`` (node, own) the lowest ``own`` of all that share a root in the stored ``roots`` (node, root), as ``first``.

    The lowest value of each linked group is stored before it is joined to the
    group's nodes, so that Spark can split the join where a group is large.
    """
    lowest = stored(nodes.join(roots, "node").groupBy("root").agg(F.min("own").alias("first")), "lowest-of-groups")
    found = roots.join(lowest, "root").select("node", "first")
    return nodes.join(found, "node", "left").select("node", F.coalesce("first", "own").alias("first"))
