"""Connected components of a large graph, as rounds of grouped minima and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.skew import HOT

FEW = 100_000  # pairs that one task joins sooner than many tasks, of which each gets a handful


def _gathered(pairs: DataFrame, total: int) -> DataFrame:
    """``pairs`` in one partition, where grouping and joining them needs no shuffle, if they are ``FEW``."""
    return pairs.coalesce(1) if total <= FEW else pairs


def _hang(pairs: DataFrame, keep: str, total: int) -> DataFrame:
    """Hang the neighbours ``v`` of each ``u`` on the least one; ``keep`` names those that move.

    Nodes with a large part of the ``total`` pairs, fewer than ``HOT``, are broadcast with their least neighbour.
    """
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    hot = F.broadcast(least.where(F.col("n") * HOT > total))
    others = pairs.join(hot, "u", "left_anti").join(least.where(F.col("n") * HOT <= total), "u")
    moved = _gathered(pairs.join(hot, "u").unionByName(others), total)
    return moved.where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as (``node``, ``root``); roots themselves are left out.

    ``links`` holds pairs (``u``, ``v``) of comparable nodes in either order.
    Each round first hangs all larger neighbours of a node on its least one, then
    the smaller ones, which ends in stars after about log(n) rounds.  Neighbours
    are only reduced to their minimum, never gathered, so a node with very many
    links stays cheap.  Each round is checkpointed to the shared folder.  Only a
    graph of few links is handled in a single task.
    """
    pairs = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = _state(pairs)
    while before[0]:
        total = 2 * before[0]
        both = _gathered(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))), total)
        large = _hang(both, "v > u and v != m", total).distinct()
        own = large.groupBy("u").agg(F.min("v").alias("v"))
        pairs = _gathered(_hang(large, "v != m", total).unionByName(own), total).distinct().checkpoint()
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
