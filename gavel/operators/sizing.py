"""Broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup or per-auction table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000


class TooLargeToBroadcast(ValueError):
    """A side that is meant to be small turned out larger than the limit."""


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a small input table after counting it, or return it for a shuffle join.

    Use for stored dimension tables: the count reads only that table.  Above the
    limit the join falls back to a shuffle join planned by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checked_broadcasts(dfs: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """``checked_broadcast`` for several small tables, counted together in one job."""
    if not dfs:
        return {}
    counts = None
    for name, df in dfs.items():
        part = df.limit(max_rows + 1).groupBy().count().withColumn("name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    sizes = {r["name"]: r["count"] for r in counts.collect()}
    return {name: F.broadcast(df) if sizes.get(name, 0) <= max_rows else df for name, df in dfs.items()}


def per_auction_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table holding at most one row per auction.

    Auctions are weekly events, so such a table stays a few thousand rows
    however many lots and counters each auction carries.
    """
    return F.broadcast(df)
