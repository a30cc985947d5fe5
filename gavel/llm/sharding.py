"""Shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ranking import global_row_index, running_total
from gavel.session import checkpoint_root


def stratified_shards(rows: DataFrame, shards: int, stratum: str, key: str, seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) by proportional interleaving.

    The rows of each ``stratum`` are shuffled by a seeded hash of ``key`` and
    ranked.  Row r of n gets the fraction (r - 1/2) / n, and all rows are put in
    the order of their fractions, which spreads every stratum evenly over the
    whole.  Cutting this order into ``shards`` equal runs gives shards that differ
    by at most one row in size and hold each stratum in its share.  Ranks are
    running totals over ranges of rows, so a stratum may be of any size.

    Null strata form one stratum and null keys are rows like any other; repeated
    rows each get a place of their own.
    """
    checkpoint_root(rows.sparkSession)
    # The row number settles ties between repeated keys.
    shuffled = rows.select(
        F.struct("*").alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_order"),
        F.monotonically_increasing_id().alias("_tie"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    ranked = running_total(shuffled, ["_stratum"], ["_order", "_tie"], "_one", "_rank")
    sizes = ranked.groupBy("_stratum").agg(F.count("*").alias("_size"))
    placed = ranked.join(F.broadcast(sizes), "_stratum") if sizes.count() <= 10_000 else ranked.join(sizes, "_stratum")
    placed = placed.withColumn("_at", (F.col("_rank") - 0.5) / F.col("_size")).drop("_one", "_rank", "_size")
    indexed = global_row_index(placed, ["_at", "_stratum", "_tie"], "_index")
    total = rows.count()
    share = F.expr(f"_index * {shards}L div {max(total, 1)}L")
    # The first row of shard s is the least index with index * shards >= s * total.
    first = F.expr(f"(_shard * {total}L + {shards - 1}L) div {shards}L")
    return indexed.withColumn("_shard", share).select("_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_index") - first).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard, place, size and checksum of every document; shard sizes differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = stratified_shards(rows, shards, "source", "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
