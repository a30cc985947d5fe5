"""Data checks run before training: broken references, gaps and signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.schemas import LOOKUPS


def _listings(df: DataFrame) -> DataFrame:
    return df.filter(F.col("plate").isNotNull()).select("auction_id", "plate").distinct()


def referential_check(
    lots: DataFrame,
    auctions: DataFrame,
    lookups: dict[str, DataFrame],
    kpi: DataFrame,
    projections: DataFrame,
) -> DataFrame:
    """Counts of broken references between the inputs, one row per check, 0 when none.

    Lots are counted by distinct lot id; counter and projection listings by
    distinct (auction_id, plate) with no lot of that auction and exact plate.
    """
    lot_keys = lots.select("lot_id", "auction_id", *[code for _, code, _ in LOOKUPS]).distinct()
    parts = [
        lot_keys.join(auctions.select("auction_id"), "auction_id", "left_anti")
        .agg(F.countDistinct("lot_id").alias("rows"))
        .withColumn("check", F.lit("lot_unknown_auction"))
    ]
    for table, code, _ in LOOKUPS:
        name = table[:-1] if table.endswith("s") else table
        parts.append(
            lot_keys.filter(F.col(code).isNotNull())
            .join(lookups[table].select(code), code, "left_anti")
            .agg(F.countDistinct("lot_id").alias("rows"))
            .withColumn("check", F.lit(f"lot_unknown_{name}"))
        )
    known = _listings(lots)
    for label, source in (("kpi_listing_without_lot", kpi), ("projection_listing_without_lot", projections)):
        parts.append(
            source.select("auction_id", "plate").distinct()
            .join(known, ["auction_id", "plate"], "left_anti")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("check", F.lit(label))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("rows").cast("bigint").alias("rows"))


def missing_snapshot_lots(lots: DataFrame, kpi: DataFrame, cutoff_day: int) -> DataFrame:
    """Lots without a counter row on the cutoff day, and whether other days exist.

    One aggregation over the listing's counter rows answers both questions.
    """
    days = kpi.groupBy("auction_id", "plate").agg(
        F.max((F.col("day") == cutoff_day).cast("int")).alias("_on_cutoff"),
        F.max((F.col("day") != cutoff_day).cast("int")).alias("_other"),
    )
    joined = lots.select("lot_id", "auction_id", "plate").join(days, ["auction_id", "plate"], "left")
    return joined.filter(F.coalesce("_on_cutoff", F.lit(0)) == 0).select(
        "lot_id", "auction_id", "plate", (F.coalesce("_other", F.lit(0)) == 1).alias("has_history")
    )


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Row count and Pearson correlation; null below two rows or with a constant variable."""
    varied = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(varied, F.corr(F.col(x).cast("double"), F.col(y).cast("double")))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), r.alias("pearson"))


def write_validation_report(report: DataFrame, path: str) -> str:
    """Store check counts as a small report, one file per run, replacing the previous one."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return path
