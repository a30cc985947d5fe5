"""How much competition a lot faces inside its auction.

Counts are grouped aggregates joined back to the lots rather than windows, so
partial aggregation runs before the shuffle and a very large auction never has
to sit in one task.  The price band is counted from running totals over the
distinct prices instead of by building every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import config
from gavel.operators.ranking import running_total
from gavel.operators.sizing import per_auction_broadcast

# Band edges are exact decimals, so the band test has no float rounding.
_EDGE = T.DecimalType(22, 3)


def _low() -> F.Column:
    return F.lit(config.BAND_LOW).cast(T.DecimalType(2, 1))


def _high() -> F.Column:
    return F.lit(config.BAND_HIGH).cast(T.DecimalType(2, 1))


def brand_counts(lots: DataFrame) -> DataFrame:
    """Lots per auction and brand; brands compare exactly and a null brand is a group."""
    return lots.groupBy("auction_id", "brand").agg(F.count(F.lit(1)).alias("n"))


def auction_totals(lots: DataFrame) -> DataFrame:
    """Lots per auction (at most one row per auction)."""
    return lots.groupBy("auction_id").agg(F.count(F.lit(1)).alias("lots_in_auction"))


def brand_share(counts: DataFrame) -> DataFrame:
    """Each brand's share of its auction's lots."""
    totals = counts.groupBy("auction_id").agg(F.sum("n").alias("_total"))
    return (
        counts.join(per_auction_broadcast(totals), "auction_id")
        .withColumn("share", F.col("n").cast("double") / F.col("_total").cast("double"))
        .drop("_total")
    )


def brand_hhi(counts: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index per auction: sum of squared brand counts over the squared total.

    Both sums are exact integers held in doubles, with one final division.
    """
    n = F.col("n").cast("double")
    return counts.groupBy("auction_id").agg(
        (F.sum(n * n) / (F.sum(n) * F.sum(n))).alias("brand_hhi")
    )


def similar_lots(lots: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``similar_lots``: lots of the same auction, brand and model, itself included.

    Null brands and models group together.  The per-group counts are a small
    aggregate of ``counted`` (default ``lots``) joined back with null-safe keys.
    """
    base = lots if counted is None else counted
    counts = base.groupBy("auction_id", "brand", "model").agg(F.count(F.lit(1)).alias("similar_lots"))
    c = counts.alias("c")
    l = lots.alias("l")
    cond = (
        (F.col("l.auction_id") == F.col("c.auction_id"))
        & F.col("l.brand").eqNullSafe(F.col("c.brand"))
        & F.col("l.model").eqNullSafe(F.col("c.model"))
    )
    return l.join(c, cond, "left").select("l.*", "c.similar_lots")


def lots_in_auction(lots: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``lots_in_auction``: lots of ``counted`` (default ``lots``) in the same auction."""
    base = lots if counted is None else counted
    return lots.join(per_auction_broadcast(auction_totals(base)), "auction_id", "left")


def attach_brand_hhi(lots: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``brand_hhi`` of the lot's auction, over ``counted`` (default ``lots``)."""
    base = lots if counted is None else counted
    return lots.join(per_auction_broadcast(brand_hhi(brand_counts(base))), "auction_id", "left")


def competition(lots: DataFrame) -> DataFrame:
    """Add similar lots, lots in the auction and brand concentration, each counted over ``lots``."""
    return attach_brand_hhi(lots_in_auction(similar_lots(lots), lots), lots)


def _priced(lots: DataFrame) -> DataFrame:
    """Lots that take part in the price band: a vehicle type and a non-negative price."""
    return lots.filter(F.col("vehicle_type").isNotNull() & F.col("ref_price").isNotNull() & (F.col("ref_price") >= 0))


def _band_bucket(value) -> F.Column:
    """Bucket on a log scale one band wide; a zero price has a bucket of its own.

    Natural log is monotonic, so a price inside a band always falls in a bucket
    between those of the band's edges.
    """
    width = F.log(_high().cast("double") / _low().cast("double"))
    v = value.cast("double")
    return F.when(v > 0, F.floor(F.log(v) / width)).otherwise(F.lit(-(2**40))).cast("bigint")


def price_band_pairs(lots: DataFrame) -> DataFrame:
    """Ordered pairs (lot, other) of one auction and vehicle type with other's price in lot's band.

    The band is ``[0.9 p, 1.1 p]`` in exact decimals, the lot itself included.
    Lots are matched on auction, type and a log-price bucket, so only lots in
    neighbouring buckets are compared instead of every lot of the auction.
    """
    priced = _priced(lots).select("auction_id", "vehicle_type", "lot_id", "ref_price")
    low = (F.col("ref_price") * _low()).cast(_EDGE)
    high = (F.col("ref_price") * _high()).cast(_EDGE)
    left = priced.select(
        "auction_id",
        "vehicle_type",
        "lot_id",
        low.alias("low"),
        high.alias("high"),
        F.explode(F.sequence(_band_bucket(low), _band_bucket(high))).alias("bucket"),
    )
    right = priced.select(
        "auction_id",
        "vehicle_type",
        F.col("lot_id").alias("other_lot_id"),
        F.col("ref_price").cast(_EDGE).alias("other_price"),
        _band_bucket(F.col("ref_price")).alias("bucket"),
    )
    pairs = left.join(right, ["auction_id", "vehicle_type", "bucket"], "inner").filter(
        F.col("other_price").between(F.col("low"), F.col("high"))
    )
    return pairs.select("auction_id", "lot_id", "other_lot_id")


def band_count_by_price(lots: DataFrame) -> DataFrame:
    """For each auction, vehicle type and distinct price, the number of lots priced inside its band.

    The distinct prices, with their multiplicity, are merged in one sorted
    stream with the lower and upper band edges of every price.  A running total
    of multiplicities read at the upper edge, minus the one read at the lower
    edge, is the band count.  Lower edges sort before equal prices and upper
    edges after them, which makes both edges inclusive.
    """
    priced = _priced(lots)
    prices = priced.groupBy("auction_id", "vehicle_type", "ref_price").agg(F.count(F.lit(1)).alias("w"))
    stream = prices.select(
        "auction_id",
        "vehicle_type",
        F.col("ref_price").alias("price"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("kind"), (F.col("ref_price") * _low()).cast(_EDGE).alias("v"), F.lit(0).cast("bigint").alias("w")),
                F.struct(F.lit(1).alias("kind"), F.col("ref_price").cast(_EDGE).alias("v"), F.col("w").cast("bigint").alias("w")),
                F.struct(F.lit(2).alias("kind"), (F.col("ref_price") * _high()).cast(_EDGE).alias("v"), F.lit(0).cast("bigint").alias("w")),
            )
        ).alias("m"),
    ).select("auction_id", "vehicle_type", "price", "m.kind", "m.v", "m.w")
    summed = running_total(stream, ["auction_id", "vehicle_type"], ["v", "kind"], "w", "cum")
    edges = summed.filter(F.col("kind") != 1)
    return edges.groupBy("auction_id", "vehicle_type", "price").agg(
        (
            F.sum(F.when(F.col("kind") == 2, F.col("cum")).otherwise(F.lit(0)))
            - F.sum(F.when(F.col("kind") == 0, F.col("cum")).otherwise(F.lit(0)))
        ).alias("band_count")
    )


def price_band_count(lots: DataFrame) -> DataFrame:
    """Per auction and non-null plate, the band pairs of that plate's lots, summed over its lots."""
    per_price = band_count_by_price(lots).withColumnRenamed("price", "ref_price")
    priced = _priced(lots).filter(F.col("plate").isNotNull()).select("auction_id", "vehicle_type", "ref_price", "plate")
    return (
        priced.join(per_price, ["auction_id", "vehicle_type", "ref_price"], "inner")
        .groupBy("auction_id", "plate")
        .agg(F.sum("band_count").cast("bigint").alias("n"))
    )


def shared_plate_lots(lots: DataFrame) -> DataFrame:
    """Auction and plate combinations with two or more distinct lots."""
    return (
        lots.filter(F.col("plate").isNotNull())
        .groupBy("auction_id", "plate")
        .agg(F.countDistinct("lot_id").alias("n_lots"))
        .filter(F.col("n_lots") >= 2)
    )
