"""Vehicles that come back: what happened to a plate in earlier auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.text import is_blank


def relisted_vehicles(lots: DataFrame) -> DataFrame:
    """Per lot whose plate was auctioned on an earlier date, how often that was and how it went the last time.

    ``lots`` are distinct and carry their auction's date; lots without a plate are no known
    vehicle.  ``last_bids`` is the largest number of bids and ``last_min_price`` the smallest
    minimum price among the vehicle's lots of the last date.

    Lots are reduced to one row per vehicle and date first, so the history of a
    vehicle is never longer than the list of auction dates.
    """
    vehicles = lots.filter(~is_blank("plate"))
    dates = vehicles.groupBy("plate", "auction_date").agg(
        F.countDistinct("auction_id").alias("auctions"),
        F.max(F.coalesce("bids", F.lit(0))).alias("bids"),
        F.min("min_price").alias("min_price"),
    )
    by_date = Window.partitionBy("plate").orderBy("auction_date")
    history = dates.select(
        "plate",
        "auction_date",
        F.sum("auctions").over(by_date.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_auctions"),
        F.lag("auction_date").over(by_date).alias("last_date"),
        F.lag("bids").over(by_date).alias("last_bids"),
        F.lag("min_price").over(by_date).alias("last_min_price"),
    ).filter(F.col("last_date").isNotNull())
    return vehicles.select("lot_id", "auction_id", "plate", "auction_date").join(history, ["plate", "auction_date"]).select(
        "lot_id", "auction_id", "plate", "earlier_auctions", "last_date", "last_bids", "last_min_price"
    )
