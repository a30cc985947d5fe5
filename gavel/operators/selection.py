"""Row selection and attribute joins for lots and auctions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel import config
from gavel.functions import color_family, upper_type, zero_default
from gavel.operators.sizing import checked_broadcast, checked_broadcasts, per_auction_broadcast
from gavel.sources.schemas import LOOKUPS


def distinct_lots(lots: DataFrame) -> DataFrame:
    """One row per lot id.

    Stored repeats of a lot are verbatim copies, so dropping equal rows is the
    same as keeping one row per lot id, and runs as a hash aggregation.
    """
    return lots.distinct()


def lot_attributes(
    lots: DataFrame, with_label: bool = True, keep_codes: bool = False, extra: Iterable[str] = ()
) -> DataFrame:
    """Structural attributes of each lot, renamed and cleaned for the feature tables.

    The vehicle type is the upper-cased family, the colour its family, and
    missing fines (and bids, for training) become 0.  ``extra`` columns are
    carried along unchanged.
    """
    cols = [
        "lot_id",
        "auction_id",
        "plate",
        upper_type("family").alias("vehicle_type"),
        "brand",
        "model",
        "model_year",
        "mileage",
        "min_price",
        zero_default("fines").cast("double").alias("fines"),
        "ref_price",
        color_family("color").alias("color"),
        "business_unit",
        "status",
    ]
    if keep_codes:
        cols += [code for _, code, _ in LOOKUPS]
    cols += list(extra)
    if with_label:
        cols.append(zero_default("bids").cast("bigint").alias("bids"))
    return lots.select(*cols)


def confirmed_lots(lots: DataFrame, status: str = config.CONFIRMED_STATUS) -> DataFrame:
    """Lots with a recorded mileage whose status is exactly ``status`` (case and spaces count)."""
    return lots.filter(confirmed_condition(status))


def confirmed_condition(status: str = config.CONFIRMED_STATUS) -> Column:
    return F.col("mileage").isNotNull() & (F.col("status") == F.lit(status))


def real_auctions(
    auctions: DataFrame,
    auction_type: int = config.REGULAR_AUCTION_TYPE,
    banned_words: Iterable[str] = config.BANNED_AUCTION_WORDS,
) -> DataFrame:
    """Regular auctions whose upper-cased name contains none of the banned words; null names drop."""
    cond = (F.col("auction_type") == F.lit(auction_type)) & F.col("auction_name").isNotNull()
    for word in banned_words:
        cond = cond & ~F.upper("auction_name").contains(word)
    return auctions.filter(cond)


def auction_date_range(auctions: DataFrame, as_of: dt.date, start: dt.date = config.TRAINING_START_DATE) -> DataFrame:
    """Auctions held from ``start`` to ``as_of``, both inclusive; a null date drops."""
    return auctions.filter(F.col("auction_date").between(F.lit(start), F.lit(as_of)))


def training_id_condition(
    before_id: int = config.DEFAULT_BEFORE_ID,
    min_id: int = config.MIN_TRAINING_AUCTION_ID,
    excluded: Iterable[int] = config.EXCLUDED_AUCTION_IDS,
):
    """Predicate ``min_id <= auction_id < before_id`` and not excluded, as literals for pushdown."""
    return (
        (F.col("auction_id") >= F.lit(min_id))
        & (F.col("auction_id") < F.lit(before_id))
        & ~F.col("auction_id").isin(list(excluded))
    )


def training_auction_range(df: DataFrame, before_id: int = config.DEFAULT_BEFORE_ID, **kw) -> DataFrame:
    """Rows whose auction id lies in the training range."""
    return df.filter(training_id_condition(before_id, **kw))


def eligible_auctions(auctions: DataFrame, before_id: int, as_of: dt.date) -> DataFrame:
    """Auctions a model may learn from: real, dated in range and with an id in range."""
    return training_auction_range(auction_date_range(real_auctions(auctions), as_of), before_id)


def select_auction(df: DataFrame, auction_ids: Iterable[int]) -> DataFrame:
    """Rows of the given auctions; the literal list reaches the scan as a pushed filter."""
    return df.filter(F.col("auction_id").isin([int(a) for a in auction_ids]))


def eligible_training_lots(lots: DataFrame, auctions: DataFrame, before_id: int, as_of: dt.date) -> DataFrame:
    """Distinct confirmed lots with mileage in eligible auctions, with the auction date."""
    chosen = eligible_auctions(auctions, before_id, as_of).select("auction_id", "auction_date")
    ranged = training_auction_range(confirmed_lots(lots), before_id)
    return distinct_lots(ranged).join(checked_broadcast(chosen), "auction_id", "inner")


def excluded_lots(lots: DataFrame, auctions: DataFrame, before_id: int, as_of: dt.date) -> DataFrame:
    """Every lot that no model may learn from, with one row per reason.

    Reasons: ``status`` and ``mileage`` for the lot itself, ``auction_id`` for an
    auction outside the training range, ``auction_unknown``, and for known auctions
    ``auction_kind`` and ``auction_date``.  Together with the eligible lots these
    are all lots, and no lot is in both.
    """
    real = real_auctions(auctions).select("auction_id", F.lit(True).alias("_real"))
    dated = auction_date_range(auctions, as_of).select("auction_id", F.lit(True).alias("_dated"))
    known = auctions.select("auction_id", F.lit(True).alias("_known")).join(real, "auction_id", "left").join(dated, "auction_id", "left")
    rows = lots.select("lot_id", "auction_id", "status", "mileage").distinct().join(known, "auction_id", "left")
    reasons = {
        "status": ~F.col("status").eqNullSafe(config.CONFIRMED_STATUS),
        "mileage": F.col("mileage").isNull(),
        "auction_id": ~training_id_condition(before_id),
        "auction_unknown": F.col("_known").isNull(),
        "auction_kind": F.col("_known").isNotNull() & F.col("_real").isNull(),
        "auction_date": F.col("_known").isNotNull() & F.col("_dated").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(reason)) for reason, applies in reasons.items()]))
    return rows.select("lot_id", "auction_id", F.explode(found).alias("reason"))


def join_training_auctions(lots: DataFrame, auctions: DataFrame) -> DataFrame:
    """Lots with their auction's attributes; lots of unknown auctions drop."""
    return lots.join(checked_broadcast(auctions), "auction_id", "inner")


def join_scoring_auction(lots: DataFrame, auctions: DataFrame) -> DataFrame:
    """Lots with their auction's attributes; a lot of an unknown auction keeps nulls."""
    return lots.join(checked_broadcast(auctions), "auction_id", "left")


def lookup_dimensions(lots: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Decode the four code columns into descriptions; a null or unknown code gives null.

    Each lookup holds one row per code and is broadcast after a size check.
    """
    dims = checked_broadcasts({table: lookups[table].select(code, description) for table, code, description in LOOKUPS})
    out = lots
    for table, code, _ in LOOKUPS:
        out = out.join(dims[table], code, "left")
    return out


def auctions_selected_counts(tables: dict[str, DataFrame], auction_ids: Iterable[int]) -> DataFrame:
    """Stored rows per source table and chosen auction, 0 where there are none."""
    ids = [int(a) for a in auction_ids]
    spark = next(iter(tables.values())).sparkSession
    grid = spark.createDataFrame([(name, a) for name in tables for a in ids], "source string, auction_id int")
    counts = None
    for name, df in tables.items():
        part = select_auction(df, ids).groupBy("auction_id").agg(F.count(F.lit(1)).alias("rows"))
        part = part.withColumn("source", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    return (
        grid.join(per_auction_broadcast(counts), ["source", "auction_id"], "left")
        .select("source", "auction_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )
