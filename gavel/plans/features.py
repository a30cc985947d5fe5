"""The feature tables: one wide row per lot, as known on a cutoff day before the close.

Training and scoring share one builder.  Training keeps confirmed lots of real,
dated past auctions in the id range and adds the label; scoring keeps the
confirmed lots of chosen auctions, whatever the auction.  Competition measures
count the lots that enter the table, within each auction.

Shuffles: one to drop repeated lot rows, one small partial aggregate per
competition measure, one aggregation of counters and projections per listing,
and the join of lots to listings on (auction_id, plate).  Per-auction results
and lookups are broadcast; everything else is a shuffle join that adaptive
execution may turn into a broadcast or split when skewed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel import config
from gavel.functions import blank_to_null, vehicle_age
from gavel.operators import competition as comp
from gavel.operators.engagement import attach_listing_features
from gavel.operators.selection import (
    confirmed_lots,
    distinct_lots,
    eligible_auctions,
    lot_attributes,
    lookup_dimensions,
    select_auction,
    training_auction_range,
)
from gavel.operators.sizing import checked_broadcast
from gavel.session import stored
from gavel.sources.readers import AuctionTables
from gavel.sources.sinks import write_by_auction

FEATURE_COLUMNS = [
    "auction_id",
    "plate",
    "lot_id",
    "vehicle_type",
    "brand",
    "model",
    "fuel",
    "color",
    "displacement",
    "drivetrain",
    "business_unit",
    "transmission",
    "model_year",
    "mileage",
    "min_price",
    "fines",
    "ref_price",
    "similar_lots",
    "brand_hhi",
    "price_band_count",
    "lots_in_auction",
    "vehicle_age",
    "projection",
    "counters",
]
LOOKUP_TABLES = ("fuels", "displacements", "drivetrains", "transmissions")


def training_base(
    tables: AuctionTables, before_id: int, as_of: dt.date, only_auctions: Iterable[int] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Eligible lots with their auction date, and the counters and projections of those auctions.

    The id range (and ``only_auctions``, when given) is applied as literal
    predicates so it reaches every scan; the remaining auction filters arrive
    as a broadcast semi-join.
    """

    def ranged(df: DataFrame) -> DataFrame:
        df = training_auction_range(df, before_id)
        return df if only_auctions is None else select_auction(df, only_auctions)

    chosen = checked_broadcast(ranged(eligible_auctions(tables.auctions, before_id, as_of)).select("auction_id", "auction_date"))
    lots = distinct_lots(confirmed_lots(ranged(tables.lots))).join(chosen, "auction_id", "inner")
    ids = chosen.select("auction_id")
    kpi = ranged(tables.kpi_daily).join(ids, "auction_id", "left_semi")
    proj = ranged(tables.projections).join(ids, "auction_id", "left_semi")
    return lots, kpi, proj


def scoring_base(tables: AuctionTables, auction_ids: Iterable[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Confirmed lots of the chosen auctions, with the date when the auction is known.

    No auction name, type, date or id filter applies, and counters and
    projections are read only for the chosen auctions.
    """
    ids = sorted({int(a) for a in auction_ids})
    if not ids:
        raise ValueError("at least one auction id is needed")
    dates = checked_broadcast(select_auction(tables.auctions, ids).select("auction_id", "auction_date"))
    lots = distinct_lots(confirmed_lots(select_auction(tables.lots, ids))).join(dates, "auction_id", "left")
    return lots, select_auction(tables.kpi_daily, ids), select_auction(tables.projections, ids)


def lot_rows(tables: AuctionTables, lots: DataFrame, with_label: bool) -> DataFrame:
    """Attributes, age and decoded lookups of the lots that enter a feature table.

    They are stored, since every competition measure, the final join and the
    encoding read these rows, each other columns.
    """
    aged = lots.withColumn("vehicle_age", vehicle_age("auction_date", "model_year"))
    attrs = lot_attributes(aged, with_label=with_label, keep_codes=True, extra=["vehicle_age"])
    return stored(lookup_dimensions(attrs, {name: tables.table(name) for name in LOOKUP_TABLES}), "lots")


def training_lots(tables: AuctionTables, before_id: int = config.DEFAULT_BEFORE_ID, as_of: dt.date | None = None) -> DataFrame:
    """The stored rows of the lots that a training table holds, without what the auction adds."""
    return lot_rows(tables, training_base(tables, before_id, as_of or dt.date.today())[0], True)


def feature_frame(attrs: DataFrame, kpi: DataFrame, proj: DataFrame, cutoff_days: list[int], first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Stored lot rows joined with every feature, counters still as columns.

    With several cutoffs the snapshot columns are suffixed ``@<cutoff>`` and
    the series runs up to the latest cutoff.
    """
    wide = attach_listing_features(comp.competition(attrs), kpi, proj, cutoff_days, comp.price_band_count(attrs), first_day)
    return wide.withColumn("projection", F.coalesce("projection", F.lit(0.0)))


def _counter_map(cutoff_day: int, first_day: int, suffix: str = "") -> Column:
    """The counters that a cutoff may see, by name; ``suffix`` marks its snapshot columns."""
    snap = set(config.SNAPSHOT_ORDER)
    keys = config.counter_keys(cutoff_day, first_day)
    return F.create_map(*[x for k in keys for x in (F.lit(k), F.col(f"`{k}{suffix}`" if k in snap else k))])


def _finish(wide: DataFrame, counters: Column, with_label: bool) -> DataFrame:
    return blank_to_null(wide.select(*FEATURE_COLUMNS[:-1], counters.alias("counters"), *(["bids"] if with_label else [])))


def features_and_lots(
    tables: AuctionTables,
    cutoff_day: int = config.DEFAULT_CUTOFF_DAY,
    *,
    training: bool,
    before_id: int = config.DEFAULT_BEFORE_ID,
    as_of: dt.date | None = None,
    auction_ids: Iterable[int] | None = None,
    first_day: int = config.FIRST_SERIES_DAY,
    only_auctions: Iterable[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The training (labelled) or scoring feature table at one cutoff day, and the lot rows it is built on.

    ``only_auctions`` restricts a training table to some of the eligible
    auctions; their rows equal those of the full table.
    """
    config.check_cutoff(cutoff_day, first_day)
    if training:
        lots, kpi, proj = training_base(tables, before_id, as_of or dt.date.today(), only_auctions)
    else:
        lots, kpi, proj = scoring_base(tables, auction_ids if auction_ids is not None else ())
    attrs = lot_rows(tables, lots, training)
    wide = feature_frame(attrs, kpi, proj, [cutoff_day], first_day)
    return _finish(wide, _counter_map(cutoff_day, first_day), training), attrs


def build_features(tables: AuctionTables, cutoff_day: int = config.DEFAULT_CUTOFF_DAY, **options) -> DataFrame:
    """The feature table of ``features_and_lots`` alone."""
    return features_and_lots(tables, cutoff_day, **options)[0]


def training_features(
    tables: AuctionTables,
    cutoff_day: int = config.DEFAULT_CUTOFF_DAY,
    before_id: int = config.DEFAULT_BEFORE_ID,
    as_of: dt.date | None = None,
    first_day: int = config.FIRST_SERIES_DAY,
) -> DataFrame:
    """Labelled features of every eligible past lot; ``as_of`` defaults to today."""
    return build_features(tables, cutoff_day, training=True, before_id=before_id, as_of=as_of, first_day=first_day)


def scoring_features(
    tables: AuctionTables,
    auction_ids: Iterable[int],
    cutoff_day: int = config.DEFAULT_CUTOFF_DAY,
    first_day: int = config.FIRST_SERIES_DAY,
) -> DataFrame:
    """Unlabelled features of the confirmed lots of the chosen auctions."""
    return build_features(tables, cutoff_day, training=False, auction_ids=auction_ids, first_day=first_day)


def training_features_by_cutoff(
    tables: AuctionTables,
    cutoff_days: Iterable[int] = (-2, -3, -4),
    before_id: int = config.DEFAULT_BEFORE_ID,
    as_of: dt.date | None = None,
    first_day: int = config.FIRST_SERIES_DAY,
) -> DataFrame:
    """Training features at several cutoffs from one pass over the inputs, with a ``cutoff_day`` column.

    Counters are aggregated once for all cutoffs; each cutoff's rows carry only
    the counter keys that cutoff may see.
    """
    days = sorted({int(c) for c in cutoff_days}, reverse=True)
    for c in days:
        config.check_cutoff(c, first_day)
    lots, kpi, proj = training_base(tables, before_id, as_of or dt.date.today())
    wide = feature_frame(lot_rows(tables, lots, True), kpi, proj, days, first_day)
    views = [
        F.struct(F.lit(c).alias("cutoff_day"), _counter_map(c, first_day, f"@{c}" if len(days) > 1 else "").alias("counters")) for c in days
    ]
    # Exploding one array reads the joined rows once; a union would rerun the plan per cutoff.
    rows = wide.select(*FEATURE_COLUMNS[:-1], "bids", F.explode(F.array(*views)).alias("_view"))
    return blank_to_null(rows.select(*FEATURE_COLUMNS[:-1], "_view.counters", "bids", "_view.cutoff_day"))


def reported_columns(cutoff_day: int, with_label: bool, first_day: int = config.FIRST_SERIES_DAY) -> int:
    """Width of a feature table with its counters spread into columns."""
    return len(FEATURE_COLUMNS) - 1 + len(config.counter_keys(cutoff_day, first_day)) + (1 if with_label else 0)


def store_features(df: DataFrame, path: str, cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Store a feature table partitioned by auction, replacing only the auctions it holds, and read it back.

    Only the values of the counters go through the shuffle of the write; their
    names, the same in every row, are put back behind it.
    """
    names = F.array(*[F.lit(k) for k in config.counter_keys(cutoff_day, first_day)])
    values = df.withColumn("counters", F.map_values("counters"))
    write_by_auction(values, path, finish=lambda spread: spread.withColumn("counters", F.map_from_arrays(names, "counters")))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
