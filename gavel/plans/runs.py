"""Standard runs over a folder of input tables, one function per report.

Each function takes a session and the folder holding the input tables
(``<name>.parquet`` per table) and returns a lazy DataFrame.  The parameters
are the ones the team reports on: cutoff day -2, training auctions up to id
9999 with an as-of date of 2026-03-31, and auction 1432 as the one scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import config
from gavel.functions import (
    blank_to_null as _blank_to_null,
    color_family as _color_family,
    normalize_category,
    to_nullable_long,
    upper_type as _upper_type,
    vehicle_age as _vehicle_age,
    zero_default,
)
from gavel.ml import drift
from gavel.ml.encoding import coerce_numerics
from gavel.operators import competition as comp
from gavel.operators import engagement as eng
from gavel.operators import forecasts as fc
from gavel.operators import projections as pj
from gavel.operators import quality
from gavel.operators import selection as sel
from gavel.operators import vehicles
from gavel.plans import features as fe
from gavel.session import apply_job_settings, stored, work_path
from gavel.sources.readers import AuctionTables

CUTOFF_DAY = config.DEFAULT_CUTOFF_DAY
BEFORE_ID = config.DEFAULT_BEFORE_ID
AS_OF = dt.date(2026, 3, 31)
SCORED_AUCTION = 1432
MODEL_BEFORE_ID = 1432
SELECTED_AUCTIONS = (1432, 1433)


def _tables(spark: SparkSession, base: str) -> AuctionTables:
    apply_job_settings(spark)
    return AuctionTables(spark, base)


def _eligible(t: AuctionTables) -> DataFrame:
    return sel.eligible_training_lots(t.lots, t.auctions, BEFORE_ID, AS_OF)


def _eligible_typed(t: AuctionTables) -> DataFrame:
    return _eligible(t).withColumn("vehicle_type", _upper_type("family"))


# Sources and selection


def read_source(spark: SparkSession, base: str) -> DataFrame:
    """Every stored lots row, with the declared types and nothing changed."""
    return _tables(spark, base).lots


def lot_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Renamed and cleaned lot attributes, label included."""
    return sel.lot_attributes(sel.distinct_lots(_tables(spark, base).lots), with_label=True)


def confirmed_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots with mileage and status exactly CONFIRMADO."""
    lots = sel.confirmed_lots(sel.distinct_lots(_tables(spark, base).lots))
    return lots.select("lot_id", "auction_id", "plate", "mileage", "status")


def real_auctions(spark: SparkSession, base: str) -> DataFrame:
    """Regular auctions that are neither dummy nor test auctions."""
    return sel.real_auctions(_tables(spark, base).auctions)


def auction_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Auctions from 2022-01-01 to the as-of date."""
    return sel.auction_date_range(_tables(spark, base).auctions, AS_OF)


def training_auction_range(spark: SparkSession, base: str) -> DataFrame:
    """Auctions in the training id range below the scored auction."""
    return sel.training_auction_range(_tables(spark, base).auctions, MODEL_BEFORE_ID)


def eligible_training_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots a model may learn from, with their auction date."""
    return _eligible(_tables(spark, base)).select("lot_id", "auction_id", "plate", "auction_date")


def excluded_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots kept out of training, with each reason."""
    t = _tables(spark, base)
    return sel.excluded_lots(t.lots, t.auctions, BEFORE_ID, AS_OF)


def select_auction(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows each source contributes to the selected auctions."""
    t = _tables(spark, base)
    return sel.auctions_selected_counts(
        {"lots": t.lots, "kpi_daily": t.kpi_daily, "projections": t.projections}, SELECTED_AUCTIONS
    )


def join_training_auctions(spark: SparkSession, base: str) -> DataFrame:
    """Lots with their auction's attributes, unknown auctions dropped."""
    t = _tables(spark, base)
    lots = t.lots.select("lot_id", "auction_id").distinct()
    return sel.join_training_auctions(lots, t.auctions).select(
        "lot_id", "auction_id", "auction_name", "auction_type", "auction_date"
    )


def join_scoring_auction(spark: SparkSession, base: str) -> DataFrame:
    """Lots with their auction's attributes, unknown auctions kept with nulls."""
    t = _tables(spark, base)
    lots = t.lots.select("lot_id", "auction_id").distinct()
    return sel.join_scoring_auction(lots, t.auctions).select(
        "lot_id", "auction_id", "auction_name", "auction_type", "auction_date"
    )


def lookup_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions of each lot's four codes."""
    t = _tables(spark, base)
    lots = t.lots.select("lot_id", "fuel_id", "displacement_id", "drivetrain_id", "transmission_id").distinct()
    dims = {name: t.table(name) for name in fe.LOOKUP_TABLES}
    return sel.lookup_dimensions(lots, dims).select("lot_id", "fuel", "displacement", "drivetrain", "transmission")


# Scalar cleaning


def upper_type(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle type from the family."""
    lots = sel.distinct_lots(_tables(spark, base).lots)
    return lots.select("lot_id", "family", _upper_type("family").alias("vehicle_type"))


def color_family(spark: SparkSession, base: str) -> DataFrame:
    """Colour family of each lot."""
    lots = sel.distinct_lots(_tables(spark, base).lots)
    return lots.select("lot_id", "color", _color_family("color").alias("color_family"))


def zero_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Fines and bids with missing values as 0."""
    lots = sel.distinct_lots(_tables(spark, base).lots)
    return lots.select(
        "lot_id", zero_default("fines").cast("double").alias("fines"), zero_default("bids").cast("bigint").alias("bids")
    )


def vehicle_age(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle age at the auction."""
    t = _tables(spark, base)
    lots = sel.join_scoring_auction(sel.distinct_lots(t.lots), t.auctions.select("auction_id", "auction_date"))
    return lots.select("lot_id", "auction_id", "model_year", _vehicle_age("auction_date", "model_year").alias("vehicle_age"))


def blank_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Lot text columns with blank values as nulls."""
    lots = sel.distinct_lots(_tables(spark, base).lots)
    cols = ["lot_id", "plate", "family", "brand", "model", "model_year", "color", "business_unit", "status"]
    return _blank_to_null(lots.select(*cols))


def cast_output_types(spark: SparkSession, base: str) -> DataFrame:
    """Integer output columns as nullable 64-bit integers."""
    lots = sel.distinct_lots(_tables(spark, base).lots)
    types = {f.name: f.dataType for f in lots.schema.fields}
    return lots.select(
        "lot_id",
        to_nullable_long("auction_id", types["auction_id"]).alias("auction_id"),
        "plate",
        "brand",
        to_nullable_long("model_year", types["model_year"]).alias("model_year"),
        to_nullable_long("mileage", types["mileage"]).alias("mileage"),
    )


# Competition


def brand_counts(spark: SparkSession, base: str) -> DataFrame:
    """Eligible lots per auction and brand."""
    return comp.brand_counts(_eligible(_tables(spark, base))).select(
        "auction_id", "brand", F.col("n").cast("bigint").alias("n")
    )


def brand_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each brand in its auction."""
    return comp.brand_share(comp.brand_counts(_eligible(_tables(spark, base)))).select(
        "auction_id", "brand", F.col("n").cast("bigint").alias("n"), "share"
    )


def brand_hhi(spark: SparkSession, base: str) -> DataFrame:
    """Brand concentration per auction."""
    return comp.brand_hhi(comp.brand_counts(_eligible(_tables(spark, base))))


def similar_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots of the same brand and model per eligible lot."""
    return comp.similar_lots(_eligible(_tables(spark, base))).select(
        "lot_id", "auction_id", F.col("similar_lots").cast("bigint").alias("similar_lots")
    )


def lots_in_auction(spark: SparkSession, base: str) -> DataFrame:
    """Eligible lots of the auction per eligible lot."""
    return comp.lots_in_auction(_eligible(_tables(spark, base))).select(
        "lot_id", "auction_id", F.col("lots_in_auction").cast("bigint").alias("lots_in_auction")
    )


def attach_auction_features(spark: SparkSession, base: str) -> DataFrame:
    """Brand concentration of each eligible lot's auction."""
    return comp.attach_brand_hhi(_eligible(_tables(spark, base))).select("lot_id", "auction_id", "brand_hhi")


def price_band_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of similarly priced eligible lots."""
    return comp.price_band_pairs(_eligible_typed(_tables(spark, base)))


def price_band_count(spark: SparkSession, base: str) -> DataFrame:
    """Similarly priced lots per auction and plate."""
    return comp.price_band_count(_eligible_typed(_tables(spark, base)))


def competition_features(spark: SparkSession, base: str) -> DataFrame:
    """Similar lots, lots in the auction, brand concentration and price band of each eligible lot.

    The price band belongs to the plate: a lot without a price has the count of
    the priced lots with its plate.
    """
    lots = stored(_eligible_typed(_tables(spark, base)), "lots")
    bands = comp.price_band_count(lots).withColumnRenamed("n", "_band")
    out = comp.competition(lots).join(bands, ["auction_id", "plate"], "left")
    return out.select(
        "lot_id",
        "auction_id",
        F.col("similar_lots").cast("bigint").alias("similar_lots"),
        F.col("lots_in_auction").cast("bigint").alias("lots_in_auction"),
        "brand_hhi",
        F.col("_band").cast("bigint").alias("price_band_count"),
    )


def shared_plate_lots(spark: SparkSession, base: str) -> DataFrame:
    """Auction and plate combinations with several eligible lots."""
    return comp.shared_plate_lots(_eligible(_tables(spark, base))).select(
        "auction_id", "plate", F.col("n_lots").cast("bigint").alias("n_lots")
    )


# Engagement


def kpi_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Counters on the cutoff day per listing."""
    return eng.kpi_snapshot(_tables(spark, base).kpi_daily, CUTOFF_DAY)


def kpi_history(spark: SparkSession, base: str) -> DataFrame:
    """Counter rows of the series days."""
    return eng.kpi_history(_tables(spark, base).kpi_daily, CUTOFF_DAY)


def kpi_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Day-by-day counter series per listing, as a map."""
    return eng.kpi_pivot(_tables(spark, base).kpi_daily, CUTOFF_DAY)


def max_projection(spark: SparkSession, base: str) -> DataFrame:
    """Largest projection per auction and plate."""
    return eng.max_projection(_tables(spark, base).projections)


def attach_lot_features(spark: SparkSession, base: str) -> DataFrame:
    """Band count, cutoff-day counters and projection of each eligible lot."""
    t = _tables(spark, base)
    lots = stored(_eligible_typed(t), "lots")
    ids = lots.select("lot_id", "auction_id", "plate")
    out = eng.attach_listing_features(ids, t.kpi_daily, t.projections, [CUTOFF_DAY], comp.price_band_count(lots))
    return out.select(
        "lot_id",
        "auction_id",
        "plate",
        F.col("price_band_count").cast("bigint").alias("price_band_count"),
        *config.SNAPSHOT_ORDER,
        F.coalesce("projection", F.lit(0.0)).alias("projection"),
    )


def missing_snapshot_lots(spark: SparkSession, base: str) -> DataFrame:
    """Eligible lots with no counter row on the cutoff day."""
    t = _tables(spark, base)
    return quality.missing_snapshot_lots(_eligible(t), t.kpi_daily, CUTOFF_DAY)


def referential_check(spark: SparkSession, base: str) -> DataFrame:
    """Broken references between the inputs."""

    t = _tables(spark, base)
    dims = {name: t.table(name) for name in fe.LOOKUP_TABLES}
    report = quality.referential_check(t.lots, t.auctions, dims, t.kpi_daily, t.projections)
    path = quality.write_validation_report(report, work_path(spark, "validation", fresh=True))
    return spark.read.parquet(path).select("check", "rows")


# Feature tables


def _training(spark: SparkSession, base: str, before_id: int = BEFORE_ID) -> DataFrame:
    return fe.training_features(_tables(spark, base), CUTOFF_DAY, before_id, AS_OF)


def _scoring(spark: SparkSession, base: str) -> DataFrame:
    return fe.scoring_features(_tables(spark, base), [SCORED_AUCTION], CUTOFF_DAY)


def training_features(spark: SparkSession, base: str) -> DataFrame:
    """Labelled feature table of every eligible past lot, as stored."""
    return fe.store_features(_training(spark, base), work_path(spark, "training_features", fresh=True), CUTOFF_DAY)


def scoring_features(spark: SparkSession, base: str) -> DataFrame:
    """Unlabelled feature table of the scored auction, as stored."""
    return fe.store_features(_scoring(spark, base), work_path(spark, "scoring_features", fresh=True), CUTOFF_DAY)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features of the scored auction beside those of the auctions before it."""
    return drift.feature_drift(_training(spark, base, MODEL_BEFORE_ID), _scoring(spark, base), CUTOFF_DAY)


def training_features_by_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Training feature tables at cutoffs -2, -3 and -4, from one pass."""
    return fe.training_features_by_cutoff(_tables(spark, base), (-2, -3, -4), BEFORE_ID, AS_OF)


def order_by_auction(spark: SparkSession, base: str) -> DataFrame:
    """Training feature rows sorted by auction; the lot splits a large auction over several ranges."""
    return _training(spark, base).orderBy("auction_id", "lot_id")


def dataset_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and reported columns of the training and scoring tables."""
    t = _tables(spark, base)
    # Each lot has one row in its feature table, so the lots entering it are its rows.
    train = fe.training_base(t, BEFORE_ID, AS_OF)[0]
    score = fe.scoring_base(t, [SCORED_AUCTION])[0]
    rows = [
        train.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("training_features").alias("dataset"), "rows", F.lit(fe.reported_columns(CUTOFF_DAY, True)).alias("columns")
        ),
        score.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("scoring_features").alias("dataset"), "rows", F.lit(fe.reported_columns(CUTOFF_DAY, False)).alias("columns")
        ),
    ]
    return rows[0].unionByName(rows[1]).select("dataset", F.col("rows").cast("bigint"), F.col("columns").cast("int"))


def label_snapshot_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of final bids with cutoff-day cumulative bids."""
    df = _training(spark, base).select(
        F.coalesce(F.col("counters")["cum_bids"], F.lit(0)).cast("double").alias("x"),
        F.coalesce("bids", F.lit(0)).cast("double").alias("y"),
    )
    return quality.pearson(df, "x", "y")


def normalize_categories(spark: SparkSession, base: str) -> DataFrame:
    """The nine categoricals of the training table, trimmed, blanks as OTRO."""
    df = fe.training_lots(_tables(spark, base), BEFORE_ID, AS_OF)
    return df.select("lot_id", *[normalize_category(c).alias(c) for c in config.CATEGORICALS])


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features, counters and label of the training table as doubles."""
    return coerce_numerics(_training(spark, base), CUTOFF_DAY)


# Forecast log


def dedupe_predictions(spark: SparkSession, base: str) -> DataFrame:
    """One published forecast per key, the largest kept."""
    return fc.dedupe_predictions(_tables(spark, base).bid_forecasts)


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows the key de-duplication removes from the forecast log."""
    return fc.duplicate_count(_tables(spark, base).bid_forecasts)


def prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Forecast statistics per cutoff day."""
    return fc.prediction_summary(_tables(spark, base).bid_forecasts)


def auction_forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Forecast total, share of lots below one bid and actual total of every scored auction."""
    t = _tables(spark, base)
    return fc.auction_forecast_summary(t.bid_forecasts, t.lots, t.auctions, AS_OF)


def forecast_vs_projection(spark: SparkSession, base: str) -> DataFrame:
    """Errors of current forecasts and of external projections on the same lots, per cutoff."""
    t = _tables(spark, base)
    return fc.forecast_vs_projection(fc.latest_forecasts(t.bid_forecasts), t.lots, eng.max_projection(t.projections))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Current forecasts against final bids, per auction and cutoff."""
    t = _tables(spark, base)
    return fc.forecast_accuracy(fc.latest_forecasts(t.bid_forecasts), t.lots)


# Stored current tables


def kpi_latest_delivery(spark: SparkSession, base: str) -> DataFrame:
    """The current counter table after upserting every delivery, then the same deliveries again."""
    from gavel.plans.refresh import refresh_current_counters

    path = work_path(spark, "current_counters", fresh=True)
    deliveries = _tables(spark, base).kpi_daily
    refresh_current_counters(spark, path, deliveries)
    return refresh_current_counters(spark, path, deliveries).read()


def merge_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The current forecast table after upserting the published runs, older runs last, then again."""
    from gavel.plans.refresh import merge_forecasts as merge

    path = work_path(spark, "current_forecasts", fresh=True)
    log = _tables(spark, base).bid_forecasts
    cut = log.agg(F.percentile_approx("published_at", 0.5).alias("m")).collect()[0]["m"]
    newer = log.filter(F.col("published_at") > F.lit(cut))
    older = log.filter(F.col("published_at") <= F.lit(cut))
    merge(spark, path, newer)
    merge(spark, path, older)
    return merge(spark, path, log).read()


def feature_table_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The training feature table kept up to date run by run: yearly runs, then quarterly, then a rerun."""
    from gavel.plans.refresh import FeatureTableRefresh, run_refresh

    refresh = FeatureTableRefresh(_tables(spark, base), work_path(spark, "feature_refresh", fresh=True), CUTOFF_DAY, BEFORE_ID)
    dates = [dt.date(2022, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 12, 31), AS_OF]
    run_refresh(refresh, dates)
    run_refresh(refresh, [AS_OF])
    return refresh.read().select(*fe.FEATURE_COLUMNS, "bids")


def listing_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily growth of each counter per listing, from day -15 to the cutoff day."""
    return eng.listing_activity(_tables(spark, base).kpi_daily, CUTOFF_DAY)


def engagement_curve(spark: SparkSession, base: str) -> DataFrame:
    """Counters of each auction, summed over its listings, day by day towards the close."""
    return eng.engagement_curve(_tables(spark, base).kpi_daily)


# Projections, forecasts and vehicles across auctions


def known_projections(spark: SparkSession, base: str) -> DataFrame:
    """Projection of each training lot as known on the cutoff day, beside the final one."""
    t = _tables(spark, base)
    return pj.known_projections(_eligible(t), t.projection_log, CUTOFF_DAY)


def repair_plates(spark: SparkSession, base: str) -> DataFrame:
    """Projections that miss their lot only because the plate is written differently."""
    t = _tables(spark, base)
    return pj.repair_plates(t.projections, t.lots)


def forecast_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Likely range of final bids for each published forecast of the scored auction."""
    t = _tables(spark, base)
    return fc.forecast_ranges(fc.latest_forecasts(t.bid_forecasts), t.lots, SCORED_AUCTION, CUTOFF_DAY)


def relisted_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Training lots whose vehicle was auctioned before, with its last result."""
    return vehicles.relisted_vehicles(_eligible(_tables(spark, base)))
