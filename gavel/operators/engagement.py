"""Engagement counters: cutoff-day snapshot, day-by-day series and projections.

The counter table is the largest input.  Snapshot and series are computed in one
grouped aggregation per listing (auction and plate), so the counters are scanned
and shuffled once, after map-side partial aggregation, or not shuffled at all if
they are stored by listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel import config

COUNTER_COLUMNS = [c for c, _ in config.COUNTERS]
LISTING = ["auction_id", "plate"]


def kpi_history(kpi: DataFrame, cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Counter rows from ``first_day`` to the day before the cutoff, repeats kept."""
    config.check_cutoff(cutoff_day, first_day)
    return kpi.filter(F.col("day").between(first_day, cutoff_day - 1))


def snapshot_aggs(cutoff_day: int, day_col: str = "day") -> list[Column]:
    """Largest non-null value of each counter on exactly the cutoff day."""
    return [F.max(F.when(F.col(day_col) == cutoff_day, F.col(c))).alias(c) for c in config.SNAPSHOT_ORDER]


def series_aggs(cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY, day_col: str = "day") -> list[Column]:
    """Largest non-null value of each counter on each series day, named ``<prefix>_d<N>``."""
    out = []
    for column, prefix in config.COUNTERS:
        for n in config.series_days(cutoff_day, first_day):
            out.append(F.max(F.when(F.col(day_col) == -n, F.col(column))).alias(f"{prefix}_d{n}"))
    return out


def series_names(cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY) -> list[str]:
    return [f"{p}_d{n}" for _, p in config.COUNTERS for n in config.series_days(cutoff_day, first_day)]


def as_map(names: list[str]) -> Column:
    """A map from each name to the column of that name, in the given order."""
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])


def kpi_snapshot(kpi: DataFrame, cutoff_day: int) -> DataFrame:
    """Per listing with a cutoff-day row: each counter's largest non-null value on that day."""
    config.check_cutoff(cutoff_day)
    return kpi.filter(F.col("day") == cutoff_day).groupBy(*LISTING).agg(
        *[F.max(c).alias(c) for c in config.SNAPSHOT_ORDER]
    )


def kpi_pivot(kpi: DataFrame, cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Long to wide: per listing with a series-day row, a map of every counter on every series day.

    One conditional maximum per counter and day, in a single aggregation; a
    day without a row is null and nothing is carried forward.
    """
    names = series_names(cutoff_day, first_day)
    wide = kpi_history(kpi, cutoff_day, first_day).groupBy(*LISTING).agg(*series_aggs(cutoff_day, first_day))
    return wide.select(*LISTING, as_map(names).alias("series"))


def max_projection(projections: DataFrame) -> DataFrame:
    """Largest non-null projection per auction and plate as stored."""
    return projections.groupBy(*LISTING).agg(F.max("projection").alias("projection"))


def attach_listing_features(
    lots: DataFrame,
    kpi: DataFrame,
    projections: DataFrame,
    cutoff_days: list[int],
    band_counts: DataFrame,
    first_day: int = config.FIRST_SERIES_DAY,
) -> DataFrame:
    """Add everything known about each lot's listing (auction and plate), from one pass over the counters.

    For each cutoff in ``cutoff_days`` these are the six snapshot counters
    (suffixed ``@<cutoff>`` when several cutoffs are asked for), then the series up
    to the latest cutoff, the largest projection and the price-band count of
    ``band_counts`` (auction_id, plate, n).  Counter rows outside the days any
    output needs are filtered before the scan.

    Counters are aggregated on their own, so that a table stored by listing
    (``store_counters_by_listing``) is read in place and only the lots and the
    small tables are shuffled to it.
    """
    for c in cutoff_days:
        config.check_cutoff(c, first_day)
    latest = max(cutoff_days)
    aggs: list[Column] = []
    for c in cutoff_days:
        suffix = "" if len(cutoff_days) == 1 else f"@{c}"
        aggs += [a.alias(f"{name}{suffix}") for a, name in zip(snapshot_aggs(c), config.SNAPSHOT_ORDER)]
    counters = kpi.filter(F.col("day").between(first_day, latest)).groupBy(*LISTING).agg(*aggs, *series_aggs(latest, first_day))
    known = projections.select(*LISTING, "projection", F.lit(None).cast("bigint").alias("n")).unionByName(
        band_counts.select(*LISTING, F.lit(None).cast("double").alias("projection"), F.col("n").cast("bigint").alias("n"))
    )
    known = known.groupBy(*LISTING).agg(F.max("projection").alias("projection"), F.max("n").alias("price_band_count"))
    return lots.join(counters, LISTING, "left").join(known, LISTING, "left")


def kpi_latest_delivery(kpi: DataFrame) -> DataFrame:
    """Per listing and day, the row with the latest ``loaded_at``; copies collapse to one.

    A maximum over a struct led by the load time keeps the whole latest row
    and aggregates partially before the shuffle, so a listing with many
    re-deliveries never gathers in one task.
    """
    rest = [c for c in kpi.columns if c not in ("auction_id", "plate", "day", "loaded_at")]
    latest = kpi.groupBy("auction_id", "plate", "day").agg(F.max(F.struct("loaded_at", *rest)).alias("_r"))
    return latest.select("auction_id", "plate", "day", *[F.col(f"_r.{c}").alias(c) for c in rest], F.col("_r.loaded_at").alias("loaded_at"))


def listing_activity(kpi: DataFrame, cutoff_day: int, first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Per listing and day up to the cutoff, how much each counter grew since the previous day with a row.

    Re-deliveries of a day collapse to their largest values first.  ``gap_days``
    is the distance to that previous day, null on a listing's first day.  Growth is
    counted from the last known value before the day, or from zero if there is none;
    days before ``first_day`` are known but not reported.
    """
    config.check_cutoff(cutoff_day, first_day)
    daily = kpi.filter(F.col("day") <= cutoff_day).groupBy(*LISTING, "day").agg(*[F.max(c).alias(c) for c in COUNTER_COLUMNS])
    w = Window.partitionBy(*LISTING).orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col("auction_id"), F.col("plate"), F.col("day"), (F.col("day") - F.lag("day").over(w)).alias("gap_days")]
    for column, prefix in config.COUNTERS:
        known = F.coalesce(F.last(column, ignorenulls=True).over(before), F.lit(0))
        cols.append((F.col(column) - known).alias(f"new_{prefix}"))
    return daily.select(*cols).filter(F.col("day") >= first_day)


def engagement_curve(kpi: DataFrame, first_day: int = config.FIRST_SERIES_DAY) -> DataFrame:
    """Per auction and day up to the close, each counter summed over the auction's listings.

    A listing without a value on a day keeps its last known one, so a total never
    drops because a delivery is missing.  ``n_reported`` counts the listings that have a row
    for the day itself.  Every auction has every day from ``first_day`` to 0.

    A total is the sum of all changes up to its day.  Changes are added up per
    auction and day first, so that only a few rows per auction are spread over the days.
    """
    daily = kpi.filter(F.col("day") <= 0).groupBy(*LISTING, "day").agg(*[F.max(c).alias(c) for c in COUNTER_COLUMNS])
    before = Window.partitionBy(*LISTING).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = {c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0)) for c in COUNTER_COLUMNS}
    changes = daily.select("auction_id", "day", *[(F.col(c) - known[c]).alias(c) for c in COUNTER_COLUMNS])
    per_day = changes.groupBy("auction_id", "day").agg(
        F.count(F.lit(1)).alias("n_reported"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTER_COLUMNS]
    )
    spread = per_day.withColumn("at", F.explode(F.sequence(F.lit(first_day), F.lit(0))))

    def total(column: str, counts: Column) -> Column:
        return F.sum(F.when(counts, F.col(column)).otherwise(0)).alias(column)

    return (
        spread.groupBy("auction_id", "at")
        .agg(total("n_reported", F.col("day") == F.col("at")), *[total(c, F.col("day") <= F.col("at")) for c in COUNTER_COLUMNS])
        .withColumnRenamed("at", "day")
    )
