"""Incremental upkeep of stored tables: current counters, current forecasts and the feature table.

Large tables are stored partitioned by auction and only the auctions a run
touches are rewritten; merges are grouped maxima, so rerunning the same input
writes nothing, and the run after a stopped one completes it first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import config
from gavel.operators.forecasts import KEY as FORECAST_KEY
from gavel.operators.selection import confirmed_condition, eligible_auctions, lookup_dimensions
from gavel.plans.features import LOOKUP_TABLES, build_features
from gavel.session import stored
from gavel.sources.readers import AuctionTables
from gavel.sources.schemas import BID_FORECASTS, KPI_DAILY
from gavel.sources.sinks import AuctionPartitionedTable, CurrentTable, upsert_latest_by_auction

COUNTER_KEY = ["auction_id", "plate", "day"]


def refresh_current_counters(spark: SparkSession, path: str, deliveries: DataFrame) -> AuctionPartitionedTable:
    """Upsert counter deliveries: per listing and day the latest ``loaded_at`` wins."""
    table = AuctionPartitionedTable(spark, path, schema=KPI_DAILY)
    upsert_latest_by_auction(table, deliveries, COUNTER_KEY, ["loaded_at"])
    return table


def merge_forecasts(spark: SparkSession, path: str, runs: DataFrame) -> AuctionPartitionedTable:
    """Upsert published runs into the current forecast table: the latest publication per key wins."""
    table = AuctionPartitionedTable(spark, path, schema=BID_FORECASTS)
    upsert_latest_by_auction(table, runs, FORECAST_KEY, ["published_at"])
    return table


def _digest(df: DataFrame) -> Column:
    """A sum of row hashes: the same for any row order and file layout, another when a row changes."""
    return F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))


FILE = ["file_path", "file_size", "file_modification_time"]


def _about_file() -> list[Column]:
    return [F.col("_metadata")[name].alias(name) for name in FILE]


def _file_digests(counters: DataFrame, files: list[str]) -> DataFrame:
    """Per file and auction, a digest of the counter rows; only ``files`` are read."""
    read = counters.where(F.col("_metadata")["file_path"].isin(files))
    return read.groupBy(*_about_file(), "auction_id").agg(_digest(counters).alias("digest"))


def counter_digests(tables: AuctionTables, seen: CurrentTable) -> DataFrame:
    """A digest of the counter rows of each auction; files read by an earlier run are not read again.

    ``seen`` keeps the digests of each file with its size and time of change.  As
    digests are sums, those of an auction's files add up to the auction's.  Counters
    that are not stored in files are read whole.
    """
    counters, spark = tables.kpi_daily, tables.spark
    files = counters.inputFiles()
    if not files:
        return counters.groupBy("auction_id").agg(_digest(counters).alias("counters"))
    # Listing files as binary ones gives their size and time without opening them.
    listed = spark.read.format("binaryFile").load([unquote(f) for f in files]).select(*_about_file())
    before = seen.read()
    fresh = listed if before is None else listed.join(before, FILE, "left_anti")
    changed = [r["file_path"] for r in fresh.select("file_path").collect()]
    if changed:
        # A file without rows keeps its place, so that it is not new next time.
        digests = fresh.join(_file_digests(counters, changed), FILE, "left")
        seen.commit(digests if before is None else before.join(listed, FILE, "left_semi").unionByName(digests))
    current = seen.read().join(listed, FILE, "left_semi").where(F.col("auction_id").isNotNull())
    return current.groupBy("auction_id").agg(F.sum("digest").alias("counters"))


def _fingerprints(tables: AuctionTables, auctions: DataFrame, counters: DataFrame) -> DataFrame:
    """Per auction, a digest of the inputs that its features depend on, and whether any lot enters the table.

    Lots are hashed with their decoded lookups, and the auction with its date.
    """
    ids = auctions.select("auction_id")
    lots = lookup_dimensions(tables.lots.join(ids, "auction_id", "left_semi"), {name: tables.table(name) for name in LOOKUP_TABLES})
    projections = tables.projections.join(ids, "auction_id", "left_semi")
    parts = [
        lots.groupBy("auction_id").agg(_digest(lots).alias("lots"), F.bool_or(confirmed_condition()).alias("has_lots")),
        projections.groupBy("auction_id").agg(_digest(projections).alias("projections")),
        counters,
    ]
    out = auctions
    for part in parts:
        out = out.join(part, "auction_id", "left")
    inputs = ["auction_date", "lots", "projections", "counters"]
    # Nulls are skipped by a hash, so each value is hashed together with its name.
    named = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in inputs]))
    return out.select("auction_id", F.xxhash64(named).alias("digest"), F.coalesce("has_lots", F.lit(False)).alias("has_lots"))


class FeatureTableRefresh:
    """Keeps the training feature table equal to a full rebuild, one closed auction at a time.

    Features of a lot depend only on rows of its own auction, so auctions are
    refreshed independently.  A run adds the auctions that closed up to its run
    date and re-computes any whose inputs changed; each run commits the table
    and then a progress record naming the auctions done and the table version.
    After a stop, the next run starts from the last progress record.
    """

    def __init__(
        self,
        tables: AuctionTables,
        path: str,
        cutoff_day: int = config.DEFAULT_CUTOFF_DAY,
        before_id: int = config.DEFAULT_BEFORE_ID,
    ):
        self.tables = tables
        self.spark = tables.spark
        self.path = path.rstrip("/")
        self.cutoff_day = cutoff_day
        self.before_id = before_id
        self.features = AuctionPartitionedTable(self.spark, f"{self.path}/features")
        self.progress = CurrentTable(self.spark, f"{self.path}/progress")
        self.seen = CurrentTable(self.spark, f"{self.path}/counter_files")

    def run(self, run_date: dt.date) -> list[int]:
        """Bring the table up to ``run_date``; returns the auctions (re)computed."""
        due = eligible_auctions(self.tables.auctions, self.before_id, run_date).select("auction_id", "auction_date")
        digests = stored(_fingerprints(self.tables, due, counter_digests(self.tables, self.seen)), "fingerprints")
        done = self.progress.read()
        todo_df = digests if done is None else digests.join(done, ["auction_id", "digest"], "left_anti")
        todo = sorted(r["auction_id"] for r in todo_df.select("auction_id").collect())
        if todo:
            fresh = build_features(
                self.tables, self.cutoff_day, training=True, before_id=self.before_id, as_of=run_date, only_auctions=todo
            )
            self.features.replace_partitions(fresh)
        if todo or done is None or not done.join(digests, "auction_id", "left_anti").isEmpty():
            self.progress.commit(digests.withColumn("run_date", F.lit(run_date)))
        return todo

    def read(self) -> DataFrame | None:
        """The feature table: the auctions of the last progress record that have lots to learn from.

        An auction whose lots have all been withdrawn keeps its old partition,
        which is no longer read.
        """
        done, table = self.progress.read(), self.features.read()
        if done is None or table is None:
            return None
        return table.join(done.filter("has_lots").select("auction_id"), "auction_id", "left_semi")


def run_refresh(refresh: FeatureTableRefresh, run_dates: Iterable[dt.date]) -> dict:
    """Apply runs in date order; returns the auctions computed by each run."""
    return {str(d): refresh.run(d) for d in sorted(run_dates)}

