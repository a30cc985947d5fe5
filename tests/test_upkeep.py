"""Stored tables after stops and changed inputs, and the monitoring reports."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import frame, kpi, lot, tables
from gavel.ml.drift import feature_drift
from gavel.operators.selection import eligible_training_lots, excluded_lots
from gavel.plans.features import training_features, training_features_by_cutoff
from gavel.plans import refresh
from gavel.plans.refresh import FeatureTableRefresh
from gavel.sources.readers import AuctionTables, SchemaMismatch

AS_OF = dt.date(2026, 3, 31)


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return sorted(str(r) for r in df.select(*sorted(df.columns)).collect())


def test_first_deliveries_are_written_once_and_repeats_not_at_all(spark, monkeypatch):
    path, written = os.path.join(fresh(), "t"), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, at, *a, **k: written.append(at) or write(self, at, *a, **k))
    late, early = dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 1)
    first = [kpi(1, "A", -2, 5, late), kpi(1, "A", -2, 9, early), kpi(1, "A", -2, 5, late), kpi(2, "B", -2, 1, early)]

    def upsert(rows):
        written.clear()
        table = refresh.refresh_current_counters(spark, path, frame(spark, "kpi_daily", rows))
        return len(written), sorted((r.auction_id, r.plate, r.cum_bids) for r in table.read().collect())

    assert upsert(first) == (1, [(1, "A", 5), (2, "B", 1)])
    assert os.listdir(f"{path}_staged") == []
    assert upsert(first) == (0, [(1, "A", 5), (2, "B", 1)])
    assert upsert([kpi(1, "A", -2, 7, early)]) == (0, [(1, "A", 5), (2, "B", 1)])
    assert upsert([*first, kpi(2, "B", -2, 3, late)]) == (2, [(1, "A", 5), (2, "B", 3)])


def auction(auction_id, date):
    return {"auction_id": auction_id, "auction_name": "Remate", "auction_type": 3, "auction_date": date}


def test_refresh_follows_every_changed_input(spark):
    auctions = [auction(2000, dt.date(2025, 1, 9)), auction(2001, dt.date(2025, 1, 16))]
    lots = [lot(lot_id=1), lot(lot_id=2, auction_id=2001)]
    counters = [kpi(2000, "P1", -2, 4)]
    path = fresh()

    def refreshed(expected, **inputs):
        given = tables(spark, inputs.get("lots", lots), inputs.get("auctions", auctions), inputs.get("kpi", counters), lookups=inputs.get("lookups"))
        job = FeatureTableRefresh(given, path, -2, 9999)
        assert job.run(AS_OF) == expected
        assert rows_of(job.read()) == rows_of(training_features(given, -2, 9999, AS_OF))

    refreshed([2000, 2001])
    refreshed([])
    refreshed([2000], kpi=[*counters, kpi(2000, "P1", -2, 9, dt.datetime(2025, 12, 9))])
    refreshed([2000, 2001], auctions=[auction(2000, dt.date(2025, 1, 9)), auction(2001, dt.date(2024, 1, 16))])
    other = {
        "fuels": [{"fuel_id": 1, "fuel": "Diésel"}],
        "displacements": [{"displacement_id": 1, "displacement": "1.000 cc"}],
        "drivetrains": [{"drivetrain_id": 1, "drivetrain": "4x2"}],
        "transmissions": [{"transmission_id": 1, "transmission": "Manual"}],
    }
    refreshed([2000, 2001], lookups=other)
    refreshed([2000, 2001], lots=[lot(lot_id=1), lot(lot_id=2, auction_id=2001, status="RETIRADO")])


def test_refresh_reads_only_changed_counter_files(spark, monkeypatch):
    path, stored = fresh(), f"{fresh()}/daily counters"
    counters = [[kpi(2000, "P1", -2, 4), kpi(2001, "P2", -2, 4)], [kpi(2001, "P2", -3, 2)], []]
    auctions = [auction(2000, dt.date(2025, 1, 9)), auction(2001, dt.date(2025, 1, 16))]
    read = []
    monkeypatch.setattr(refresh, "_file_digests", lambda df, files, digests=refresh._file_digests: read.append(len(files)) or digests(df, files))

    def store(part):
        frame(spark, "kpi_daily", counters[part]).coalesce(1).write.mode("overwrite").parquet(f"{stored}/part={part}")

    def refreshed():
        given = tables(spark, [lot(lot_id=1), lot(lot_id=2, auction_id=2001)], auctions)
        given = given.with_table("kpi_daily", spark.read.parquet(stored).drop("part"))
        job = FeatureTableRefresh(given, path, -2, 9999)
        done = job.run(AS_OF)
        assert rows_of(job.read()) == rows_of(training_features(given, -2, 9999, AS_OF))
        return done

    for part in range(3):
        store(part)
    assert refreshed() == [2000, 2001]
    assert refreshed() == []
    assert len(read) == 1
    counters[1] = [kpi(2001, "P2", -3, 3)]  # corrected in place: as many rows, delivered at the same time
    store(1)
    assert refreshed() == [2001]
    assert read[1:] == [1]


def test_refresh_completes_a_stopped_run(spark, monkeypatch):
    given = tables(spark, [lot(lot_id=1)])
    job = FeatureTableRefresh(given, fresh(), -2, 9999)
    with monkeypatch.context() as m:
        m.setattr(job.progress, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            job.run(AS_OF)
    assert job.run(AS_OF) == [2000]
    assert [r["lot_id"] for r in job.read().collect()] == [1]


def test_several_cutoffs_read_the_counters_once(spark, sf0001):
    out = training_features_by_cutoff(AuctionTables(spark, sf0001), (-2, -3, -4), 9999, AS_OF)
    scans = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "kpi_daily" in line and "Scan" in line]
    assert len(scans) == 1


def test_every_lot_is_eligible_or_excluded(spark, sf0001):
    t = AuctionTables(spark, sf0001)
    kept = {r[0] for r in eligible_training_lots(t.lots, t.auctions, 9999, AS_OF).select("lot_id").collect()}
    out = {r[0] for r in excluded_lots(t.lots, t.auctions, 9999, AS_OF).select("lot_id").collect()}
    assert not kept & out
    assert kept | out == {r[0] for r in t.lots.select("lot_id").collect()}


def test_drift_lists_every_feature_even_without_rows(spark):
    t = tables(spark, [lot(lot_id=1, model_year="2020", mileage=10), lot(lot_id=2, model_year="s/i", mileage=30)], kpi_rows=[kpi(2000, "P1", -2, 8)])
    features = training_features(t, -2, 9999, AS_OF)
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(features, features.limit(0), -2).collect()}
    assert len(got) == 95
    assert got["model_year"] == (2020.0, None, 0.5, None)
    assert got["mileage"] == (20.0, None, 0.0, None)
    assert got["cum_bids"] == (8.0, None, 0.5, None)
    assert got["bids_d3"] == (None, None, 1.0, None)


def test_missing_or_retyped_columns_fail_the_read(spark):
    base = fresh()
    spark.createDataFrame([(1, "Bencina")], "fuel_id bigint, fuel string").write.parquet(f"{base}/fuels.parquet")
    spark.createDataFrame([(1,)], "drivetrain_id int").write.parquet(f"{base}/drivetrains.parquet")
    for name in ("fuels", "drivetrains"):
        with pytest.raises(SchemaMismatch):
            AuctionTables(spark, base).table(name)
