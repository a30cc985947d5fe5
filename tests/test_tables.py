"""Sinks and stored tables: appends, report partitions, upserts and restarts."""

import datetime as dt
import os
import tempfile

from builders import frame, kpi
from gavel.plans.refresh import refresh_current_counters
from gavel.streaming.kpi_snapshot import current_snapshot, run_snapshot_stream


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def forecast(lot_id, pred, published, plate="AA"):
    return {"auction_id": 1, "plate": plate, "lot_id": lot_id, "predicted_bids": pred, "cutoff_day": -2, "published_at": published}


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_counter_delivery_replaces_only_when_later(spark):
    path = os.path.join(fresh(), "current")
    first = frame(spark, "kpi_daily", [kpi(1, "AA", -2, 5, dt.datetime(2025, 1, 2))])
    late = frame(spark, "kpi_daily", [kpi(1, "AA", -2, 6, dt.datetime(2025, 1, 3))])
    stale = frame(spark, "kpi_daily", [kpi(1, "AA", -2, 9, dt.datetime(2025, 1, 1))])
    refresh_current_counters(spark, path, first)
    refresh_current_counters(spark, path, late)
    t = refresh_current_counters(spark, path, stale)
    assert [r["cum_bids"] for r in t.read().collect()] == [6]


def test_stream_restart_counts_nothing_twice(spark):
    feed, out = fresh(), fresh()
    batches = [
        [kpi(1, "AA", -2, 3), kpi(1, "AA", -3, 50), kpi(1, "BB", -2, 1)],
        [kpi(1, "AA", -2, 7, dt.datetime(2025, 12, 5)), kpi(1, "CC", -2, None)],
    ]
    frame(spark, "kpi_daily", batches[0]).coalesce(1).write.parquet(f"{feed}/d0")
    run_snapshot_stream(spark, f"{feed}/*/*.parquet", f"{out}/t", f"{out}/ck", -2).awaitTermination()
    frame(spark, "kpi_daily", batches[1]).coalesce(1).write.parquet(f"{feed}/d1")
    frame(spark, "kpi_daily", batches[0]).coalesce(1).write.parquet(f"{feed}/d0_again")
    run_snapshot_stream(spark, f"{feed}/*/*.parquet", f"{out}/t", f"{out}/ck", -2).awaitTermination()
    run_snapshot_stream(spark, f"{feed}/*/*.parquet", f"{out}/t", f"{out}/ck", -2).awaitTermination()
    got = {r["plate"]: r["cum_bids"] for r in current_snapshot(spark, f"{out}/t").collect()}
    assert got == {"AA": 7, "BB": 1, "CC": None}
