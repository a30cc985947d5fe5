"""Hand-computed cases: one small auction and the edge cases of each rule."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import kpi, lot, tables
from gavel import config
from gavel.functions import coerce_double, color_family, normalize_category, round_half_even
from gavel.operators import competition as comp
from gavel.operators.selection import training_auction_range
from gavel.plans.features import scoring_features, training_features

AS_OF = dt.date(2026, 3, 31)


def small_auction(shared_plate=False):
    rows = [
        lot(lot_id=1, family="suv", brand="A", model="X", model_year="2020", mileage=50000, ref_price=Decimal("1000"), color="Blanco perla"),
        lot(lot_id=2, family="SUV", brand="A", model="X", model_year="2018", mileage=80000, ref_price=Decimal("900"), color="Plata"),
        lot(lot_id=3, family="SUV", brand="B", model="Y", model_year="s/i", mileage=10000, ref_price=Decimal("1100"), color="Café"),
        lot(lot_id=4, family="SEDAN", brand="C", model="Z", model_year="2022", mileage=5000, ref_price=None, color=None),
        lot(lot_id=5, family="SUV", brand="A", model="X", model_year="2019", mileage=None, ref_price=Decimal("1000"), color="Rojo"),
        lot(lot_id=6, family="SUV", brand="A", model="X", model_year="2019", mileage=1000, ref_price=Decimal("1000"), color="Rojo", status="RETIRADO"),
    ]
    if shared_plate:
        rows[1]["plate"] = rows[0]["plate"]
    return rows


def by_lot(df, *cols):
    return {r["lot_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_series_bounds_and_snapshot(spark):
    rows = [lot(lot_id=1, plate="AA")]
    k = [kpi(2000, "AA", d, b) for d, b in [(-16, 1), (-15, 2), (-3, 5), (-2, 7), (-1, 9)]]
    t = tables(spark, rows, kpi_rows=k)
    c = training_features(t, -2, config.DEFAULT_BEFORE_ID, AS_OF).collect()[0]["counters"]
    assert len(c) == 84
    assert c["bids_d15"] == 2 and c["bids_d3"] == 5 and c["cum_bids"] == 7
    assert all(v is None for k, v in c.items() if k.startswith("bids_d") and k not in ("bids_d15", "bids_d3"))


def test_duplicate_snapshot_rows_take_the_largest(spark):
    rows = [lot(lot_id=1, plate="AA")]
    k = [kpi(2000, "AA", -2, 6), kpi(2000, "AA", -2, 7, loaded_at=dt.datetime(2025, 12, 2))]
    out = training_features(tables(spark, rows, kpi_rows=k), -2, config.DEFAULT_BEFORE_ID, AS_OF).collect()
    assert len(out) == 1 and out[0]["counters"]["cum_bids"] == 7


def test_missing_auction(spark):
    rows = [lot(lot_id=1), lot(lot_id=2, auction_id=2001)]
    t = tables(spark, rows)
    assert [r["lot_id"] for r in training_features(t, -2, config.DEFAULT_BEFORE_ID, AS_OF).collect()] == [1]
    scored = scoring_features(t, [2001], -2).collect()
    assert [(r["lot_id"], r["vehicle_age"]) for r in scored] == [(2, None)]


def test_date_bounds(spark):
    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), AS_OF, AS_OF + dt.timedelta(days=1)]
    auctions = [{"auction_id": 2000 + i, "auction_name": "Remate", "auction_type": 3, "auction_date": d} for i, d in enumerate(days)]
    rows = [lot(lot_id=i + 1, auction_id=2000 + i) for i in range(4)]
    out = training_features(tables(spark, rows, auctions), -2, config.DEFAULT_BEFORE_ID, AS_OF)
    assert sorted(r["lot_id"] for r in out.collect()) == [2, 3]


def test_blank_year_has_no_age(spark):
    out = by_lot(training_features(tables(spark, [lot(lot_id=1, model_year="")]), -2, config.DEFAULT_BEFORE_ID, AS_OF), "vehicle_age", "model_year")
    assert out == {1: (None, None)}


def test_zero_price_pairs_only_with_zero(spark):
    rows = [lot(lot_id=1, ref_price=Decimal("0")), lot(lot_id=2, ref_price=Decimal("0")), lot(lot_id=3, ref_price=Decimal("0.01"))]
    lots = tables(spark, rows).lots.withColumn("vehicle_type", F.upper("family"))
    pairs = {(r["lot_id"], r["other_lot_id"]) for r in comp.price_band_pairs(lots).collect()}
    assert pairs == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)}


def test_rounding_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.285,), (1.005,), (2.675,), (0.375,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 0.28, 1.0, 2.68, 0.38]


def test_numeric_coercion(spark):
    df = spark.createDataFrame([(" 2019 ",), ("1e3",), ("x",), ("inf",), (None,), ("1d",), ("2019.0",)], "t string")
    from pyspark.sql import types as T

    got = [r[0] for r in df.select(coerce_double("t", T.StringType())).collect()]
    assert got == [2019.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 2019.0]


def test_missing_categories_become_other(spark):
    df = spark.createDataFrame([(None,), ("",), ("\t",), (" x ",), (" Suv",)], "c string")
    assert [r[0] for r in df.select(normalize_category("c")).collect()] == ["OTRO", "OTRO", "OTRO", "x", "Suv"]


def test_colour_prefixes_are_not_trimmed(spark):
    df = spark.createDataFrame([(" Blanco",), ("Café",), ("cafe con leche",), ("plateado",), (None,)], "c string")
    assert [r[0] for r in df.select(color_family("c")).collect()] == ["OTRO", "OTRO", "CAFE", "PLATEADO", "OTRO"]


def test_id_bounds(spark):
    df = spark.createDataFrame([(i,) for i in (1218, 1219, 1366, 1431, 1432)], "auction_id int")
    assert sorted(r[0] for r in training_auction_range(df, 1432).collect()) == [1219, 1431]


def test_cutoff_must_leave_a_series_day(spark):
    t = tables(spark, [lot(lot_id=1)])
    for bad in (-15, 0, 1, -20):
        with pytest.raises(ValueError):
            training_features(t, bad, config.DEFAULT_BEFORE_ID, AS_OF)


def test_listing_activity_counts_from_the_last_known_value(spark):
    from gavel.operators.engagement import COUNTER_COLUMNS, listing_activity

    others = [f"cast(0 as bigint) {c}" for c in COUNTER_COLUMNS if c != "cum_bids"]
    days = [(-16, 10), (-15, 12), (-5, None), (-3, 20), (-3, 19), (-1, 30)]
    kpi = spark.createDataFrame(days, "day int, cum_bids bigint").selectExpr("1 auction_id", "'ABCD12' plate", "*", *others)
    found = {r.day: (r.gap_days, r.new_bids) for r in listing_activity(kpi, -2).collect()}
    assert found == {-15: (1, 2), -5: (10, None), -3: (2, 8)}
