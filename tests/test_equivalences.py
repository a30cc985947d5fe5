"""Distributed forms against brute force, and plan checks."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import lot, tables
from gavel.operators import competition as comp
from gavel.operators.ranking import global_row_index, running_total
from gavel.plans.features import scoring_features, training_features
from gavel.sources.readers import AuctionTables

AS_OF = dt.date(2026, 3, 31)


def random_lots(seed, n=400):
    rng = random.Random(seed)
    prices = [None, Decimal("0"), Decimal("-5"), Decimal("100"), Decimal("90"), Decimal("110"), Decimal("111.11")]
    rows = []
    for i in range(n):
        price = rng.choice(prices) if rng.random() < 0.3 else Decimal(rng.randint(0, 400)) / 4
        rows.append(
            lot(
                lot_id=i,
                auction_id=rng.choice([2000, 2000, 2000, 2001]),
                plate=rng.choice([None, "AA", "BB", f"P{i}"]),
                family=rng.choice(["SUV", "suv", None, "SEDAN"]),
                ref_price=price,
            )
        )
    return rows


def test_band_count_equals_brute_force_pairs(spark):
    for seed in (1, 2):
        t = tables(spark, random_lots(seed))
        lots = t.lots.withColumn("vehicle_type", F.upper("family"))
        fast = {(r["auction_id"], r["plate"]): r["n"] for r in comp.price_band_count(lots).collect()}
        a, b = lots.alias("a"), lots.alias("b")
        pairs = a.join(
            b,
            (F.col("a.auction_id") == F.col("b.auction_id"))
            & (F.col("a.vehicle_type") == F.col("b.vehicle_type"))
            & (F.col("b.ref_price") >= F.col("a.ref_price") * F.lit(Decimal("0.9")))
            & (F.col("b.ref_price") <= F.col("a.ref_price") * F.lit(Decimal("1.1")))
            & (F.col("a.ref_price") >= 0)
            & (F.col("b.ref_price") >= 0),
        ).filter(F.col("a.plate").isNotNull())
        slow = {(r["auction_id"], r["plate"]): r["n"] for r in pairs.groupBy("a.auction_id", "a.plate").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert fast == slow
        bucketed = {(r["lot_id"], r["other_lot_id"]) for r in comp.price_band_pairs(lots).collect()}
        assert bucketed == {(r["a_id"], r["b_id"]) for r in pairs.select(F.col("a.lot_id").alias("a_id"), F.col("b.lot_id").alias("b_id")).collect()} | {
            (r["a_id"], r["b_id"])
            for r in a.join(b, (F.col("a.auction_id") == F.col("b.auction_id")) & (F.col("a.vehicle_type") == F.col("b.vehicle_type"))
                            & (F.col("b.ref_price") >= F.col("a.ref_price") * F.lit(Decimal("0.9")))
                            & (F.col("b.ref_price") <= F.col("a.ref_price") * F.lit(Decimal("1.1")))
                            & (F.col("a.ref_price") >= 0) & (F.col("b.ref_price") >= 0))
            .filter(F.col("a.plate").isNull())
            .select(F.col("a.lot_id").alias("a_id"), F.col("b.lot_id").alias("b_id")).collect()
        }


def test_running_total_matches_a_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["g1", "g2", "g3"]), i, rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, w bigint")
    fast = {(r["g"], r["v"]): r["cum"] for r in running_total(df, ["g"], ["v"], "w", "cum", slices=7).collect()}
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    slow = {(r["g"], r["v"]): r["cum"] for r in df.withColumn("cum", F.sum("w").over(w)).collect()}
    assert fast == slow


def test_global_row_index_is_dense(spark):
    df = spark.range(1000).withColumn("k", F.xxhash64("id"))
    idx = sorted(r["row_index"] for r in global_row_index(df, ["k"], slices=5).collect())
    assert idx == list(range(1000))


def test_features_do_not_depend_on_partitioning(spark):
    t = tables(spark, random_lots(3, 200))
    a = training_features(t, -2, 9999, AS_OF)
    t2 = t.with_table("lots", t.lots.repartition(13))
    b = training_features(t2, -2, 9999, AS_OF)
    cols = [c for c in a.columns if c != "counters"]
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, a.select(*cols).collect()), key=key) == sorted(map(tuple, b.select(*cols).collect()), key=key)


def test_training_plan_shape(spark, sf001):
    df = training_features(AuctionTables(spark, sf001), -2, 9999, AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("kpi_daily.parquet") == 1
    assert "PushedFilters: [IsNotNull(auction_id), GreaterThanOrEqual(auction_id,1219)" in plan or "GreaterThanOrEqual(auction_id,1219)" in plan


def test_scoring_reads_only_chosen_auctions(spark, sf001):
    plan = scoring_features(AuctionTables(spark, sf001), [1432], -2)._jdf.queryExecution().executedPlan().toString()
    assert "In(auction_id, [1432])" in plan or "EqualTo(auction_id,1432)" in plan


def _rows(df):
    cols = [c for c in df.columns if c not in ("counters", "bids")]
    out = {}
    for r in df.collect():
        out[r["lot_id"]] = (tuple(r[c] for c in cols), tuple(sorted(r["counters"].items())))
    return out


def test_training_and_scoring_rows_agree_on_an_eligible_auction(spark, sf001):
    t = AuctionTables(spark, sf001)
    train = training_features(t, -2, 9999, AS_OF).filter(F.col("auction_id") == 1400)
    score = scoring_features(t, [1400], -2)
    assert _rows(train) == _rows(score) and len(_rows(score)) > 0


def test_counters_after_the_cutoff_change_nothing(spark, sf001):
    t = AuctionTables(spark, sf001)
    later = F.col("day") > -2
    bumped = t.kpi_daily.withColumn("cum_bids", F.when(later, F.col("cum_bids") + 1000).otherwise(F.col("cum_bids")))
    a = training_features(t, -2, 9999, AS_OF)
    b = training_features(t.with_table("kpi_daily", bumped), -2, 9999, AS_OF)
    assert _rows(a) == _rows(b)


def test_tables_by_cutoff_equal_single_cutoff_tables(spark, sf0001):
    from gavel.plans.features import training_features_by_cutoff

    t = AuctionTables(spark, sf0001)
    together = training_features_by_cutoff(t, (-2, -3, -4), 9999, AS_OF).checkpoint()
    for c in (-2, -3, -4):
        one = training_features(t, c, 9999, AS_OF)
        part = together.filter(F.col("cutoff_day") == c).drop("cutoff_day")
        assert _rows(part) == _rows(one)
        assert all(len(r["counters"]) == 6 + 6 * (15 + c) for r in part.limit(3).collect())
