"""Hand-made cases of the reports across auctions, and properties of the model comparisons."""

import datetime as dt
import tempfile

from builders import frame, kpi, lot
from gavel.operators.engagement import engagement_curve
from gavel.operators.vehicles import relisted_vehicles

AS_OF = dt.date(2026, 3, 31)


def dated(spark, rows, dates):
    """Made-up lots with the date of their auction."""
    days = spark.createDataFrame(list(dates.items()), "auction_id int, auction_date date")
    return frame(spark, "lots", rows).join(days, "auction_id")


def test_curve_keeps_the_last_known_value(spark):
    rows = [
        kpi(1, "A", -20, 5), kpi(1, "A", -3, None), kpi(1, "A", -2, 9), kpi(1, "A", -2, 9), kpi(1, "A", 1, 99),
        kpi(1, "B", -2, 4), kpi(1, "B", 0, 3), kpi(2, "C", 1, 7),
    ]
    out = {(r.auction_id, r.day): (r.n_reported, r.cum_bids) for r in engagement_curve(frame(spark, "kpi_daily", rows)).collect()}
    assert len(out) == 16 and {a for a, _ in out} == {1}
    assert [out[1, d] for d in (-15, -3, -2, -1, 0)] == [(0, 5), (1, 5), (2, 13), (0, 13), (1, 12)]


def test_vehicle_history_ends_before_the_lots_own_date(spark):
    dates = {1: dt.date(2025, 1, 1), 2: dt.date(2025, 1, 8), 3: dt.date(2025, 1, 8), 4: dt.date(2025, 1, 15)}
    rows = [
        lot(lot_id=1, auction_id=1, plate="A", bids=7, min_price=50.0),
        lot(lot_id=2, auction_id=2, plate="A", bids=None, min_price=None),
        lot(lot_id=3, auction_id=3, plate="A", bids=2, min_price=40.0),
        lot(lot_id=4, auction_id=4, plate="A"),
        lot(lot_id=5, auction_id=1, plate=" "), lot(lot_id=6, auction_id=2, plate=" "),
        lot(lot_id=7, auction_id=1, plate=None), lot(lot_id=8, auction_id=2, plate=None),
    ]
    out = {r.lot_id: (r.earlier_auctions, r.last_date, r.last_bids, r.last_min_price) for r in relisted_vehicles(dated(spark, rows, dates)).collect()}
    assert out == {2: (1, dates[1], 7, 50.0), 3: (1, dates[1], 7, 50.0), 4: (3, dates[2], 2, 40.0)}
