"""Small hand-made input tables for unit tests.

Every lot, plate, auction and counter row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gavel.sources.readers import AuctionTables
from gavel.sources.schemas import SCHEMAS

LOT_DEFAULTS = {
    "lot_id": None,
    "auction_id": 2000,
    "plate": None,
    "family": "SUV",
    "brand": "A",
    "model": "X",
    "model_year": "2020",
    "mileage": 1000,
    "min_price": 100.0,
    "fines": None,
    "ref_price": None,
    "color": "Rojo",
    "fuel_id": 1,
    "displacement_id": 1,
    "drivetrain_id": 1,
    "transmission_id": 1,
    "business_unit": "Livianos",
    "status": "CONFIRMADO",
    "bids": 1,
}


def lot(**kw) -> dict:
    row = dict(LOT_DEFAULTS)
    row.update(kw)
    if row["plate"] is None and "plate" not in kw:
        row["plate"] = f"P{row['lot_id']}"
    return row


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def kpi(auction_id, plate, day, cum_bids=0, loaded_at=None, **kw):
    row = {
        "auction_id": auction_id,
        "plate": plate,
        "day": day,
        "cum_bids": cum_bids,
        "cum_cav": 0,
        "cum_insp": 0,
        "cum_mi": 0,
        "cum_visits": 0,
        "cum_unique_visits": 0,
        "loaded_at": loaded_at or dt.datetime(2025, 12, 1),
    }
    row.update(kw)
    return row


def tables(spark, lots, auctions=None, kpi_rows=(), projections=(), lookups=None) -> AuctionTables:
    auctions = auctions or [
        {"auction_id": 2000, "auction_name": "Remate", "auction_type": 3, "auction_date": dt.date(2025, 12, 11)}
    ]
    lookups = lookups or {
        "fuels": [{"fuel_id": 1, "fuel": "Bencina"}],
        "displacements": [{"displacement_id": 1, "displacement": "1.000 cc"}],
        "drivetrains": [{"drivetrain_id": 1, "drivetrain": "4x2"}],
        "transmissions": [{"transmission_id": 1, "transmission": "Manual"}],
    }
    given = {
        "lots": frame(spark, "lots", lots),
        "auctions": frame(spark, "auctions", auctions),
        "kpi_daily": frame(spark, "kpi_daily", list(kpi_rows)),
        "projections": frame(spark, "projections", list(projections)),
    }
    for name, rows in lookups.items():
        given[name] = frame(spark, name, rows)
    return AuctionTables(spark, None, given=given)
