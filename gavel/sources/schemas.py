"""Declared schemas of the input tables and of the prediction table."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
PRICE = T.DecimalType(18, 2)

LOTS = _struct(
    ("lot_id", LONG),
    ("auction_id", INT),
    ("plate", STRING),
    ("family", STRING),
    ("brand", STRING),
    ("model", STRING),
    ("model_year", STRING),
    ("mileage", LONG),
    ("min_price", DOUBLE),
    ("fines", DOUBLE),
    ("ref_price", PRICE),
    ("color", STRING),
    ("fuel_id", INT),
    ("displacement_id", INT),
    ("drivetrain_id", INT),
    ("transmission_id", INT),
    ("business_unit", STRING),
    ("status", STRING),
    ("bids", LONG),
)

AUCTIONS = _struct(
    ("auction_id", INT),
    ("auction_name", STRING),
    ("auction_type", INT),
    ("auction_date", T.DateType()),
)

FUELS = _struct(("fuel_id", INT), ("fuel", STRING))
DISPLACEMENTS = _struct(("displacement_id", INT), ("displacement", STRING))
DRIVETRAINS = _struct(("drivetrain_id", INT), ("drivetrain", STRING))
TRANSMISSIONS = _struct(("transmission_id", INT), ("transmission", STRING))

KPI_DAILY = _struct(
    ("auction_id", INT),
    ("plate", STRING),
    ("day", INT),
    ("cum_bids", LONG),
    ("cum_cav", LONG),
    ("cum_insp", LONG),
    ("cum_mi", LONG),
    ("cum_visits", LONG),
    ("cum_unique_visits", LONG),
    ("loaded_at", T.TimestampType()),
)

PROJECTIONS = _struct(("auction_id", INT), ("plate", STRING), ("projection", DOUBLE))
PROJECTION_LOG = T.StructType(PROJECTIONS.fields + [T.StructField("published_at", T.TimestampType(), True)])

PREDICTIONS = _struct(
    ("auction_id", INT),
    ("plate", STRING),
    ("lot_id", LONG),
    ("vehicle_type", STRING),
    ("brand", STRING),
    ("model", STRING),
    ("model_year", LONG),
    ("fuel", STRING),
    ("mileage", LONG),
    ("min_price", DOUBLE),
    ("color", STRING),
    ("predicted_bids", DOUBLE),
    ("cutoff_day", INT),
)

BID_FORECASTS = T.StructType(PREDICTIONS.fields + [T.StructField("published_at", T.TimestampType(), True)])

SCHEMAS: dict[str, T.StructType] = {
    "lots": LOTS,
    "auctions": AUCTIONS,
    "fuels": FUELS,
    "displacements": DISPLACEMENTS,
    "drivetrains": DRIVETRAINS,
    "transmissions": TRANSMISSIONS,
    "kpi_daily": KPI_DAILY,
    "projections": PROJECTIONS,
    "projection_log": PROJECTION_LOG,
    "bid_forecasts": BID_FORECASTS,
}

# The four code lookups: table name, code column, description column.
LOOKUPS = (
    ("fuels", "fuel_id", "fuel"),
    ("displacements", "displacement_id", "displacement"),
    ("drivetrains", "drivetrain_id", "drivetrain"),
    ("transmissions", "transmission_id", "transmission"),
)
