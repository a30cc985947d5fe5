"""Defaults and fixed vocabularies used across the jobs.

Values here define what a feature means; change them only together with the
models trained on them.
"""

from __future__ import annotations

import datetime as _dt

# Day-by-day counter series start at this many days before the close.
FIRST_SERIES_DAY = -15
# Default day (relative to the close, day 0) up to which a model may look.
DEFAULT_CUTOFF_DAY = -2

# Training auctions: ids from MIN_TRAINING_AUCTION_ID up to, not including,
# the caller's bound, minus these auctions.
MIN_TRAINING_AUCTION_ID = 1219
DEFAULT_BEFORE_ID = 9999
EXCLUDED_AUCTION_IDS = (1366, 1370, 1373)
# Regular auction type, and words that mark dummy or test auctions.
REGULAR_AUCTION_TYPE = 3
BANNED_AUCTION_WORDS = ("FICTICIO", "PRUEBA")
TRAINING_START_DATE = _dt.date(2022, 1, 1)
# The only lot status that enters the feature tables.
CONFIRMED_STATUS = "CONFIRMADO"

# Colour families: (prefix of the upper-cased colour, family), first match
# wins; anything else is OTHER_LEVEL.
COLOR_RULES = (
    ("BLANCO", "BLANCO"),
    ("NEGRO", "NEGRO"),
    ("GRIS", "GRIS"),
    ("PLATA", "PLATEADO"),
    ("PLATEADO", "PLATEADO"),
    ("ROJO", "ROJO"),
    ("AZUL", "AZUL"),
    ("VERDE", "VERDE"),
    ("AMARILLO", "AMARILLO"),
    ("BEIGE", "BEIGE"),
    ("CAFE", "CAFE"),
)
OTHER_LEVEL = "OTRO"

# Price band of "similarly priced" lots, relative to a lot's reference price.
BAND_LOW = "0.9"
BAND_HIGH = "1.1"

# Counter columns of kpi_daily and the prefix of their day-by-day series.
COUNTERS = (
    ("cum_bids", "bids"),
    ("cum_cav", "cav"),
    ("cum_insp", "insp"),
    ("cum_mi", "mi"),
    ("cum_visits", "visits"),
    ("cum_unique_visits", "unique_visits"),
)
# Order of the cutoff-day snapshot among the model features.
SNAPSHOT_ORDER = ("cum_cav", "cum_insp", "cum_mi", "cum_visits", "cum_unique_visits", "cum_bids")

CATEGORICALS = (
    "vehicle_type",
    "brand",
    "model",
    "fuel",
    "color",
    "displacement",
    "drivetrain",
    "business_unit",
    "transmission",
)
BASE_NUMERICS = (
    "model_year",
    "mileage",
    "min_price",
    "fines",
    "ref_price",
    "similar_lots",
    "brand_hhi",
    "price_band_count",
    "lots_in_auction",
    "vehicle_age",
    "projection",
)
ID_COLUMNS = ("auction_id", "plate", "lot_id")
LABEL = "bids"

# Columns of the prediction table, in order.
PREDICTION_COLUMNS = (
    "auction_id",
    "plate",
    "lot_id",
    "vehicle_type",
    "brand",
    "model",
    "model_year",
    "fuel",
    "mileage",
    "min_price",
    "color",
    "predicted_bids",
    "cutoff_day",
)
PREDICTION_KEY = ("auction_id", "plate", "lot_id", "cutoff_day")

# Random-forest search space and the search budget.
FOREST_GRID = {
    "num_trees": (200, 300, 400),
    "max_depth": (None, 12, 20, 30, 40),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
    "max_features": ("sqrt", "log2", "all"),
    "bootstrap": (True, False),
}
SEARCH_CANDIDATES = 25
CV_FOLDS = 5
VALIDATION_FRACTION = 0.2
SEED = 42


def check_cutoff(cutoff_day: int, first_day: int = FIRST_SERIES_DAY) -> int:
    """Return the cutoff day, or raise when it leaves no series day or reaches the close."""
    if not isinstance(cutoff_day, int) or isinstance(cutoff_day, bool):
        raise TypeError(f"cutoff_day must be an int, got {cutoff_day!r}")
    if not first_day < cutoff_day < 0:
        raise ValueError(f"cutoff_day must satisfy {first_day} < cutoff_day < 0, got {cutoff_day}")
    return cutoff_day


def series_days(cutoff_day: int, first_day: int = FIRST_SERIES_DAY) -> list[int]:
    """Days before the close covered by the series, from the earliest: 15, 14, ... 1 - cutoff."""
    check_cutoff(cutoff_day, first_day)
    return list(range(-first_day, -cutoff_day, -1))


def counter_keys(cutoff_day: int, first_day: int = FIRST_SERIES_DAY) -> list[str]:
    """Names of the counter features: the snapshot, then each series from d15 down."""
    keys = list(SNAPSHOT_ORDER)
    for _, prefix in COUNTERS:
        keys.extend(f"{prefix}_d{n}" for n in series_days(cutoff_day, first_day))
    return keys
