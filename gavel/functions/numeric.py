"""Numeric expressions: tolerant parsing, zero defaults, rounding and age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.text import trim_white_space

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.  Anything else (hex, "1d", "inf", inner spaces) is not a number.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_LONG_LIMIT = 9.223372036854775e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_default(c: Column | str) -> Column:
    """The value, or 0 when it is missing."""
    return F.coalesce(_col(c), F.lit(0))


def non_finite_to_null(c: Column | str) -> Column:
    """The double value, or null when it is NaN or infinite."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def parse_decimal_text(c: Column | str) -> Column:
    """Text trimmed of white space and read as a decimal number; null when it is not one."""
    t = trim_white_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def coerce_double(c: Column | str, dtype: T.DataType) -> Column:
    """A model input as a double: unparsable, missing and non-finite values give 0.0."""
    x = parse_decimal_text(c) if isinstance(dtype, T.StringType) else _col(c).cast("double")
    return F.coalesce(non_finite_to_null(x), F.lit(0.0))


def to_nullable_long(c: Column | str, dtype: T.DataType) -> Column:
    """A 64-bit integer output: whole numbers kept, fractions, junk and non-finite values null."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _col(c).cast("bigint")
    x = parse_decimal_text(c) if isinstance(dtype, T.StringType) else _col(c).cast("double")
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(_LONG_LIMIT)) & ~F.isnan(x)
    return F.when(whole, x.cast("bigint"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals: scale in double arithmetic, round ties to even, unscale."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def vehicle_age(auction_date: Column | str, model_year: Column | str) -> Column:
    """Auction year minus the model year, when the trimmed year text is a whole number.

    Null for any other text, a year outside the integer range, or a missing
    date.  The age may be zero or negative.
    """
    t = trim_white_space(model_year)
    year = F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))
    return F.try_subtract(F.year(_col(auction_date)), year).cast("int")
