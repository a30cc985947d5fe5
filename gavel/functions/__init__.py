"""Column expressions for cleaning lot attributes and shaping outputs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from gavel.functions.numeric import (
    coerce_double,
    non_finite_to_null,
    parse_decimal_text,
    round_half_even,
    to_nullable_long,
    vehicle_age,
    zero_default,
)
from gavel.functions.text import (
    WHITE_SPACE,
    blank_to_null,
    color_family,
    is_blank,
    normalize_category,
    trim_white_space,
    upper_type,
)

__all__ = [
    "WHITE_SPACE",
    "blank_to_null",
    "coerce_double",
    "color_family",
    "is_blank",
    "non_finite_to_null",
    "normalize_category",
    "parse_decimal_text",
    "round_half_even",
    "to_nullable_long",
    "trim_white_space",
    "upper_type",
    "vehicle_age",
    "zero_default",
]
