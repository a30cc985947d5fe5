"""Text expressions: case, colour families, white space and blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.config import COLOR_RULES, OTHER_LEVEL

# Characters with the Unicode White_Space property (tab, line breaks, space,
# next line, no-break space, ogham mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space), as a Java regular-expression class.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_type(family: Column | str) -> Column:
    """Vehicle type: the family in full Unicode upper case, spaces kept."""
    return F.upper(_col(family))


def color_family(color: Column | str) -> Column:
    """Colour family by the first matching prefix of the upper-cased colour.

    The colour is not trimmed and accents are kept, so ``' Blanco'`` and
    ``'Café'`` fall to the other-level, as does a missing colour.
    """
    u = F.upper(_col(color))
    expr = None
    for prefix, family in COLOR_RULES:
        cond = u.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(OTHER_LEVEL))


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included."""
    return F.regexp_replace(_col(c), rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only text, null for a null."""
    return _col(c).rlike(rf"\A{WHITE_SPACE}*\z")


def normalize_category(c: Column | str) -> Column:
    """Trimmed category, with the other-level for a missing or blank value."""
    trimmed = trim_white_space(c)
    return F.when(_col(c).isNull() | (trimmed == ""), F.lit(OTHER_LEVEL)).otherwise(trimmed)


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty and white-space-only values of the text columns into nulls.

    Values with any other character keep their padding.  ``columns`` defaults
    to every top-level string column.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return df
    return df.withColumns({c: F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns})
