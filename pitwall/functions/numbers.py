"""Numeric helpers: float rounding as the platform's SQL engine does it, and whole-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals: scale, round half to even in binary, unscale.

    This is float rounding as a database engine does it on binary doubles
    (``rint(x * 10^d) / 10^d``); Spark's ``round``/``bround`` instead round the
    decimal text of the double and can differ in the last place.
    """
    scale = float(10**digits)
    x = F.col(c) if isinstance(c, str) else c
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def whole_number(text: Column) -> Column:
    """Parse integer text that may carry a zero fraction (``'12'``, ``'12.0'``) to a long.

    Anything else -- a non-zero fraction, non-numeric text, an empty string --
    gives NULL, so callers can treat it as missing or reject it.
    """
    d = F.trim(text).try_cast("decimal(28,9)")
    return F.when(d == F.floor(d), F.floor(d).try_cast("long"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return numerator.cast("double") / F.nullif(denominator, F.lit(0)).cast("double")
