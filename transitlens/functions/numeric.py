"""Exact numeric helpers: NaN handling and half-away-from-zero rounding.

Percentages and minute values are rounded on integers, so that results such
as 23 of 160 = 14.375 % round to 14.38 and never to a float artefact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _div(a: Column, b: Column) -> Column:
    """Integral division of two integer columns, exact for any long values."""
    return F.call_function("div", a, b)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def percent_cents(n: Column | str, d: Column | str) -> Column:
    """100 n / d in hundredths, rounded half away from zero; null when d is 0.

    Both arguments are non-negative counts.  The result is a long, so that
    differences of percentages stay exact.
    """
    num = _c(n).cast("decimal(38,0)")
    den = _c(d).cast("decimal(38,0)")
    return F.when(den != 0, _div(num * 20000 + den, den * 2).cast("long"))


def percent_2dp(n: Column | str, d: Column | str) -> Column:
    """100 n / d rounded half away from zero to two places, as a double."""
    return percent_cents(n, d) / F.lit(100.0)


def round_micros_to_minutes_2dp(micros: Column | str) -> Column:
    """Minutes from a microsecond value, rounded half away from zero to 2 places.

    ``micros`` may be a double that is a multiple of 0.5, as a continuous
    median of whole microseconds is; the rounding is done on its doubled
    integer value, so ties are decided exactly.
    """
    twice = (_c(micros) * 2).cast("long")
    half_unit = F.lit(600_000).cast("long")
    unit = F.lit(1_200_000).cast("long")
    cents = _div(F.abs(twice) + half_unit, unit)
    signed = F.when(twice < 0, -cents).otherwise(cents)
    return signed / F.lit(100.0)
