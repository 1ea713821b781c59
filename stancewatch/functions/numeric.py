"""Exact rounding.

Shares are rounded with halves away from zero on the exact value.  Rounding a
double quotient instead disagrees with decimal rounding on a few cases per
thousand, and the sign tests downstream turn such noise into different rows, so
ratios are computed on integers and weights are summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored polarity has at most four places; six keep the cast exact with room
# to spare, and the products and sums stay well inside 38 digits.
WEIGHT_SCALE = 6
POLARITY_DECIMAL = T.DecimalType(12, WEIGHT_SCALE)
WEIGHT_DECIMAL = T.DecimalType(30, WEIGHT_SCALE)
_INTEGER = T.DecimalType(38, 0)


def exact_polarity(polarity: Column) -> Column:
    return polarity.cast(POLARITY_DECIMAL)


def weight_as_integer(weight: Column) -> Column:
    """A decimal weight scaled to an exact integer (units of 10^-6)."""
    return (weight.cast(WEIGHT_DECIMAL) * F.lit(10**WEIGHT_SCALE)).cast(_INTEGER)


def rounded_ratio(n: Column, d: Column, places: int = 3) -> Column:
    """``round(n / d, places)`` with halves away from zero; null when d is 0.

    ``n`` and ``d`` must hold exact integers (longs or scaled decimals).  The
    rounded quotient is ``(2 * 10^p * |n| + |d|) div (2 * |d|)``, so nothing is
    rounded on the way; only the final scaling makes a double.
    """
    scale = 10**places
    an = F.abs(n.cast(_INTEGER))
    ad = F.abs(d.cast(_INTEGER))
    numerator = (an * F.lit(2 * scale) + ad).cast(_INTEGER)
    denominator = (ad * F.lit(2)).cast(_INTEGER)
    quotient = F.call_function("div", numerator, denominator)
    sign = F.signum(n.cast("double")) * F.signum(d.cast("double"))
    return F.when(ad == 0, F.lit(None).cast("double")).otherwise(
        sign * quotient.cast("double") / F.lit(float(scale))
    )


def round_half_up(value: Column, places: int) -> Column:
    """Decimal rounding, halves away from zero, returned as a double."""
    return F.round(value, places).cast("double")


def safe_share(n: Column, d: Column) -> Column:
    """Unrounded ``n / d`` as a double, null when ``d`` is 0 or null."""
    return F.try_divide(n.cast("double"), d.cast("double"))
