"""Exact money arithmetic and rounding as Spark column expressions.

Amounts are stored as doubles holding cents. Summing the doubles would drift, and
rounding a double to two places rounds its binary value rather than the decimal
the reader sees (1.005 is stored just below 1.005). So money is summed as
``DECIMAL(18,2)``, and every mean or share of integer quantities is rounded half
away from zero with integer arithmetic. Results that are doubles by nature
(deviations, correlations, percentiles) go through a decimal first so that the
rounding acts on the printed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
WHOLE = DecimalType(38, 0)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """A cents-valued double as an exact two-place decimal; NULL if it is too large to be money."""
    return col_of(c).try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (NULLs skipped, NULL over no values)."""
    return F.sum(as_money(c))


def to_double(c: Column) -> Column:
    return c.cast("double")


def round_half_away_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must hold whole numbers (counts, or cents as decimals
    of scale 0). The quotient is formed with exact integer steps, so a true
    half is never mistaken for a value just below it. NULL when either input is
    NULL or ``den`` is 0.
    """
    scale = 10 ** places
    n = num.cast(WHOLE) * F.lit(scale)
    d = den.cast(WHOLE)
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    quotient = (a - F.pmod(a, b)) / b
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def cents_of(total: Column) -> Column:
    """A two-place decimal as a whole number of cents."""
    return (total * F.lit(100)).cast(WHOLE)


def money_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of money from its exact decimal sum and its count of values."""
    return round_half_away_ratio(cents_of(total), count * F.lit(100), places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; whole numbers in."""
    return round_half_away_ratio(part * F.lit(100), whole, places)


def money_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` for two exact money sums."""
    return round_half_away_ratio(cents_of(part) * F.lit(100), cents_of(whole), places)


def round_value(c: str | Column, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(col_of(c).try_cast(DecimalType(38, 10)), places).cast("double")


def money_value(total: Column) -> Column:
    """An exact two-place decimal sum as a double."""
    return total.cast("double")
