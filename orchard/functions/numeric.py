"""Exact arithmetic helpers.

Sums of money and ratio rounding are done in decimal or integer arithmetic so that the
result does not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals with this many fractional digits, well beyond the cents
# the data carries, so that per-row conversion never rounds.
MONEY_TYPE = "decimal(28,8)"


def exact_money(col: Column | str) -> Column:
    """A double amount as an exact decimal (its shortest decimal representation)."""
    return F.col(col).cast(MONEY_TYPE) if isinstance(col, str) else col.cast(MONEY_TYPE)


def round_money(total: Column) -> Column:
    """Round a decimal total half away from zero to cents and return it as a double."""
    return F.round(total, 2).cast("double")


def ratio_rounded(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` for integers, rounded half away from zero to ``scale`` decimals.

    Computed as ``sign(num) * floor((2 * 10^scale * |num| + den) / (2 * den)) / 10^scale``
    in integer arithmetic, so a mean such as 1.005 rounds to 1.01 exactly; null when ``den``
    is 0 or null.
    """
    factor = 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = F.call_function("div", F.abs(n) * (2 * factor) + d, F.nullif(d * 2, F.lit(0)))
    value = F.signum(n) * scaled / F.lit(factor)
    return F.when(d > 0, value.cast("double"))


def int_or_zero(col: Column) -> Column:
    """Text to a 64-bit integer; absent, empty or non-integer text counts as 0."""
    return F.coalesce(col.try_cast("bigint"), F.lit(0).cast("bigint"))


def whole_or_zero(col: Column) -> Column:
    """Digits with an optional minus sign to a 64-bit integer; any other text counts as 0."""
    return int_or_zero(F.when(col.rlike(r"\A-?[0-9]+\z"), col))


def decimal_or_zero(col: Column) -> Column:
    """Text to a double; text that is absent or not a plain decimal number counts as 0."""
    number = F.when(col.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), col)
    return F.coalesce(number.try_cast("double"), F.lit(0.0))


def tenths_celsius_to_fahrenheit(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, ``v * 0.1 * 9/5 + 32``.

    ``v * 0.18`` has at most two decimals, so the decimal result is exact and already
    rounded to two places.
    """
    return (tenths.cast("decimal(20,0)") * F.lit(0.18).cast("decimal(4,2)") + F.lit(32)).cast("double")
