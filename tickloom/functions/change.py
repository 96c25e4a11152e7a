"""Percent change of the latest price from the open.

* The live processor rounds the *ratio* ``(spot - open) / open`` to two places
  with halves away from zero and then multiplies by 100: a whole percent.
* The joined variant rounds ``100 * ratio`` to six places, halves away from
  zero.

Prices have two decimals, so the ratio of two of them is a fraction with a
denominator below 10^12 and lies at least 5e-17 away from any rounding tie
it does not hit exactly.  The quotient is therefore taken at 20 or more
decimal places before the final rounding, which makes the single
``round`` (HALF_UP, away from zero) exact.

A key with one price tick has change 0 (even at a zero open); with more
ticks a zero open gives null.  Nothing ever fails on a repeating quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.schemas import CHANGE_TYPE, EXACT_CHANGE_TYPE


def to_cents(price: Column) -> Column:
    """A scale-2 decimal as an exact bigint number of hundredths."""
    return (price * F.lit(100)).cast("bigint")


def _guard(value: Column, spot: Column, open_: Column, n_prices: Column, out_type) -> Column:
    return (
        F.when(n_prices.isNull() | (n_prices == 0) | spot.isNull() | open_.isNull(), F.lit(None).cast(out_type))
        .when(n_prices == 1, F.lit(0).cast(out_type))
        .otherwise(value.cast(out_type))
    )


def change_pct_rounded(spot: Column, open_: Column, n_prices: Column) -> Column:
    """Whole-percent change as ``decimal(18,2)``: round(ratio, 2) * 100."""
    # decimal(24,12) / decimal(10,2) is computed at scale 23.
    ratio = F.try_divide((spot - open_).cast(DecimalType(24, 12)), open_)
    return _guard(F.round(ratio, 2) * F.lit(100), spot, open_, n_prices, CHANGE_TYPE)


def change_pct_of_cents(spot: Column, open_: Column, n_prices: Column) -> Column:
    """``change_pct_rounded`` of prices given as bigint hundredths, in whole
    numbers, which is several times faster than a decimal quotient."""
    moved, base = F.abs(spot - open_), F.abs(open_)
    # Halves away from zero: floor(100 * moved / base + 1 / 2).
    size = F.call_function("div", moved * F.lit(200) + base, F.nullif(base * F.lit(2), F.lit(0).cast("bigint")))
    falls = (spot < open_) != (open_ < 0)
    return _guard(F.when(falls, -size).otherwise(size), spot, open_, n_prices, CHANGE_TYPE)


def change_pct_exact(spot: Column, open_: Column, n_prices: Column) -> Column:
    """Percent change to six places as ``decimal(18,6)``."""
    # decimal(26,12) / decimal(10,2) is computed at scale 22.
    pct = F.try_divide(((spot - open_) * F.lit(100)).cast(DecimalType(26, 12)), open_)
    return _guard(F.round(pct, 6), spot, open_, n_prices, EXACT_CHANGE_TYPE)
