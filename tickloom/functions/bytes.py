"""Decoding of captured column values.

The change capture writes ``numeric`` columns as big-endian two's-complement
unscaled integers, ``date`` columns as days since 1970-01-01 and
``timestamp`` columns as microseconds of local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_hex(b: Column | str) -> Column:
    """Bytes as upper-case hexadecimal text."""
    return F.hex(_col(b))


def unscaled_integer(b: Column | str) -> Column:
    """Big-endian two's-complement integer held in 1 to 8 bytes, as bigint.

    The hex text is sign-extended to 16 digits and read as a signed base-16
    number.  Empty or longer byte strings give null.
    """
    b = _col(b)
    h = F.hex(b)
    pad = F.when(F.substring(h, 1, 1) >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    n = F.length(b)
    return F.when((n >= 1) & (n <= 8), F.conv(F.lpad(h, 16, pad), 16, -10).cast("bigint"))


def scale_unscaled(unscaled: Column, precision: int, scale: int = 2) -> Column:
    """An unscaled integer read at ``scale`` as ``decimal(precision, scale)``.

    The division by a power of ten is exact; values that do not fit the
    target type become null instead of failing the job.
    """
    wide = unscaled.cast(DecimalType(20, 0)) / F.lit(10**scale)
    return wide.try_cast(DecimalType(precision, scale))


def price_decimal(b: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Captured numeric bytes as ``decimal(precision, scale)`` (scale 2 for
    both prices and volumes)."""
    return scale_unscaled(unscaled_integer(b), precision, scale)


# Range of Spark dates and timestamps: 0001-01-01 to 9999-12-31, as days and
# as microseconds since 1970-01-01.
MIN_DAYS, MAX_DAYS = -719162, 2932896
MIN_MICROS, MAX_MICROS = -62135596800000000, 253402300799999999


def epoch_date(days: Column | str) -> Column:
    """Days since 1970-01-01 (proleptic Gregorian) as a date; null outside
    the years 1 to 9999 rather than failing on a corrupt value."""
    d = _col(days)
    return F.when(d.between(MIN_DAYS, MAX_DAYS), F.date_from_unix_date(d))


def local_micros(micros: Column | str) -> Column:
    """Microseconds of local time since 1970-01-01 as ``timestamp_ntz``.

    No time zone is applied, so the wall-clock value is kept as captured.
    Values outside the years 1 to 9999 give null.
    """
    m = _col(micros)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(m.between(MIN_MICROS, MAX_MICROS), F.timestamp_add("MICROSECOND", m, epoch))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` wall clock, with
    no time zone applied (so the order of wall clocks is kept exactly)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def epoch_millis(millis: Column | str) -> Column:
    """Milliseconds since the epoch as a timestamp (an instant); null
    outside the years 1 to 9999."""
    m = _col(millis)
    return F.when(m.between(MIN_MICROS // 1000, MAX_MICROS // 1000), F.timestamp_millis(m))
