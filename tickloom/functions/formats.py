"""Text formats of published quotes.

Quotes are published as JSON with camelCase field names and nulls written
out.  The unified processor writes its update time as an ISO-8601 UTC
instant; the joined variant writes a local date-time without fraction.
Trade dates are ``yyyy-MM-dd`` in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def utc_wall_clock(ts: Column) -> Column:
    """A ``timestamp`` (an instant) as the ``timestamp_ntz`` wall clock in UTC,
    whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def instant_text(ts: Column) -> Column:
    """ISO-8601 instant in UTC ending in ``Z``: no fraction when the
    microseconds are zero, milliseconds when they are a multiple of 1000,
    otherwise microseconds."""
    wall = utc_wall_clock(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.date_format(wall, ".SSS"))
        .otherwise(F.date_format(wall, ".SSSSSS"))
    )
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z"))


def local_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a timestamp's UTC wall clock (or of a
    ``timestamp_ntz`` as it is), fraction dropped."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def quote_key_json(market: Column, ticker: Column, trade_date: Column) -> Column:
    """``{"market":M,"ticker":T,"tradeDate":"yyyy-MM-dd"}``."""
    return F.to_json(
        F.struct(market.alias("market"), ticker.alias("ticker"), date_text(trade_date).alias("tradeDate")),
        _JSON_OPTIONS,
    )


def quote_value_json(q: dict[str, Column], last_upd_text: Column) -> Column:
    """JSON value of a quote, fields in published order, nulls kept.

    ``q`` maps the snake_case quote columns to columns; decimals and ``ver``
    are written as JSON numbers.
    """
    return F.to_json(
        F.struct(
            q["market"].alias("market"),
            q["ticker"].alias("ticker"),
            date_text(q["trade_date"]).alias("tradeDate"),
            q["spot"].alias("spot"),
            q["open"].alias("open"),
            q["low"].alias("low"),
            q["high"].alias("high"),
            q["close"].alias("close"),
            q["change"].alias("change"),
            q["volume"].alias("volume"),
            q["ver"].alias("ver"),
            last_upd_text.alias("lastUpdDate"),
        ),
        _JSON_OPTIONS,
    )
