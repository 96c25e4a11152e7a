"""Keys and formats of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.formats import date_text, instant_text, local_text, quote_key_json, utc_wall_clock
from tickloom.schemas import KEY


def quote_key(ticks: DataFrame) -> DataFrame:
    """Every tick keyed by the instrument-day read from its value.

    ``quote_key`` is the JSON key the quotes are published under;
    ``record_key`` is the record's own key as text (it is not used for
    grouping, only shown for comparison).  Needs a ``key`` column.
    """
    return ticks.select(
        "topic",
        "partition",
        "offset",
        *KEY,
        quote_key_json(F.col("market"), F.col("ticker"), F.col("trade_date")).alias("quote_key"),
        F.col("key").cast("string").alias("record_key"),
    )


def fold_case(c: str):
    """Upper-case form of a key part by Unicode rules, spaces kept."""
    return F.upper(F.col(c))


def key_case_fold(ticks: DataFrame) -> DataFrame:
    """Distinct exact keys with their case-folded form and the number of
    exact keys sharing it.  A key with a null part matches nothing."""
    keys = ticks.select(*KEY).distinct()
    has_null = F.col("market").isNull() | F.col("ticker").isNull() | F.col("trade_date").isNull()
    keys = keys.select(
        *KEY,
        F.when(~has_null, fold_case("market")).alias("market_folded"),
        F.when(~has_null, fold_case("ticker")).alias("ticker_folded"),
        # Keys with a null part get a group of their own.
        F.when(has_null, F.struct(*KEY)).alias("_alone"),
    )
    w = Window.partitionBy("market_folded", "ticker_folded", "trade_date", "_alone")
    return keys.select(*KEY, "market_folded", "ticker_folded", F.count(F.lit(1)).over(w).alias("variants"))


def time_formats(ticks: DataFrame) -> DataFrame:
    """Trade date and record time of each tick in the published formats."""
    return ticks.select(
        "topic",
        "partition",
        "offset",
        date_text(F.col("trade_date")).alias("trade_date_text"),
        instant_text(F.col("timestamp")).alias("instant_text"),
        local_text(utc_wall_clock(F.col("timestamp"))).alias("local_text"),
    )
