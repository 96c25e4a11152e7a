"""Current quotes per instrument-day, and the per-feed summaries they are
made of.

All functions take a *tick* DataFrame (key columns, ``kind``, ``price``,
``volume`` and the columns of the tick order) and return one row per key.
Keys compare exactly (case and spaces matter) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.change import change_pct_exact, change_pct_rounded
from tickloom.operators.fold import TickOrder, record_order, summarize
from tickloom.operators.joins import join_on_keys
from tickloom.schemas import KEY, PRICE_TYPE, RAW_VOLUME_TYPE


def _clock(clock: Column | None) -> Column:
    return clock if clock is not None else F.current_timestamp()


def quote_snapshot(
    ticks: DataFrame,
    order: TickOrder | None = None,
    clock: Column | None = None,
    raw_units: bool = False,
) -> DataFrame:
    """The quote of every key after all its ticks (``QUOTE_COLUMNS``).

    open/low/high/spot come from price ticks, volume is the latest volume
    tick, ``ver`` counts all ticks, ``change`` is the whole-percent change and
    ``close`` is always null.  With ``raw_units`` the volume is written as its
    unscaled integer (100 times the true volume), as existing consumers of
    the published quotes read it.
    """
    s = summarize(ticks, order or record_order())
    volume = (F.col("volume") * F.lit(100)).cast(RAW_VOLUME_TYPE) if raw_units else F.col("volume")
    return s.select(
        *KEY,
        "spot",
        "open",
        "low",
        "high",
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_rounded(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change"),
        volume.alias("volume"),
        F.col("ver").cast("bigint").alias("ver"),
        _clock(clock).alias("last_upd_date"),
    )


def quote_snapshot_case_folded(ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None) -> DataFrame:
    """Quotes whose market and ticker match ignoring letter case: ticks are
    grouped by their upper-case forms (Unicode rules; spaces kept), which
    are also the output key."""
    folded = ticks.withColumn("market", F.upper("market")).withColumn("ticker", F.upper("ticker"))
    return quote_snapshot(folded, order, clock)


def quote_snapshot_dedup(
    ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None
) -> DataFrame:
    """Quotes counting each delivered record once: a replayed record gives an
    identical tick, and identical ticks count as one."""
    return quote_snapshot(ticks.distinct(), order, clock)


def _measure_summary(ticks: DataFrame, kind: str, order: TickOrder | None) -> DataFrame:
    return summarize(ticks.where(F.col("kind") == kind), order or record_order())


def price_open(ticks: DataFrame, order: TickOrder | None = None) -> DataFrame:
    """Price of the first price tick per key."""
    return _measure_summary(ticks, "price", order).select(*KEY, "open")


def price_low(ticks: DataFrame) -> DataFrame:
    """Lowest price per key."""
    return ticks.where(F.col("kind") == "price").groupBy(*KEY).agg(F.min("price").alias("low"))


def price_high(ticks: DataFrame) -> DataFrame:
    """Highest price per key."""
    return ticks.where(F.col("kind") == "price").groupBy(*KEY).agg(F.max("price").alias("high"))


def price_spot(ticks: DataFrame, order: TickOrder | None = None) -> DataFrame:
    """Price of the last price tick per key."""
    return _measure_summary(ticks, "price", order).select(*KEY, "spot")


def volume_latest(ticks: DataFrame, order: TickOrder | None = None) -> DataFrame:
    """Volume of the last volume tick per key; volumes are running totals,
    so the latest replaces earlier ones even when smaller."""
    return _measure_summary(ticks, "volume", order).select(*KEY, "volume")


def quote_version(ticks: DataFrame) -> DataFrame:
    """Number of price and volume ticks per key, repeats included."""
    return ticks.where(F.col("kind").isin("price", "volume")).groupBy(*KEY).agg(F.count(F.lit(1)).alias("ver"))


def change_table(ticks: DataFrame, exact: bool, order: TickOrder | None = None) -> DataFrame:
    """open, spot, number of price ticks and the percent change per key with
    a price tick: whole percent, or six places when ``exact``."""
    s = _measure_summary(ticks, "price", order)
    fn = change_pct_exact if exact else change_pct_rounded
    return s.select(
        *KEY, "open", "spot", F.col("n_prices").alias("n"), fn(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change")
    )


def _local_clock(clock: Column | None) -> Column:
    return clock if clock is not None else F.localtimestamp()


def price_table(ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None) -> DataFrame:
    """Price summary as the joined variant keeps it: open, low, high, spot,
    change to six places, ``ver`` = number of price ticks, null close."""
    s = _measure_summary(ticks, "price", order)
    return s.select(
        *KEY,
        "spot",
        "open",
        "low",
        "high",
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_exact(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change"),
        F.col("n_prices").cast("bigint").alias("ver"),
        _local_clock(clock).alias("last_upd_date"),
    )


def volume_table(ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None) -> DataFrame:
    """Volume summary as the joined variant keeps it: latest volume and a
    version fixed at 1."""
    s = _measure_summary(ticks, "volume", order)
    return s.select(*KEY, "volume", F.lit(1).cast("bigint").alias("ver"), _local_clock(clock).alias("last_upd_date"))


def quote_inner_join(ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None) -> DataFrame:
    """Quotes of keys with both a price and a volume: price_table joined with
    volume_table on the exact key, ``ver`` = price ticks + 1.

    Both sides come from one aggregate over all ticks (the price and volume
    summaries share the key), so the join costs no extra shuffle; keys
    missing either side are filtered out.
    """
    s = summarize(ticks, order or record_order())
    return s.where((F.col("n_prices") > 0) & (F.col("n_volumes") > 0)).select(
        *KEY,
        "spot",
        "open",
        "low",
        "high",
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_exact(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change"),
        "volume",
        (F.col("n_prices") + F.lit(1)).cast("bigint").alias("ver"),
        _local_clock(clock).alias("last_upd_date"),
    )


def quote_outer_merge(ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None) -> DataFrame:
    """Quotes from separately kept price and volume states, full-outer
    merged by key; ``ver`` = price ticks + volume ticks.

    The price summary and the volume summary are separate aggregates (as
    two stores would keep them) joined on the exact key.
    """
    return quote_outer_merge_feeds(
        ticks.where(F.col("kind") == "price"), ticks.where(F.col("kind") == "volume"), order, clock
    )


def quote_outer_merge_feeds(
    price_ticks: DataFrame, volume_ticks: DataFrame, order: TickOrder | None = None, clock: Column | None = None
) -> DataFrame:
    """``quote_outer_merge`` over the two feeds given separately."""
    o = order or record_order()
    p = summarize(price_ticks, o).select(*KEY, "open", "low", "high", "spot", "n_prices")
    v = summarize(volume_ticks, o).select(*KEY, "volume", "n_volumes")
    m = join_on_keys(p, v, KEY, "full")
    return m.select(
        *KEY,
        "spot",
        "open",
        "low",
        "high",
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_rounded(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change"),
        "volume",
        (F.coalesce(F.col("n_prices"), F.lit(0)) + F.coalesce(F.col("n_volumes"), F.lit(0))).cast("bigint").alias("ver"),
        _clock(clock).alias("last_upd_date"),
    )

