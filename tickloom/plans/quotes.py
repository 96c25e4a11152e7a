"""Quote jobs over the feed topics under a folder of tables.

Each job decodes the feed records once (``tickloom.sources.feeds``) and
folds the ticks per instrument-day (``tickloom.operators``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formats import instant_text, quote_key_json, quote_value_json
from tickloom.operators import bars, history, quotes, reconcile
from tickloom.operators.fold import record_order, summarize
from tickloom.plans.feeds import ticks
from tickloom.plans.tables import materialize, new_folder, table
from tickloom.sources import sinks
from tickloom.schemas import KEY, PRICE_TYPE
from tickloom.functions.change import change_pct_rounded


def quote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current consolidated quote per market, ticker and trading day."""
    return quotes.quote_snapshot(ticks(spark, root))


def quote_snapshot_raw_units(spark: SparkSession, root: str) -> DataFrame:
    """Current quote with volume in the unscaled units existing consumers read."""
    return quotes.quote_snapshot(ticks(spark, root), raw_units=True)


def quote_snapshot_case_folded(spark: SparkSession, root: str) -> DataFrame:
    """Current quote per instrument-day, market and ticker matched ignoring case."""
    return quotes.quote_snapshot_case_folded(ticks(spark, root))


def quote_snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Current quote counting each delivered record once."""
    return quotes.quote_snapshot_dedup(ticks(spark, root))


def price_open(spark: SparkSession, root: str) -> DataFrame:
    return quotes.price_open(ticks(spark, root, ("price",)))


def price_low(spark: SparkSession, root: str) -> DataFrame:
    return quotes.price_low(ticks(spark, root, ("price",)))


def price_high(spark: SparkSession, root: str) -> DataFrame:
    return quotes.price_high(ticks(spark, root, ("price",)))


def price_spot(spark: SparkSession, root: str) -> DataFrame:
    return quotes.price_spot(ticks(spark, root, ("price",)))


def volume_latest(spark: SparkSession, root: str) -> DataFrame:
    return quotes.volume_latest(ticks(spark, root, ("volume",)))


def quote_version(spark: SparkSession, root: str) -> DataFrame:
    return quotes.quote_version(ticks(spark, root))


def price_table(spark: SparkSession, root: str) -> DataFrame:
    """Price summary as the joined variant keeps it."""
    return quotes.price_table(ticks(spark, root, ("price",)))


def volume_table(spark: SparkSession, root: str) -> DataFrame:
    """Volume summary as the joined variant keeps it."""
    return quotes.volume_table(ticks(spark, root, ("volume",)))


def quote_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of keys with both a price and a volume (joined variant)."""
    return quotes.quote_inner_join(ticks(spark, root))


def quote_outer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Quotes from price and volume states merged by key."""
    # Each feed is decoded in its own branch, so no record is decoded twice.
    return quotes.quote_outer_merge_feeds(ticks(spark, root, ("price",)), ticks(spark, root, ("volume",)))


def change_pct_rounded_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole-percent change from the open per instrument-day."""
    return quotes.change_table(ticks(spark, root, ("price",)), exact=False)


def change_pct_exact_table(spark: SparkSession, root: str) -> DataFrame:
    """Percent change from the open to six places per instrument-day."""
    return quotes.change_table(ticks(spark, root, ("price",)), exact=True)


def quote_changelog(spark: SparkSession, root: str) -> DataFrame:
    """One full quote per tick: the history the live processor publishes."""
    return history.quote_changelog(materialize(ticks(spark, root)))


def quote_join_changelog(spark: SparkSession, root: str) -> DataFrame:
    """History of the joined variant."""
    return history.quote_join_changelog(materialize(ticks(spark, root)))


def quote_asof_carry(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with the latest price and volume of its key at that moment."""
    return history.asof_carry(materialize(ticks(spark, root)))


def quote_json(spark: SparkSession, root: str) -> DataFrame:
    """Key and value JSON of every current quote, stamped with the time of
    the key's last tick."""
    t = ticks(spark, root)
    s = summarize(t, record_order(), maxima={"last_ts": F.col("timestamp")})
    q = {
        "market": F.col("market"),
        "ticker": F.col("ticker"),
        "trade_date": F.col("trade_date"),
        "spot": F.col("spot"),
        "open": F.col("open"),
        "low": F.col("low"),
        "high": F.col("high"),
        "close": F.lit(None).cast(PRICE_TYPE),
        "change": change_pct_rounded(F.col("spot"), F.col("open"), F.col("n_prices")),
        "volume": F.col("volume"),
        "ver": F.col("ver").cast("bigint"),
    }
    return s.select(
        *KEY,
        quote_key_json(F.col("market"), F.col("ticker"), F.col("trade_date")).alias("key"),
        quote_value_json(q, instant_text(F.col("last_ts"))).alias("value"),
    )





def write_quote_snapshot(spark: SparkSession, root: str, out_root: str) -> str:
    """Write the current quotes as a new generation of the quote table under
    ``out_root`` (readers take the newest complete one); returns its path."""
    return sinks.write_generation(quote_snapshot(spark, root), out_root)


def current_quotes(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The newest complete generation of the quote table, if any."""
    return sinks.read_latest(spark, out_root)


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticks recorded after their trade date, per instrument-day and delay."""
    return reconcile.late_ticks(ticks(spark, root))


def feed_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Instrument-days whose quote from the feed topics differs from the
    quote folded from the change log (both with keys compared exactly)."""
    from tickloom.plans.cdc import cdc_quote_snapshot

    return reconcile.reconcile(quote_snapshot(spark, root), cdc_quote_snapshot(spark, root))


def intraday_bar_job(spark: SparkSession, root: str, seconds: int = bars.FIVE_MINUTES) -> DataFrame:
    """Open, high, low, close and traded volume of every five minutes, for
    charts and backtests."""
    return bars.intraday_bars(ticks(spark, root), seconds)


def write_daily_history(history_: DataFrame, out_root: str) -> str:
    """Add days to the history under ``out_root``, or replace those that it
    has: readers take each day from the newest complete run that wrote it."""
    return sinks.write_generation(history_, out_root, partition_by=["trade_date"])


def read_daily_history(spark: SparkSession, out_root: str) -> DataFrame | None:
    rows = sinks.read_newest_parts(spark, out_root, "trade_date")
    return rows if rows is None else rows.select(*bars.DAY_COLUMNS)


def daily_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Closing price, change from the previous close, volume and company name
    per instrument and trading day, written as a table by day."""
    out_root = new_folder(spark, "daily-history")
    write_daily_history(bars.daily_history(quote_snapshot(spark, root), table(spark, root, "company_profile")), out_root)
    return read_daily_history(spark, out_root)


def daily_indicator_job(spark: SparkSession, root: str, n_days: int = 20) -> DataFrame:
    """Rolling average, volatility, high, low and relative volume of every
    instrument's daily history, for screens and backtests."""
    return bars.daily_indicators(bars.daily_history(quote_snapshot(spark, root), table(spark, root, "company_profile")), n_days)


def market_breadth_job(spark: SparkSession, root: str, seconds: int = bars.FIVE_MINUTES) -> DataFrame:
    """How many instruments of a market stand above or below their opening
    price, every five minutes."""
    return bars.market_breadth(ticks(spark, root, ("price",)), seconds)


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price per instrument-day, the usual benchmark
    for trades."""
    return bars.daily_vwap(materialize(ticks(spark, root)))
