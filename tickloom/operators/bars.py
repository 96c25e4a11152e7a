"""Bars and daily history from ticks and quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.change import change_pct_exact, change_pct_rounded
from tickloom.operators.fold import record_order, summarize
from tickloom.operators.history import in_chunks, running_state, time_chunk
from tickloom.operators.joins import join_on_keys
from tickloom.operators.quotes import price_open
from tickloom.schemas import KEY, VOLUME_TYPE

FIVE_MINUTES = 300
BAR_COLUMNS = [*KEY, "bar_start", "open", "high", "low", "close", "traded", "ticks"]
DAY_COLUMNS = [*KEY, "company_name", "open", "low", "high", "close", "volume", "prev_date", "prev_close", "change"]


def bar_start(timestamp: Column, seconds: int) -> Column:
    """``timestamp`` rounded down to a multiple of ``seconds`` since 1970."""
    micros = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(timestamp) / F.lit(micros)) * micros).cast("bigint"))


def intraday_bars(ticks: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """One row per instrument-day and period with a tick (``BAR_COLUMNS``).

    Volumes are running totals of the day, so what a bar traded is its last
    total less the last one before it, however many bars lie between; it is
    negative where the total was corrected downward.  Bars without volume
    ticks traded 0, and bars without price ticks have no prices.

    Ticks are folded to bars before they are shuffled, and only bars are put
    in order, so a busy instrument-day is no larger than the day has periods.
    """
    bars = summarize(ticks.withColumn("bar_start", bar_start(F.col("timestamp"), seconds)), record_order(), key=[*KEY, "bar_start"])
    earlier = Window.partitionBy(*KEY).orderBy("bar_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("volume", ignorenulls=True).over(earlier), F.lit(0))
    traded = F.coalesce(F.col("volume") - before, F.lit(0)).cast("decimal(16,2)")
    return bars.select(*KEY, "bar_start", "open", "high", "low", F.col("spot").alias("close"), traded.alias("traded"), F.col("ver").alias("ticks"))


def traded_volumes(volumes: DataFrame) -> DataFrame:
    """Volume ticks with ``traded``, what was traded since the tick before,
    and ``total``, the day's total up to then.

    A smaller total later on corrects all earlier ones, so the total at a tick
    is the least from there to the end of the day; negative ones count as 0.
    Nothing traded is therefore ever negative, and a repeated tick adds 0.

    The busiest instrument-days are cut into ranges of time, each of which
    needs two figures of the others: the last total before it and the least
    after it."""
    part = [*KEY, "_chunk"]
    t = in_chunks(volumes.withColumn("own", F.greatest("volume", F.lit(0).cast(VOLUME_TYPE))), KEY, time_chunk())
    backwards = Window.partitionBy(*part).orderBy(*[c.desc() for c in record_order().columns])
    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    local = t.withColumn("total", F.min("own").over(backwards.rowsBetween(*up_to_here))).withColumn("previous", F.lead("total").over(backwards))

    ranges = summarize(t.where("_chunk is not null"), record_order(), key=part, maxima={"below": -F.col("own")})
    from_last = Window.partitionBy(*KEY).orderBy(F.desc("_chunk"))
    least = F.min(-F.col("below"))
    around = ranges.select(
        *part,
        least.over(from_last.rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
        F.lead(F.greatest("volume", F.lit(0).cast(VOLUME_TYPE))).over(from_last).alias("last_before"),
        least.over(from_last.rowsBetween(*up_to_here)).alias("from_here"),
    )
    before = F.when(F.col("previous").isNotNull(), F.least("previous", "later")).when(F.col("last_before").isNotNull(), F.least("last_before", "from_here"))
    placed = join_on_keys(local, around, part, "left").withColumn("total", F.least("total", "later"))
    traded = (F.col("total") - F.coalesce(before, F.lit(0).cast(VOLUME_TYPE))).cast(VOLUME_TYPE)
    return placed.select(*volumes.columns, "total", traded.alias("traded"))


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average price and traded volume of every
    instrument-day with both a price and a volume.

    What was traded up to a volume tick counts at the latest price before it,
    or at the first price if none came before.  Without any trade the average
    is null."""
    volumes = traded_volumes(running_state(ticks).where("kind = 'volume'"))
    days = volumes.groupBy(*KEY).agg(
        F.sum(F.col("traded") * F.col("s_spot")).alias("money"),
        F.sum(F.when(F.col("s_spot").isNull(), F.col("traded"))).alias("unpriced"),
        F.max("total").alias("volume"),
    )
    both = join_on_keys(days, price_open(ticks), KEY)
    money = F.coalesce("money", F.lit(0)) + F.coalesce(F.col("unpriced") * F.col("open"), F.lit(0))
    vwap = F.try_divide(money.cast("double"), F.col("volume").cast("double"))
    return both.select(*KEY, vwap.alias("vwap"), F.col("volume").cast(VOLUME_TYPE).alias("volume"))


def company_names(profiles: DataFrame) -> DataFrame:
    """``market, ticker, company_name`` of the latest version of each profile."""
    latest = F.max_by(F.struct("company_name"), F.struct("ver", "lastupd"))
    return profiles.groupBy("market", "ticker").agg(latest["company_name"].alias("company_name"))


def daily_history(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per instrument and day with a price (``DAY_COLUMNS``), from the
    day's last quote.

    ``prev_date`` is the instrument's last earlier day with a price, and
    ``change`` the percent change from its close to six places, null without
    such a day or after a close of 0.  Instruments without a profile have no
    company name.
    """
    earlier = Window.partitionBy("market", "ticker").orderBy("trade_date")
    days = quotes.where("spot is not null").select(
        *KEY, "open", "low", "high", F.col("spot").alias("close"), "volume",
        F.lag("trade_date").over(earlier).alias("prev_date"), F.lag("spot").over(earlier).alias("prev_close"),
    )
    # Two prices are compared, so the rule for a single one does not apply.
    change = change_pct_exact(F.col("close"), F.col("prev_close"), F.lit(2))
    return days.join(company_names(profiles), ["market", "ticker"], "left").withColumn("change", change).select(*DAY_COLUMNS)


def daily_indicators(days: DataFrame, n_days: int = 20) -> DataFrame:
    """Rolling figures over an instrument's last ``n_days`` days of
    ``daily_history``, null until there are that many: average close,
    volatility (sample standard deviation of the changes), high, low, and the
    day's volume relative to the average."""
    window = Window.partitionBy("market", "ticker").orderBy("trade_date").rowsBetween(1 - n_days, Window.currentRow)
    is_full = F.count("*").over(window) == n_days
    mean = lambda column: F.avg(F.col(column).cast("double")).over(window)
    figures = {
        "avg_close": mean("close"),
        "volatility": F.stddev_samp(F.col("change").cast("double")).over(window),
        "high": F.max("high").over(window),
        "low": F.min("low").over(window),
        "rel_volume": F.try_divide(F.col("volume").cast("double"), mean("volume")),
    }
    return days.select(*KEY, "close", "change", *[F.when(is_full, figure).alias(name) for name, figure in figures.items()])


def market_breadth(ticks: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Per market, day and period with a price tick, how many instruments
    stand above (``up``), below (``down``) or at (``flat``) their first price,
    and the mean of their changes.

    An instrument counts from its first price on.  In each period only the
    instruments with ticks are looked at: what they add to or take from the
    counts is summed per market and then added up over the day."""
    prices = ticks.where("kind = 'price'").withColumn("bar_start", bar_start(F.col("timestamp"), seconds))
    bars = summarize(prices, record_order(), key=[*KEY, "bar_start"])
    in_order = Window.partitionBy(*KEY).orderBy("bar_start")
    first = F.first("open").over(in_order)
    change = change_pct_rounded(F.col("spot"), first, F.sum("n_prices").over(in_order))
    states = {"up": F.col("spot") > first, "down": F.col("spot") < first, "flat": F.col("spot") == first}
    now = {name: state.cast("bigint") for name, state in states.items()} | {"total": F.coalesce(change, F.lit(0)), "known": change.isNotNull().cast("bigint")}
    stand = bars.select(*KEY, "bar_start", *[value.alias(name) for name, value in now.items()])
    moved = stand.select(*KEY, "bar_start", *[(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in now])
    market = ["market", "trade_date"]
    sums = moved.groupBy(*market, "bar_start").agg(*[F.sum(c).alias(c) for c in now])
    so_far = lambda c: F.sum(c).over(Window.partitionBy(*market).orderBy("bar_start"))
    mean = F.try_divide(so_far("total").cast("double"), so_far("known"))
    return sums.select(*market, "bar_start", *[so_far(c).alias(c) for c in states], mean.alias("mean_change"))
