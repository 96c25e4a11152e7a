"""Live quote processors on Structured Streaming.

Two kinds of state:

* **Per-tick emission** (the unified and the split processor): the quote of
  a key must be published after *every* tick.  Spark's streaming aggregates
  emit once per key per micro-batch, so this fold is an
  ``applyInPandasWithState``: each call receives the micro-batch's ticks of a
  group of instruments on one day, sorts them in tick order, folds them with
  vectorized cumulative operations on integer cents starting from the stored
  quotes, emits one row per tick and stores the new quotes.  Across micro-batches
  ticks are applied in arrival order, as a record-at-a-time processor
  would apply them.
* **Per-batch tables** (current quotes, per-feed summaries, the joined
  variant): plain streaming aggregates in ``update`` mode, which emit each
  changed key once per micro-batch and follow tick order even when records
  arrive out of order.

Neither sets a watermark: a quote's key includes its trade date and a late
tick still updates its own day, so state lives as long as the job.  Use the
RocksDB state store provider for large key counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.change import change_pct_exact, change_pct_of_cents, change_pct_rounded, to_cents
from tickloom.functions.formats import instant_text, local_text, quote_key_json, quote_value_json
from tickloom.operators.fold import TickOrder, record_order, summarize
from tickloom.schemas import KEY, PRICE_TYPE, VOLUME_TYPE

# Functions of this module run inside Python workers: pickle them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cents travel as doubles (exact below 2**53, which covers decimal(15,2));
# missing values are NaN.
_FOLDED = {
    "topic": "string", "partition": "int", "offset": "bigint", "market": "string", "ticker": "string",
    "open_c": "double", "low_c": "double", "high_c": "double", "spot_c": "double", "np": "bigint", "volume_c": "double", "ver": "bigint",
    "ts_us": "bigint", "last_spot_c": "double", "last_np": "bigint",
}

# Spark takes the rows of a stateful function one by one, at a cost far above
# the fold's own, so each of them holds many ticks: an array for each column.
FOLD_OUTPUT = "trade_date date, " + ", ".join(f"`{c}` array<{kind}>" for c, kind in _FOLDED.items())

#: Ticks in one row of the fold's output.
TICKS_PER_ROW = 4096

#: Ticks of a group that are folded at once.  Their quotes take ten times the
#: memory of the ticks, so a busy instrument's are not all made together.
TICKS_AT_ONCE = 64 * TICKS_PER_ROW

# The quotes of one group of instruments on one day, column by column: a list
# each, all in the same order.
_STATE_FIELDS = ["open_c", "low_c", "high_c", "spot_c", "np", "volume_c", "nv", "ver"]

FOLD_STATE = "market array<string>, ticker array<string>, " + ", ".join(f"{c} array<bigint>" for c in _STATE_FIELDS)

#: Groups that the instruments of a trade date are spread over.  A call of the
#: fold costs milliseconds whatever it is given, so it is given many keys.
GROUPS_PER_DATE = 32


def _numbered(names: list[np.ndarray], known: dict[tuple, int]) -> np.ndarray:
    """The number of each row's names in ``known``, which new names join."""
    row = np.zeros(len(names[0]), dtype="int64")
    for column in names:
        code, found = pd.factorize(column, use_na_sentinel=False)
        row = row * len(found) + code
    code, found = pd.factorize(row)
    _, first = np.unique(code, return_index=True)
    keys = zip(*[[None if name != name else name for name in column[first]] for column in names])
    return np.array([known.setdefault(key, len(known)) for key in keys], dtype="int32")[code]


def _packed(chunks: Iterator[pd.DataFrame], instruments: dict[tuple, int], topics: dict[tuple, int]) -> dict[str, np.ndarray]:
    """The ticks as plain numbers, some 50 bytes each, which is all that is
    held of them at once."""
    parts = {}
    for pdf in chunks:
        if not len(pdf):
            continue
        numbers = {c: pdf[c].to_numpy() for c in ("partition", "offset", "ts_us")}
        numbers |= {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in ("price_c", "volume_c")}
        numbers["code"] = _numbered([pdf[c].to_numpy(dtype=object) for c in ("market", "ticker")], instruments)
        numbers["topic"] = _numbered([pdf["topic"].to_numpy(dtype=object)], topics)
        for c, a in numbers.items():
            # A copy, as the array may be a view that keeps the whole chunk.
            parts.setdefault(c, []).append(a.copy())
    return {c: np.concatenate(parts.pop(c)) for c in list(parts)}


def _state_list(a: np.ndarray) -> list:
    return [None if x != x else int(x) for x in a.tolist()]


def fold_ticks(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch's ticks of one group of instruments to their
    stored quotes.

    The ticks are sorted once and then folded ``TICKS_AT_ONCE`` at a time, each
    stretch from the quotes that the one before it left.  Yields the quote
    after each tick, ``TICKS_PER_ROW`` of them in a row.
    """
    known = list(state.get) if state.exists else [[]] * (2 + len(_STATE_FIELDS))
    instruments = {name: i for i, name in enumerate(zip(known[0], known[1]))}
    topics: dict[tuple, int] = {}
    ticks = _packed(chunks, instruments, topics)
    if not ticks:
        return
    # Stored instruments come first and keep their numbers; new ones follow.
    new = len(instruments) - len(known[0])
    now = {}
    for name, values in zip(_STATE_FIELDS, known[2:]):
        unset = 0.0 if name in ("np", "nv", "ver") else np.nan
        now[name] = np.concatenate([np.array(values, dtype="float64"), np.full(new, unset)])
    market, ticker = (np.array(names, dtype=object) for names in zip(*instruments))
    topic = np.array([name for name, in topics], dtype=object)

    # By instrument, then (record time, topic, partition, offset).
    topic_rank = np.argsort(np.argsort(topic))[ticks["topic"]]
    order = np.lexsort((ticks["offset"], ticks["partition"], topic_rank, ticks["ts_us"], ticks["code"]))
    for at in range(0, len(order), TICKS_AT_ONCE):
        stretch = {c: a[order[at : at + TICKS_AT_ONCE]] for c, a in ticks.items()}
        code = stretch.pop("code")
        out = {"topic": topic[stretch["topic"]], "partition": stretch["partition"], "offset": stretch["offset"]}
        out |= {"market": market[code], "ticker": ticker[code], "ts_us": stretch["ts_us"]}
        out |= _fold_stretch(code, stretch["price_c"], stretch["volume_c"], now)
        cuts = range(0, len(code), TICKS_PER_ROW)
        yield pd.DataFrame({"trade_date": [key[0]] * len(cuts)} | {c: [out[c][i : i + TICKS_PER_ROW] for i in cuts] for c in _FOLDED})
    state.update((market.tolist(), ticker.tolist(), *[_state_list(now[c]) for c in _STATE_FIELDS]))


def _fold_stretch(code: np.ndarray, p: np.ndarray, v: np.ndarray, now: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The quotes after each of some ticks, sorted by instrument (``code``) and
    in tick order; ``now`` holds the quotes before them and then after them.

    Plain numpy over all of them at once: cumulative minimum and maximum,
    forward fills and counts that start anew with each instrument from its
    quote in ``now``."""
    n = len(code)
    is_p, is_v = ~np.isnan(p), ~np.isnan(v)
    row = np.arange(n)
    is_start = np.concatenate([[True], code[1:] != code[:-1]])
    start = np.maximum.accumulate(np.where(is_start, row, 0))

    def count(present: np.ndarray) -> np.ndarray:
        total = np.cumsum(present)
        return total - (total - present)[start]

    def latest(present: np.ndarray, values: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The value at the instrument's last present row, or the one ``before``."""
        at = np.maximum.accumulate(np.where(present, row, -1))
        return np.where(at >= start, values[at], before)

    seen = count(is_p)
    np_run = now["np"][code] + seen
    nv_run = now["nv"][code] + count(is_v)
    ver = now["ver"][code] + row - start + 1
    opened = now["open_c"][code]
    open_run = np.where(np.isnan(opened), latest(is_p & (seen == 1), p, np.nan), opened)
    by_code = pd.Series(p).groupby(code)
    low = np.fmin(latest(is_p, by_code.cummin().to_numpy(), np.nan), now["low_c"][code])
    high = np.fmax(latest(is_p, by_code.cummax().to_numpy(), np.nan), now["high_c"][code])
    spot = latest(is_p, p, now["spot_c"][code])
    last_spot = np.where(is_start, now["spot_c"][code], np.roll(spot, 1))
    vol = latest(is_v, v, now["volume_c"][code])

    end = np.append(np.flatnonzero(is_start)[1:], n) - 1
    for name, run in zip(_STATE_FIELDS, (open_run, low, high, spot, np_run, vol, nv_run, ver)):
        now[name][code[end]] = run[end]
    return {
        "open_c": open_run,
        "low_c": low,
        "high_c": high,
        "spot_c": spot,
        "np": np_run.astype("int64"),
        "volume_c": vol,
        "ver": ver.astype("int64"),
        "last_spot_c": last_spot,
        "last_np": (np_run - is_p).astype("int64"),
    }


def _cents_to_decimal(c: str, t) -> F.Column:
    # Whole numbers of up to 15 digits; a product of short decimals is several
    # times faster than a quotient, and just as exact.
    return (F.col(c).cast("bigint").cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast(t)


def _change(spot: str, n_prices: str) -> F.Column:
    return change_pct_of_cents(F.col(spot).cast("bigint"), F.col("open_c").cast("bigint"), F.col(n_prices))


def _folded(ticks: DataFrame, shared: dict[str, F.Column] | None = None) -> DataFrame:
    """The state of a key after each of its ticks, in cents, and the spot and
    number of prices before it: ``trade_date``, the ``shared`` columns and those
    of ``_FOLDED``.  ``shared`` values are the same for every tick of a
    micro-batch and are computed once for many of them.

    The fold's rows lie where their instrument's state does, a busy
    instrument's all in one task.  They are dealt out anew, as formatting and
    writing quotes costs far more than the fold."""
    prepared = ticks.select(
        "topic",
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("ts_us"),
        *KEY,
        F.when(F.col("kind") == "price", to_cents(F.col("price"))).alias("price_c"),
        F.when(F.col("kind") == "volume", to_cents(F.col("volume"))).alias("volume_c"),
        F.pmod(F.hash("market", "ticker"), F.lit(GROUPS_PER_DATE)).alias("group"),
    )
    folded = prepared.groupBy("trade_date", "group").applyInPandasWithState(
        fold_ticks, FOLD_OUTPUT, FOLD_STATE, "append", GroupStateTimeout.NoTimeout
    )
    # A shuffle cannot take the fold's Arrow rows as they are; the struct copies them.
    packed = folded.select("trade_date", F.struct(*_FOLDED).alias("ticks"))
    spread = packed.repartition(ticks.sparkSession.sparkContext.defaultParallelism)
    shared = shared or {}
    rows = spread.select("trade_date", "ticks.*", *[value.alias(name) for name, value in shared.items()]).select(
        "trade_date", *shared, F.inline(F.arrays_zip(*_FOLDED))
    )
    return rows.withColumns({c: F.nanvl(c, F.lit(None)) for c, kind in _FOLDED.items() if kind == "double"})


def consolidate(ticks: DataFrame, clock=None) -> DataFrame:
    """Per-tick quotes of a tick stream (the unified processor).

    ``ticks`` has the columns of ``tickloom.sources.feeds.TICK_COLUMNS``.
    Output: topic, partition, offset and the quote after that tick, with its
    update time also as published text.  ``clock`` gives the time of a
    micro-batch.
    """
    now = clock if clock is not None else F.current_timestamp()
    # A stream's time is no constant to Spark, which would format it for each tick.
    folded = _folded(ticks, {"last_upd_date": now, "last_upd_text": instant_text(now)})
    spot = _cents_to_decimal("spot_c", PRICE_TYPE)
    open_ = _cents_to_decimal("open_c", PRICE_TYPE)
    return folded.select(
        "topic",
        "partition",
        "offset",
        *KEY,
        spot.alias("spot"),
        open_.alias("open"),
        _cents_to_decimal("low_c", PRICE_TYPE).alias("low"),
        _cents_to_decimal("high_c", PRICE_TYPE).alias("high"),
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        _change("spot_c", "np").alias("change"),
        _cents_to_decimal("volume_c", VOLUME_TYPE).alias("volume"),
        F.col("ver"),
        "last_upd_date",
        "last_upd_text",
    )


def price_alerts(ticks: DataFrame, limit: int = 5) -> DataFrame:
    """The ticks of a stream that move an instrument's price ``limit`` percent
    or more ``up`` or ``down`` from its open, one for each move: the next
    alert comes after the price was back within the limit, or beyond it on the
    other side.

    A tick's direction follows from the key's state, so the state before the
    tick tells whether the direction is new."""
    spot, open_ = (_cents_to_decimal(c, PRICE_TYPE) for c in ("spot_c", "open_c"))

    def direction(change: F.Column) -> F.Column:
        return F.when(change >= limit, F.lit("up")).when(change <= -limit, F.lit("down"))

    change = _change("spot_c", "np")
    before = direction(_change("last_spot_c", "last_np"))
    return (
        _folded(ticks)
        .select(
            "topic", "partition", "offset", F.timestamp_micros("ts_us").alias("timestamp"), *KEY, "ver",
            direction(change).alias("direction"), open_.alias("open"), spot.alias("spot"), change.alias("change"), before.alias("before"),
        )
        .where(F.col("direction").isNotNull() & ~F.col("direction").eqNullSafe(F.col("before")))
        .drop("before")
    )


def with_quote_json(quotes: DataFrame, local_time: bool = False) -> DataFrame:
    """Adds the published JSON ``key`` and ``value`` of each quote row.

    The value's ``lastUpdDate`` is an ISO instant, or with ``local_time`` a
    local date-time without fraction (the joined variant's format)."""
    q = {c: F.col(c) for c in ["market", "ticker", "trade_date", "spot", "open", "low", "high", "close", "change", "volume", "ver"]}
    if local_time:
        when = local_text(F.col("last_upd_date"))
    else:
        when = F.col("last_upd_text") if "last_upd_text" in quotes.columns else instant_text(F.col("last_upd_date"))
    return quotes.withColumn("key", quote_key_json(F.col("market"), F.col("ticker"), F.col("trade_date"))).withColumn(
        "value", quote_value_json(q, when)
    )


def _stream_order() -> TickOrder:
    # Streaming aggregates cannot be chained, so the one-stage form of the
    # fold (ordered by the full tuple) is used on streams.
    return TickOrder(columns=record_order().columns)


def snapshot(ticks: DataFrame, clock=None) -> DataFrame:
    """Current quotes of a tick stream, one aggregate (``update`` mode emits
    the changed keys of each micro-batch)."""
    s = summarize(ticks, _stream_order())
    return s.select(
        *KEY,
        "spot",
        "open",
        "low",
        "high",
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_rounded(F.col("spot"), F.col("open"), F.col("n_prices")).alias("change"),
        "volume",
        F.col("ver").cast("bigint").alias("ver"),
        (clock if clock is not None else F.current_timestamp()).alias("last_upd_date"),
    )


def feed_tables(ticks: DataFrame) -> DataFrame:
    """Price and volume summaries of a tick stream in one aggregate keyed by
    (feed, key): price rows carry open/low/high/spot, the six-place change
    and the price tick count; volume rows the latest volume and ``ver`` 1."""
    s = summarize(ticks.withColumn("feed", F.col("kind")), _stream_order(), key=["feed", *KEY])
    is_price = F.col("feed") == "price"
    return s.select(
        "feed",
        *KEY,
        F.when(is_price, F.col("open")).alias("open"),
        F.when(is_price, F.col("low")).alias("low"),
        F.when(is_price, F.col("high")).alias("high"),
        F.when(is_price, F.col("spot")).alias("spot"),
        F.when(is_price, change_pct_exact(F.col("spot"), F.col("open"), F.col("n_prices"))).alias("change"),
        F.when(~is_price, F.col("volume")).alias("volume"),
        F.when(is_price, F.col("n_prices")).otherwise(F.lit(1)).cast("bigint").alias("ver"),
    )


def joined(ticks: DataFrame, clock=None) -> DataFrame:
    """The joined variant on a stream: one aggregate over both feeds (two
    streaming aggregates cannot be joined), keeping keys that have both a
    price and a volume; ``ver`` = price ticks + 1, six-place change."""
    s = summarize(ticks, _stream_order())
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
        (clock if clock is not None else F.localtimestamp()).alias("last_upd_date"),
    )


def read_fold_state(spark: SparkSession, checkpoint: str, clock=None) -> DataFrame:
    """Current quotes read from the saved state of a ``consolidate`` job
    (stopped or running), looked up by key like the processor's store."""
    raw = spark.read.format("statestore").load(checkpoint)
    st = F.col("value.groupState") if "groupState" in raw.schema["value"].dataType.fieldNames() else F.col("value")
    columns = ["market", "ticker", *_STATE_FIELDS]
    stored = raw.select(F.col("key.trade_date").alias("trade_date"), *[st[c].alias(c) for c in columns])
    rows = stored.select("trade_date", F.inline(F.arrays_zip(*columns)))
    spot = _cents_to_decimal("spot_c", PRICE_TYPE)
    open_ = _cents_to_decimal("open_c", PRICE_TYPE)
    return rows.select(
        *KEY,
        spot.alias("spot"),
        open_.alias("open"),
        _cents_to_decimal("low_c", PRICE_TYPE).alias("low"),
        _cents_to_decimal("high_c", PRICE_TYPE).alias("high"),
        F.lit(None).cast(PRICE_TYPE).alias("close"),
        change_pct_rounded(spot, open_, F.col("np")).alias("change"),
        _cents_to_decimal("volume_c", VOLUME_TYPE).alias("volume"),
        "ver",
        (clock if clock is not None else F.current_timestamp()).alias("last_upd_date"),
    )
