"""Bars and daily history against plain folds."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, stdev

import pytest
from helpers import TICK_SCHEMA
from tickloom.operators.bars import daily_history, daily_indicators, daily_vwap, intraday_bars, market_breadth
from tickloom.operators.quotes import quote_snapshot
from tickloom.plans.feeds import ticks
from tickloom.plans.quotes import read_daily_history, write_daily_history

UTC = dt.timezone.utc


def plain_bars(rows, seconds):
    total, bars = defaultdict(Decimal), {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        at = r.timestamp.replace(tzinfo=UTC).timestamp() // seconds * seconds
        key = (r.market, r.ticker, r.trade_date)
        bar = bars.setdefault((*key, at), {"prices": [], "traded": Decimal(0), "ticks": 0})
        bar["ticks"] += 1
        if r.kind == "price":
            bar["prices"].append(r.price)
        else:
            bar["traded"] += r.volume - total[key]
            total[key] = r.volume
    ends = lambda p: (p[0], max(p), min(p), p[-1]) if p else (None,) * 4
    return sorted((str(k), *ends(b["prices"]), b["traded"], b["ticks"]) for k, b in bars.items())


def shown(bars):
    return sorted(
        (str((r.market, r.ticker, r.trade_date, float(r.bar_start.replace(tzinfo=UTC).timestamp()))), r.open, r.high, r.low, r.close, r.traded, r.ticks)
        for r in bars.collect()
    )


def test_bars_of_made_up_ticks(spark):
    # A gap of days, a bar without volume, a correction downward, and a repeat.
    day, rows = dt.date(2026, 3, 2), []
    for offset, (minute, kind, value) in enumerate(
        [(0, "price", 10), (1, "volume", 100), (4, "price", 8), (5, "price", 9), (11, "volume", 300), (11, "volume", 300), (12, "volume", 250), (6000, "volume", 260), (6000, "price", 7)]
    ):
        at = dt.datetime(2026, 3, 2, 9, 30) + dt.timedelta(minutes=minute)
        rows.append(("t", 0, offset, at, "M", "X", day, kind, Decimal(value) if kind == "price" else None, Decimal(value) if kind == "volume" else None, None))
    made = spark.createDataFrame(rows, TICK_SCHEMA)
    found = shown(intraday_bars(made))
    assert [(float(r[5]), r[6]) for r in found] == [(100, 3), (0, 1), (150, 3), (10, 2)]
    assert found == plain_bars(made.collect(), 300)


def test_bars_of_the_feed(spark, data_dir):
    feed = ticks(spark, f"{data_dir}/sf0.001")
    bars = intraday_bars(feed, 3600)
    assert shown(bars) == plain_bars(feed.collect(), 3600)
    traded = bars.groupBy("market", "ticker", "trade_date").agg({"traded": "sum"})
    both = quote_snapshot(feed).where("volume is not null").join(traded, ["market", "ticker", "trade_date"])
    assert both.where("volume <> `sum(traded)`").count() == 0 < both.count()


QUOTE = "market string, ticker string, trade_date date, open decimal(10,2), low decimal(10,2), high decimal(10,2), spot decimal(10,2), volume decimal(15,2)"
PROFILE = "market string, ticker string, company_name string, ver int, lastupd timestamp_ntz"


def quotes_of(spark, closes):
    rows = [("M", ticker, dt.date(2026, 3, day), *[None if close is None else Decimal(close)] * 4, None) for ticker, day, close in closes]
    return spark.createDataFrame(rows, QUOTE)


def test_daily_history(spark):
    closes = [("X", 2, "3.00"), ("X", 3, None), ("X", 9, "2.00"), ("X", 10, "0.00"), ("X", 11, "5.00"), ("x", 10, "1.00"), ("Y", 2, "1.00")]
    late = dt.datetime(2026, 1, 2)
    profiles = [("M", "X", "Old", 1, late), ("M", "X", "New", 2, None), ("M", "X", "Newest", 2, late), ("M", "Y", "Was", 1, late), ("M", "Y", None, 3, late), ("M", "Z", "No quote", 1, late)]
    found = {(r.ticker, r.trade_date.day): r for r in daily_history(quotes_of(spark, closes), spark.createDataFrame(profiles, PROFILE)).collect()}
    change = lambda a, b: (100 * (Decimal(b) - Decimal(a)) / Decimal(a)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert {k: (r.company_name, r.prev_date and r.prev_date.day, r.change) for k, r in found.items()} == {
        ("X", 2): ("Newest", None, None),
        ("X", 9): ("Newest", 2, change(3, 2)),
        ("X", 10): ("Newest", 9, Decimal(-100)),
        ("X", 11): ("Newest", 10, None),
        ("x", 10): (None, None, None),
        ("Y", 2): (None, None, None),
    }


def test_a_rerun_replaces_days(spark, scratch):
    names = spark.createDataFrame([], PROFILE)
    for closes in ([("X", 2, "1.00"), ("X", 3, "2.00")], [("X", 3, "2.50"), ("Y", 3, "7.00"), ("X", 4, "3.00")]):
        write_daily_history(daily_history(quotes_of(spark, closes), names), scratch)
    found = sorted((r.ticker, r.trade_date.day, float(r.close)) for r in read_daily_history(spark, scratch).collect())
    assert found == [("X", 2, 1.0), ("X", 3, 2.5), ("X", 4, 3.0), ("Y", 3, 7.0)]


def test_indicators_look_back_only(spark):
    closes = [("X", day, f"{3 + day % 4}.00") for day in range(1, 8)] + [("Y", 2, "1.00")]
    days = daily_history(quotes_of(spark, closes), spark.createDataFrame([], PROFILE))
    rows = sorted(days.collect(), key=lambda r: (r.ticker, r.trade_date))
    found = sorted(daily_indicators(days, 3).collect(), key=lambda r: (r.ticker, r.trade_date))
    for i, r in enumerate(found):
        window = [w for w in rows[max(0, i - 2) : i + 1] if w.ticker == r.ticker]
        if len(window) < 3:
            assert tuple(r)[5:] == (None,) * 5
            continue
        changes = [float(w.change) for w in window if w.change is not None]
        assert (r.avg_close, r.volatility) == (pytest.approx(mean(float(w.close) for w in window)), pytest.approx(stdev(changes)))
        assert (r.high, r.low, r.rel_volume) == (max(w.high for w in window), min(w.low for w in window), None)


def test_market_breadth_of_the_feed(spark, data_dir):
    feed = ticks(spark, f"{data_dir}/sf0.001", ("price",))
    prices, bars = defaultdict(lambda: defaultdict(list)), {}
    for r in sorted(feed.collect(), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        day = (r.market, r.trade_date)
        prices[day][r.ticker].append(r.price)
        at = r.timestamp.replace(tzinfo=UTC).timestamp() // 3600 * 3600
        bars[(*day, at)] = {ticker: (p[0], p[-1], len(p)) for ticker, p in prices[day].items()}

    def change(first, last, n):
        if n == 1 or first == 0:
            return 0.0 if n == 1 else None
        return float(((last - first) / first).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)

    found = {(r.market, r.trade_date, r.bar_start.replace(tzinfo=UTC).timestamp()): tuple(r)[3:] for r in market_breadth(feed, 3600).collect()}
    assert found.keys() == bars.keys()
    for key, state in bars.items():
        known = [c for c in (change(*s) for s in state.values()) if c is not None]
        counts = [sum((b > a, b < a, b == a)[i] for a, b, _ in state.values()) for i in range(3)]
        assert found[key] == (*counts, pytest.approx(mean(known)) if known else None)


def plain_vwap(rows):
    days = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        days[r.market, r.ticker, r.trade_date].append(r)
    found = {}
    for key, day in days.items():
        prices = [r.price for r in day if r.kind == "price"]
        totals = [max(r.volume, 0) for r in day if r.kind == "volume"]
        if not prices or not totals:
            continue
        price, before, money, seen = prices[0], Decimal(0), Decimal(0), 0
        for r in day:
            if r.kind == "price":
                price = r.price
                continue
            total = min(totals[seen:])
            money, before, seen = money + (total - before) * price, total, seen + 1
        found[key] = (pytest.approx(float(money / before)) if before else None, before)
    return found
