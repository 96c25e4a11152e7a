"""Queries over the odd tables against plain-Python versions."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tickloom.plans import cdc, feeds, quotes


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def _read(spark, root, name):
    return spark.read.parquet(os.path.join(root, name + ".parquet")).collect()


def _quote_fields(value):
    try:
        q = json.loads(value.decode("utf-8"), parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        q = None
    if not isinstance(q, dict):
        q = {}
    d = q.get("tradeDate")
    t = q.get("lastUpdDate")
    return (
        q.get("market"),
        q.get("ticker"),
        None if d is None else dt.date.fromisoformat(d),
        q.get("spot"),
        q.get("open"),
        q.get("low"),
        q.get("high"),
        q.get("change"),
        q.get("volume"),
        None if q.get("ver") is None else int(q.get("ver")),
        t,
    )


def _num(x):
    return None if x is None else Decimal(x).normalize()


def test_quote_topic_replay_and_compact(spark, root):
    recs = _read(spark, root, "quote_records")
    want = sorted(
        ((r.topic, r.partition, r.offset) + _quote_fields(r.value))[:6] + tuple(_num(v) for v in _quote_fields(r.value)[3:9])
        for r in recs
        if r.value is not None
    )
    got = sorted(
        (r.topic, r.partition, r.offset, r.market, r.ticker, r.trade_date) + tuple(_num(v) for v in (r.spot, r.open, r.low, r.high, r.change, r.volume))
        for r in quotes_replay(spark, root)
    )
    assert got == want
    latest = {}
    for r in recs:
        k = (r.topic, bytes(r.key))
        if k not in latest or r.offset > latest[k].offset:
            latest[k] = r
    want_c = sorted((r.topic, r.offset) + _quote_fields(r.value)[:3] for r in latest.values() if r.value is not None)
    got_c = sorted((r.topic, r.offset, r.market, r.ticker, r.trade_date) for r in feeds.quote_topic_compact(spark, root).collect())
    assert got_c == want_c


def quotes_replay(spark, root):
    return feeds.quote_topic_replay(spark, root).collect()


def test_key_case_fold(spark, root):
    keys = {(t.market, t.ticker, t.trade_date) for t in feeds.feed_ticks(spark, root).collect()}
    groups = {}
    for m, t, d in keys:
        groups.setdefault((m.upper(), t.upper(), d), set()).add((m, t, d))
    got = {(r.market, r.ticker, r.trade_date): (r.market_folded, r.ticker_folded, r.variants) for r in feeds.quote_key_case_fold(spark, root).collect()}
    assert set(got) == keys
    for (m, t, d), (fm, ft, n) in got.items():
        assert (fm, ft) == (m.upper(), t.upper())
        assert n == len(groups[(fm, ft, d)])


def test_quote_json_parses_back_to_the_snapshot(spark, root):
    snap = {(r.market, r.ticker, r.trade_date): r for r in quotes.quote_snapshot(spark, root).collect()}
    last = {}
    for t in feeds.feed_ticks(spark, root).collect():
        k = (t.market, t.ticker, t.trade_date)
        last[k] = max(last.get(k, t.timestamp), t.timestamp)
    rows = quotes.quote_json(spark, root).collect()
    assert len(rows) == len(snap)
    for r in rows:
        k = (r.market, r.ticker, r.trade_date)
        key = json.loads(r.key)
        assert list(key) == ["market", "ticker", "tradeDate"] and key["tradeDate"] == str(r.trade_date)
        v = json.loads(r.value, parse_float=Decimal)
        assert list(v) == ["market", "ticker", "tradeDate", "spot", "open", "low", "high", "close", "change", "volume", "ver", "lastUpdDate"]
        s = snap[k]
        assert (_num(v["spot"]), _num(v["open"]), _num(v["volume"]), v["ver"], v["close"]) == (_num(s.spot), _num(s.open), _num(s.volume), s.ver, None)
        assert dt.datetime.fromisoformat(v["lastUpdDate"].replace("Z", "+00:00")) == last[k].astimezone(dt.timezone.utc)


def test_feed_quote_key_is_json_of_the_value_key(spark, root):
    for r in feeds.feed_quote_key(spark, root).collect():
        assert json.loads(r.quote_key) == {"market": r.market, "ticker": r.ticker, "tradeDate": str(r.trade_date)}
        assert r.quote_key == json.dumps({"market": r.market, "ticker": r.ticker, "tradeDate": str(r.trade_date)}, separators=(",", ":"), ensure_ascii=False)


def micros(x):
    return None if x is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=x)


def _signed(b):
    if b is None or len(b) == 0 or len(b) > 8:
        return None
    return int.from_bytes(b, "big", signed=True)


def test_change_scan(spark, root):
    want = []
    for r in _read(spark, root, "change_log"):
        row = r.before if r.op == "d" else r.after
        f = row.asDict() if row is not None else dict.fromkeys(["id", "market", "ticker", "trade_date", "price", "volume", "company_name", "ver", "created", "lastupd"])
        p, v = _signed(f["price"]), _signed(f["volume"])
        want.append(
            (
                r.source.lsn, r.op, r.source.schema, r.source.table, f["id"], f["market"], f["ticker"],
                None if f["trade_date"] is None else dt.date(1970, 1, 1) + dt.timedelta(days=f["trade_date"]),
                None if p is None or abs(p) >= 10**10 else Decimal(p).scaleb(-2),
                None if v is None else Decimal(v).scaleb(-2),
                f["ver"], micros(f["created"]), micros(f["lastupd"]),
            )
        )
    got = [
        (r.lsn, r.op, r.schema_name, r.table_name, r.id, r.market, r.ticker, r.trade_date, r.price, r.volume, r.ver, r.created, r.lastupd)
        for r in cdc.cdc_change_scan(spark, root).collect()
    ]

    def key(x):
        return tuple(str(v) for v in x)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_time_formats(spark, root):
    want = {}
    for t in feeds.feed_ticks(spark, root).collect():
        # Collected timestamps are naive local times of this process.
        ts = t.timestamp.astimezone(dt.timezone.utc)
        base = ts.strftime("%Y-%m-%dT%H:%M:%S")
        us = ts.microsecond
        frac = "" if us == 0 else (f".{us // 1000:03d}" if us % 1000 == 0 else f".{us:06d}")
        want[(t.topic, t.partition, t.offset)] = (str(t.trade_date), base + frac + "Z", base)
    got = {(r.topic, r.partition, r.offset): (r.trade_date_text, r.instant_text, r.local_text) for r in feeds.quote_time_format(spark, root).collect()}
    assert got == want
