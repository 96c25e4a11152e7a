"""Queries over the sf0.001 tables against a plain-Python fold that applies
ticks one at a time, as the live processor does."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickloom.plans import cdc, feeds, quotes


def _fold(ticks):
    """ticks: iterable of (key, kind, value) in tick order -> {key: quote}, history."""
    state, history = {}, []
    for key, kind, value in ticks:
        q = state.setdefault(key, {"open": None, "low": None, "high": None, "spot": None, "n": 0, "volume": None, "ver": 0})
        if kind == "price":
            if q["open"] is None:
                q["open"] = q["low"] = q["high"] = value
            q["low"], q["high"], q["spot"] = min(q["low"], value), max(q["high"], value), value
            q["n"] += 1
        else:
            q["volume"] = value
        q["ver"] += 1
        history.append((key, dict(q)))
    return state, history


def _change(q):
    if q["n"] == 0:
        return None
    if q["n"] == 1:
        return Decimal("0.00")
    if q["open"] == 0:
        return None
    r = ((q["spot"] - q["open"]) / q["open"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (r * 100).quantize(Decimal("0.01"))


def _compare(spark_rows, state):
    got = {(r.market, r.ticker, r.trade_date): r for r in spark_rows}
    assert set(got) == set(state)
    for k, q in state.items():
        r = got[k]
        assert (r.open, r.low, r.high, r.spot, r.volume, r.ver) == (q["open"], q["low"], q["high"], q["spot"], q["volume"], q["ver"]), k
        assert r.change == _change(q), k
        assert r.close is None


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_quote_snapshot_and_changelog_match_sequential_fold(spark, root):
    ticks = feeds.feed_ticks(spark, root).collect()
    ordered = sorted(ticks, key=lambda t: (t.timestamp, t.topic, t.partition, t.offset))
    state, history = _fold(
        ((t.market, t.ticker, t.trade_date), t.kind, t.price if t.kind == "price" else t.volume) for t in ordered
    )
    _compare(quotes.quote_snapshot(spark, root).collect(), state)
    cl = quotes.quote_changelog(spark, root).collect()
    assert len(cl) == len(history)
    got = sorted(((r.market, r.ticker, r.trade_date), r.ver, r.spot, r.open, r.low, r.high, r.volume) for r in cl)
    want = sorted((k, q["ver"], q["spot"], q["open"], q["low"], q["high"], q["volume"]) for k, q in history)
    assert got == want


def test_cdc_quotes_match_sequential_fold(spark, root):
    rows = spark.read.parquet(os.path.join(root, "change_log.parquet")).collect()
    picked = []
    for r in rows:
        s, a = r.source, r.after
        if s.schema != "stock" or s.table not in ("price_feed", "volume_feed") or r.op not in ("r", "c", "u") or a is None:
            continue
        raw = a.price if s.table == "price_feed" else a.volume
        if raw is None:
            continue
        value = Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-2)
        import datetime as dt

        key = (a.market, a.ticker, dt.date(1970, 1, 1) + dt.timedelta(days=a.trade_date))
        picked.append(((s.lsn, r.ts_ms, s.table), key, "price" if s.table == "price_feed" else "volume", value))
    picked.sort(key=lambda x: x[0])
    state, history = _fold((k, kind, v) for _, k, kind, v in picked)
    _compare(cdc.cdc_quote_snapshot(spark, root).collect(), state)
    cl = cdc.cdc_quote_changelog(spark, root).collect()
    got = sorted(((r.market, r.ticker, r.trade_date), r.ver, r.spot, r.open, r.low, r.high, r.volume) for r in cl)
    want = sorted((k, q["ver"], q["spot"], q["open"], q["low"], q["high"], q["volume"]) for k, q in history)
    assert got == want


def test_edit_jobs_match_plain_python_over_odd_tables(spark, data_dir):
    import datetime as dt

    from tickloom.plans import maintenance

    root = os.path.join(data_dir, "odd")
    load_date = dt.date(2026, 5, 29)

    def read(t):
        return spark.read.parquet(os.path.join(root, t + ".parquet")).collect()

    edits_by_id = {}
    for e in read("feed_edits"):
        edits_by_id.setdefault(e.edit_id, e)
    valid = {}
    for e in edits_by_id.values():
        if e.value is None or e.value < 0 or e.target not in ("price", "volume"):
            continue
        if e.target == "price" and e.value >= Decimal("100000000"):
            continue
        key = (e.target, e.market or "NASDAQ", e.ticker, e.trade_date or load_date)
        valid.setdefault(key, []).append(e)
    for es in valid.values():
        es.sort(key=lambda e: (e.edited_at, e.edit_id))
    rows = [("price", r.id, r.market, r.ticker, r.trade_date, r.price, r.ver, r.lastupd) for r in read("price_feed")]
    rows += [("volume", r.id, r.market, r.ticker, r.trade_date, r.volume, r.ver, r.lastupd) for r in read("volume_feed")]
    want_upd = []
    for target, id_, m, t, d, value, ver, lastupd in rows:
        es = valid.get((target, m, t, d))
        if es:
            want_upd.append((target, id_, m, t, d, es[-1].value, ver + len(es), es[-1].edited_at, True))
        else:
            want_upd.append((target, id_, m, t, d, value, ver, lastupd, False))
    got_upd = [
        (r.target, r.id, r.market, r.ticker, r.trade_date, r.value, r.ver, r.lastupd, r.changed)
        for r in maintenance.feed_versioned_update(spark, root, load_date).collect()
    ]
    def key_s(x):
        return tuple(str(v) for v in x)

    assert sorted(got_upd, key=key_s) == sorted(want_upd, key=key_s)
    present = {(r[0], r[2], r[3], r[4]) for r in rows}
    want_new = sorted(
        (k[0], k[1], k[2], k[3], es[-1].value, len(es), es[0].edited_at, es[-1].edited_at)
        for k, es in valid.items()
        if k not in present
    )
    got_new = sorted(
        (r.target, r.market, r.ticker, r.trade_date, r.value, r.ver, r.created, r.lastupd)
        for r in maintenance.feed_insert_defaults(spark, root, load_date).collect()
    )
    assert got_new == want_new
