"""Audits of the live feed against plain loops over its rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickloom.operators.monitor import exact_percentile, order_audit, published_quotes, quote_latency, quote_parity
from tickloom.plans.tables import registry, table_path
from tickloom.sources.feeds import feed_ticks, read_records


@pytest.fixture(scope="module")
def live(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records, quotes = (read_records(spark, table_path(root, name)) for name in ("live_records", "live_quotes"))
    return records, feed_ticks(records, registry(spark, root)).cache(), quotes


@pytest.mark.parametrize("range_offsets", [1_000_000, 3])
def test_order_audit(spark, live, range_offsets):
    records = live[0]
    logs = defaultdict(dict)
    for r in records.union(records.limit(50)).collect():
        logs[r.topic, r.partition][r.offset] = r.timestamp
    expected = {}
    for key, log in logs.items():
        offsets, latest, back = sorted(log), None, []
        for offset in offsets:
            if latest and log[offset] < latest:
                back.append((offset, (latest - log[offset]).total_seconds() * 1000))
            latest = max(latest or log[offset], log[offset])
        steps = [b - a for a, b in zip(offsets, offsets[1:])]
        expected[key] = (len(log), sum(s > 1 for s in steps), sum(steps) - len(steps), len(back), back[0][0] if back else None, max((b[1] for b in back), default=0))
    found = {(r.topic, r.partition): tuple(r)[2:] for r in order_audit(records.union(records.limit(50)), range_offsets).collect()}
    assert {k: v[:5] for k, v in found.items()} == {k: v[:5] for k, v in expected.items()}
    assert all(found[k][5] == pytest.approx(expected[k][5]) for k in expected)


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_exact_percentile(spark, width):
    rows = [("a", (i * 37) % 100 - 50) for i in range(100)] + [("b", 7)] * 21 + [("c", None), (None, 3), (None, 9)] + [("d", i) for i in range(20)]
    found = {r["k"]: r["percentile"] for r in exact_percentile(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v", 95, width).collect()}
    values = defaultdict(list)
    for k, v in rows:
        if v is not None:
            values[k].append(v)
    assert found == {k: sorted(v)[math.ceil(95 * len(v) / 100) - 1] for k, v in values.items()}


def test_latency(live):
    _, ticks, records = live
    first = {}
    for r in published_quotes(records).collect():
        key = (r.market, r.ticker, r.trade_date, r.ver)
        first[key] = min(first.get(key, r.timestamp), r.timestamp)
    numbers, delays = defaultdict(int), defaultdict(list)
    for t in sorted(ticks.collect(), key=lambda t: (t.timestamp, t.topic, t.partition, t.offset)):
        key = (t.market, t.ticker, t.trade_date)
        numbers[key] += 1
        if (*key, numbers[key]) in first:
            delays[key].append((first[(*key, numbers[key])] - t.timestamp).total_seconds() * 1000)
    found = quote_latency(ticks, published_quotes(records.union(records.limit(99)))).collect()
    assert len(found) == len(numbers)
    for r in found:
        d = sorted(delays[r.market, r.ticker, r.trade_date])
        assert (r.ticks, r.quoted) == (numbers[r.market, r.ticker, r.trade_date], len(d))
        want = (sum(d) / len(d), d[math.ceil(95 * len(d) / 100) - 1], d[-1]) if d else (None,) * 3
        assert (r.mean_ms, r.p95_ms, r.max_ms) == (pytest.approx(want) if d else want)


def test_parity_finds_exactly_what_was_changed(live):
    _, ticks, records = live
    quotes = published_quotes(records)
    disagreeing = quote_parity(ticks, quotes).collect()
    assert {r.status for r in disagreeing} <= {"missing", "extra", "different"}
    known = {(r.market, r.ticker, r.trade_date, r.ver) for r in disagreeing}
    good = next(r for r in quotes.orderBy("timestamp").collect() if r.spot is not None and (r.market, r.ticker, r.trade_date, r.ver) not in known)
    this = (F.col("market") == good.market) & (F.col("ticker") == good.ticker) & (F.col("trade_date") == good.trade_date) & (F.col("ver") == good.ver)
    for change, status, differs in [
        (quotes.withColumn("spot", F.when(this, F.col("spot") + 1).otherwise(F.col("spot"))), "different", ["spot"]),
        (quotes.where(~this), "missing", []),
        (quotes.union(quotes.where(this).withColumn("ver", F.lit(10**6).cast("bigint"))), "extra", []),
    ]:
        new = [r for r in quote_parity(ticks, change.union(change.limit(20))).collect() if tuple(r)[:4] not in known]
        assert [(r.ticker, r.status, r.differs) for r in new] == [(good.ticker, status, differs)]
