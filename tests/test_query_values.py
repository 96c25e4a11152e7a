"""Values of queries that return one figure per key or one row per record,
against plain loops."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickloom.plans import cdc, feeds, quotes
from tickloom.plans.tables import feed_records, table
from tickloom.schemas import PRICE_TOPIC, VOLUME_TOPIC


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_single_figures_of_a_quote(spark, root):
    prices, volumes, count = defaultdict(list), defaultdict(list), defaultdict(int)
    for t in sorted(feeds.feed_ticks(spark, root).collect(), key=lambda t: (t.timestamp, t.topic, t.partition, t.offset)):
        key = (t.market, t.ticker, t.trade_date)
        count[key] += 1
        (prices if t.kind == "price" else volumes)[key].append(t.price if t.kind == "price" else t.volume)
    expected = {
        quotes.price_open: {k: v[0] for k, v in prices.items()},
        quotes.price_low: {k: min(v) for k, v in prices.items()},
        quotes.price_high: {k: max(v) for k, v in prices.items()},
        quotes.price_spot: {k: v[-1] for k, v in prices.items()},
        quotes.volume_latest: {k: v[-1] for k, v in volumes.items()},
        quotes.quote_version: dict(count),
    }
    for query, values in expected.items():
        assert {tuple(r)[:3]: r[3] for r in query(spark, root).collect()} == values, query.__name__


def test_one_topic(spark, root):
    want = sorted((r.offset, r.key.decode(), r.value) for r in feed_records(spark, root).collect() if r.topic == PRICE_TOPIC)
    assert sorted((r.offset, r.key, r.value) for r in feeds.feed_topic_scan(spark, root).collect()) == want


def test_union_keeps_each_feeds_own_measure(spark, root):
    rows = feeds.feed_avro_ingest(spark, root).where(F.col("topic").isin(PRICE_TOPIC, VOLUME_TOPIC)).collect()
    pick = lambda r: (r.topic, r.partition, r.offset, r.id, r.price if r.topic == PRICE_TOPIC else None, r.volume if r.topic == VOLUME_TOPIC else None, r.ver)
    found = feeds.feed_union(spark, root).collect()
    assert sorted(map(str, map(pick, rows))) == sorted(str((r.topic, r.partition, r.offset, r.id, r.price, r.volume, r.ver)) for r in found)


def test_first_capture_reads_every_row(spark, root):
    found = sorted(str((r.table_name, r.op, r.id, r.market, r.ticker, r.price, r.volume, r.company_name, r.ver)) for r in cdc.cdc_snapshot(spark, root).collect())
    want = []
    for name in ("price_feed", "volume_feed", "company_profile"):
        for r in table(spark, root, name).collect():
            r = r.asDict()
            want.append(str((name, "r", *(r.get(c) for c in ("id", "market", "ticker", "price", "volume", "company_name", "ver")))))
    assert found == sorted(want)


def test_topic_field_and_header(spark, root):
    changes = cdc.change_log(spark, root).collect()
    topic = lambda r: f"postgres_{r.source.schema}_{r.source.table}"
    tagged = cdc.cdc_insert_topic_field(spark, root)
    assert tagged.columns == ["lsn", "op", "topic", "src_topic"]
    assert sorted(map(tuple, tagged.collect())) == sorted((r.source.lsn, r.op, topic(r), topic(r)) for r in changes)
    moved = cdc.cdc_field_to_header(spark, root).collect()
    assert sorted((r.lsn, r.headers[0]["key"], bytes(r.headers[0]["value"]).decode(), r.has_field) for r in moved) == sorted((r.source.lsn, "src_topic", topic(r), False) for r in changes)


def test_unwrapped_rows(spark, root):
    found = sorted(str((r.lsn, r.table_name, r.id, r.trade_date, r.price, r.ver)) for r in cdc.cdc_unwrap(spark, root).collect())
    day = lambda n: None if n is None else dt.date(1970, 1, 1) + dt.timedelta(n)
    cents = lambda b: None if b is None else int.from_bytes(b, "big", signed=True)
    rows = [(r.source.lsn, r.source.table, r.after.id, day(r.after.trade_date), cents(r.after.price), r.after.ver) for r in cdc.change_log(spark, root).collect() if r.op != "d" and r.after]
    assert found == sorted(str((*r[:4], None if r[4] is None else Decimal(r[4]).scaleb(-2), r[5])) for r in rows)
