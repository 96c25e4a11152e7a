import datetime as dt
from decimal import Decimal

from tickloom.plans.cdc import capture_records, seed_order, seed_ticks
from tickloom.operators import quotes
from tickloom.schemas import CHANGE_ENVELOPE

FEED = "id string, market string, ticker string, trade_date date, {m} decimal({p},2), ver int, created timestamp_ntz, lastupd timestamp_ntz"


def _row(**kw):
    base = dict(id=None, market=None, ticker=None, trade_date=None, price=None, volume=None, company_name=None, ver=None, created=None, lastupd=None)
    base.update(kw)
    return base


def _src(schema, table, lsn):
    return dict(version="x", connector="postgresql", name="pg", ts_ms=1, snapshot="false", db="db", schema=schema, table=table, txId=1, lsn=lsn)


def test_capture_records(spark):
    envelopes = [
        (None, _row(id="i1", market="NASDAQ", ticker="ZXQ", trade_date=20551, price=bytes.fromhex("4205"), ver=1), _src("stock", "price_feed", 10), "c", 1),
        (_row(id="i1"), None, _src("stock", "price_feed", 11), "d", 2),
        (None, _row(market="NASDAQ", ticker="ZXQ", company_name="Z Corp", ver=1), _src("stock", "company_profile", 12), "u", 3),
        (None, _row(id="i2", market="NASDAQ", ticker="ZXQ", trade_date=20551, price=bytes.fromhex("00")), _src("stock_archive", "price_feed", 13), "c", 4),
    ]
    df = spark.createDataFrame(envelopes, CHANGE_ENVELOPE)
    got = {r.lsn: r for r in capture_records(df).collect()}
    assert set(got) == {10, 11, 12}
    assert got[10].topic == "postgres_stock_price_feed" and got[10].src_topic == got[10].topic
    assert got[10].message_key == "Struct{market=NASDAQ,ticker=ZXQ,trade_date=20551}"
    assert got[10].price == Decimal("169.01") and str(got[10].trade_date) == "2026-04-08" and not got[10].tombstone
    assert got[11].tombstone and got[11].src_topic is None and got[11].id is None
    assert got[11].message_key == "Struct{market=null,ticker=null,trade_date=null}"
    assert got[12].message_key == "Struct{market=NASDAQ,ticker=ZXQ}"


def test_seed_quotes_prices_before_volumes(spark):
    d = dt.date(2026, 4, 8)
    t = dt.datetime(2026, 4, 8, 12)
    price = spark.createDataFrame(
        [("b", "NASDAQ", "ZXQ", d, Decimal("2.00"), 1, t, t), ("a", "NASDAQ", "ZXQ", d, Decimal("1.00"), 1, t, t), ("c", "NASDAQ", "ZXQ", d, Decimal("3.00"), 1, t, None)],
        FEED.format(m="price", p=10),
    )
    volume = spark.createDataFrame([("v", "NASDAQ", "ZXQ", d, Decimal("5.00"), 1, t, t)], FEED.format(m="volume", p=15))
    q = quotes.quote_snapshot(seed_ticks(price, volume), seed_order()).first()
    # Same lastupd: id order; the null lastupd comes last.
    assert (q.open, q.spot, q.low, q.high, q.volume, q.ver) == (Decimal("1.00"), Decimal("3.00"), Decimal("1.00"), Decimal("3.00"), Decimal("5.00"), 4)


def test_capture_keeps_changes_without_row_state(spark):
    envelopes = [
        (None, None, _src("stock", "price_feed", 20), "u", 1),
        (None, None, _src("stock", "volume_feed", 21), "d", 2),
    ]
    got = {r.lsn: r for r in capture_records(spark.createDataFrame(envelopes, CHANGE_ENVELOPE)).collect()}
    assert not got[20].tombstone and got[20].src_topic == "postgres_stock_price_feed" and got[20].price is None
    assert got[20].message_key == "Struct{market=null,ticker=null,trade_date=null}"
    assert got[21].tombstone and got[21].topic == "postgres_stock_volume_feed"
