import datetime as dt
from decimal import Decimal

from helpers import TICK_SCHEMA, golden_ticks
from tickloom.operators import quotes, reconcile
from tickloom.schemas import PRICE_TOPIC


def test_late_ticks(spark):
    day = dt.date(2026, 4, 8)

    def at(d, h):
        return dt.datetime(2026, 4, d, h, tzinfo=dt.timezone.utc)

    rows = [
        (PRICE_TOPIC, 0, 1, at(8, 15), "NASDAQ", "ZXQ", day, "price", Decimal("1.00"), None, None),
        (PRICE_TOPIC, 0, 2, at(9, 1), "NASDAQ", "ZXQ", day, "price", Decimal("1.00"), None, None),
        (PRICE_TOPIC, 0, 3, at(9, 23), "NASDAQ", "ZXQ", day, "price", Decimal("1.00"), None, None),
        (PRICE_TOPIC, 0, 4, at(11, 2), "NASDAQ", "ZXQ", day, "price", Decimal("1.00"), None, None),
    ]
    got = sorted((r.delay_days, r.ticks) for r in reconcile.late_ticks(spark.createDataFrame(rows, TICK_SCHEMA)).collect())
    assert got == [(1, 2), (3, 1)]


def test_reconcile(spark):
    t = golden_ticks(spark)
    a = quotes.quote_snapshot(t)
    # Drop one key's ticks and one tick of another key on the other side.
    b = quotes.quote_snapshot(t.where("ticker <> 'AMZN' AND offset <> 15"))
    got = {(r.ticker, str(r.trade_date)): r.status for r in reconcile.reconcile(a, b).collect()}
    assert got == {("AMZN", "2024-04-01"): "feed_only", ("AAPL", "2024-04-01"): "differs"}
    assert reconcile.reconcile(a, a).count() == 0
