from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_CHANGELOG, golden_ticks
from tickloom.operators import quotes
from tickloom.operators.fold import TickOrder, record_order


def _d(x):
    return None if x is None else Decimal(x)


def _rows_by_seq(df):
    return {r.offset: r for r in df.collect()}


def _check_changelog(got):
    assert set(got) == set(GOLDEN_CHANGELOG)
    for seq, (o, lo, hi, sp, ch, vol, ver) in GOLDEN_CHANGELOG.items():
        r = got[seq]
        assert (r.open, r.low, r.high, r.spot) == (_d(o), _d(lo), _d(hi), _d(sp)), seq
        assert r.change == _d(ch), seq
        assert r.volume == _d(vol), seq
        assert r.ver == ver, seq
        assert r.close is None


def test_outer_merge_equals_snapshot(spark):
    t = golden_ticks(spark)
    cols = ["market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver"]
    a = quotes.quote_snapshot(t).select(*cols)
    b = quotes.quote_outer_merge(t).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unpacked_order_gives_same_snapshot(spark):
    t = golden_ticks(spark)
    cols = ["market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver"]
    a = quotes.quote_snapshot(t).select(*cols)
    b = quotes.quote_snapshot(t, TickOrder(columns=record_order().columns)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_ignores_partitioning_and_row_order(spark):
    t = golden_ticks(spark)
    cols = ["market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver"]
    a = quotes.quote_snapshot(t).select(*cols)
    b = quotes.quote_snapshot(t.repartition(5).orderBy(F.rand(7))).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_case_fold_and_dedup(spark):
    t = golden_ticks(spark)
    folded = {(r.ticker, str(r.trade_date)): r for r in quotes.quote_snapshot_case_folded(t).collect()}
    # The lower-case tick joins the upper-case key (it is the 14th tick).
    assert folded[("AAPL", "2024-04-01")].ver == 7
    assert folded[("AAPL", "2024-04-01")].low == Decimal("1.00")
    doubled = t.unionByName(t)
    dedup = quotes.quote_snapshot_dedup(doubled).collect()
    plain = quotes.quote_snapshot(t).collect()
    assert sorted((r.ticker, str(r.trade_date), r.ver, r.spot) for r in dedup) == sorted(
        (r.ticker, str(r.trade_date), r.ver, r.spot) for r in plain
    )
