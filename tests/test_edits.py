import os
import datetime as dt
from decimal import Decimal

import pytest

from tickloom.operators import audit, edits
from tickloom.plans import maintenance
from tickloom.plans.feeds import ticks
from tickloom.plans.tables import table

FEED = "id string, market string, ticker string, trade_date date, {m} decimal({p},2), ver int, created timestamp_ntz, lastupd timestamp_ntz"
EDITS = "edit_id bigint, target string, market string, ticker string, trade_date date, value decimal(15,2), edited_at timestamp_ntz"
D = dt.date(2026, 4, 8)
T0 = dt.datetime(2026, 4, 8, 9, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _tables(spark):
    price = spark.createDataFrame(
        [("p1", "NASDAQ", "ZXQ", D, Decimal("10.00"), 3, T0, T0), ("p2", "NYSE", "ABC", D, Decimal("5.00"), 1, T0, T0)],
        FEED.format(m="price", p=10),
    )
    volume = spark.createDataFrame([("v1", "NASDAQ", "ZXQ", D, Decimal("100.00"), 2, T0, T0)], FEED.format(m="volume", p=15))
    # Made-up corrections, including repeats, invalid values and a new key.
    batch = spark.createDataFrame(
        [
            (1, "price", None, "ZXQ", D, Decimal("11.00"), _t(2)),
            (2, "price", "NASDAQ", "ZXQ", D, Decimal("12.00"), _t(1)),
            (2, "price", "NASDAQ", "ZXQ", D, Decimal("12.00"), _t(1)),
            (3, "price", "NASDAQ", "ZXQ", D, None, _t(3)),
            (4, "price", "NASDAQ", "ZXQ", D, Decimal("-1.00"), _t(4)),
            (5, "price", "NASDAQ", "ZXQ", D, Decimal("123456789.00"), _t(5)),
            (6, "volume", "NASDAQ", "NEW", None, Decimal("7.00"), _t(1)),
            (7, "volume", "NASDAQ", "NEW", None, Decimal("8.00"), _t(2)),
            (8, "price", "NASDAQ", " zxq", D, Decimal("9.00"), _t(1)),
        ],
        EDITS,
    )
    return price, volume, batch


def test_versioned_update_and_insert_defaults(spark):
    price, volume, batch = _tables(spark)
    rows = edits.source_rows(price, volume)
    norm = edits.normalized_edits(batch, D)
    valid = norm.where("reason IS NULL")
    summary = edits.edit_summary(valid)
    upd = {r.id: r for r in edits.versioned_update(rows, summary).collect()}
    assert upd["p1"].value == Decimal("11.00") and upd["p1"].ver == 5 and upd["p1"].lastupd == _t(2) and upd["p1"].changed
    assert not upd["p2"].changed and upd["p2"].ver == 1
    new = {(r.target, r.ticker): r for r in edits.insert_defaults(rows, summary).collect()}
    assert set(new) == {("volume", "NEW"), ("price", " zxq")}
    assert new[("volume", "NEW")].value == Decimal("8.00") and new[("volume", "NEW")].ver == 2
    assert new[("volume", "NEW")].created == _t(1) and new[("volume", "NEW")].trade_date == D
    reasons = {r.edit_id: r.reason for r in norm.where("reason IS NOT NULL").collect()}
    assert reasons == {3: "null_value", 4: "negative_value", 5: "price_overflow"}


def test_merge_rerun_applies_no_edit_twice(spark, scratch):
    price, volume, batch = _tables(spark)
    g1 = maintenance.run_edit_merge(spark, price, volume, batch, scratch, D)
    g2 = maintenance.run_edit_merge(spark, price, volume, batch, scratch, D)
    t1 = {(r.target, r.market, r.ticker): (r.value, r.ver) for r in spark.read.parquet(g1 + "/tables").collect()}
    t2 = {(r.target, r.market, r.ticker): (r.value, r.ver) for r in spark.read.parquet(g2 + "/tables").collect()}
    assert t1 == t2
    assert t1[("price", "NASDAQ", "ZXQ")] == (Decimal("11.00"), 5)
    changes = spark.read.parquet(g1 + "/changes").collect()
    assert sorted((r.edit_id, r.op, r.ver) for r in changes) == [(1, "u", 5), (2, "u", 4), (6, "c", 1), (7, "u", 2), (8, "c", 1)]
    assert spark.read.parquet(g2 + "/changes").count() == 0


def test_constraint_checks(spark):
    extract = spark.createDataFrame(
        [
            ("a", "NASDAQ", "ZXQ", D, Decimal("1.00"), 1, T0, T0),
            ("a", "NASDAQ", "ZXQ", D, Decimal("1.00"), 1, T0, T0),
            ("b", "NASDAQ", "X" * 21, D, None, 1, T0, None),
        ],
        FEED.format(m="price", p=10),
    )
    got = sorted((r.rule, r.id, r.n) for r in audit.feed_constraint_check(extract, "price_feed").collect())
    assert got == [("length", "b", 1), ("not_null", "b", 1), ("primary_key", "a", 2), ("unique_key", None, 2)]


def test_merge_ignores_an_incomplete_generation(spark, scratch):
    price, volume, batch = _tables(spark)
    maintenance.run_edit_merge(spark, price, volume, batch.where("edit_id <= 2"), scratch, D)
    # A run that stopped half-way: its change rows exist but it has no marker.
    spark.createDataFrame([(6,)], "edit_id bigint").write.mode("append").parquet(os.path.join(scratch, "generation=1", "changes"))
    g2 = maintenance.run_edit_merge(spark, price, volume, batch, scratch, D)
    assert g2.endswith("generation=2")
    applied = sorted(r.edit_id for r in spark.read.parquet(g2 + "/changes").collect())
    assert applied == [6, 7, 8]


def test_deviation(spark):
    cases = [("3.00", "2.00", "50.00"), ("1.99", "2.00", "-0.50"), ("200.01", "200.00", "0.01"), ("199.99", "200.00", "-0.01"), ("1.00", "0.00", None), (None, "1.00", None), ("9999999999999.99", "0.01", "99999999999999800.00"), ("-1.00", "-2.00", "-50.00")]
    amount = lambda text: None if text is None else Decimal(text)
    rows = spark.createDataFrame([(i, amount(a), amount(b)) for i, (a, b, _) in enumerate(cases)], "i int, a decimal(15,2), b decimal(15,2)")
    found = {r["i"]: r["d"] for r in rows.select("i", edits.deviation_pct(rows["a"], rows["b"]).alias("d")).collect()}
    assert found == {i: amount(want) for i, (_, _, want) in enumerate(cases)}
