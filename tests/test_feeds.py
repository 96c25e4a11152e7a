import os
from decimal import Decimal

from helpers import feed_datum, framed, header, records_df
from tickloom.plans.tables import registry
from tickloom.schemas import PRICE_TOPIC, PROFILE_TOPIC, VOLUME_TOPIC
from tickloom.sources import avro, feeds


def _registry(spark, data_dir):
    return registry(spark, os.path.join(data_dir, "sf0.001"))


def test_decode_value_round_trip(spark, data_dir):
    compiled = avro.compile_registry(_registry(spark, data_dir))
    status, sid, fields = avro.decode_value(framed(1, feed_datum("169.01")), compiled)
    assert (status, sid) == ("ok", 1)
    datum = dict(zip([n for n, _, _ in avro.DECODED_FIELDS], fields))
    assert datum["ticker"] == "AAPL" and datum["trade_date"] == 19814 and datum["volume"] is None
    assert int.from_bytes(datum["price"], "big", signed=True) == 16901
    # Version 2 of the price schema adds an optional field.
    assert avro.decode_value(framed(4, feed_datum("1.00", venue="X")), compiled)[0] == "ok"
    assert avro.decode_value(framed(1, feed_datum("1.00"))[:-2], compiled)[0] == "bad_body"
    assert avro.decode_value(framed(1, feed_datum("1.00") + b"\x00"), compiled)[0] == "bad_body"
    assert avro.decode_value(b"\x01" + framed(1, feed_datum("1.00"))[1:], compiled)[0] == "bad_frame"
    assert avro.decode_value(b"\x00\x00", compiled)[0] == "bad_frame"
    assert avro.decode_value(framed(77, feed_datum("1.00")), compiled)[:2] == ("unknown_schema", 77)
    assert avro.decode_value(None, compiled)[0] == "tombstone"


def test_ticks_and_rejects_account_for_every_record(spark, data_dir):
    reg = _registry(spark, data_dir)
    ok_price = framed(1, feed_datum("169.01"))
    ok_volume = framed(2, feed_datum("61281215.00"))
    # Made-up records covering every route and reject reason.
    rows = [
        (ok_price, PRICE_TOPIC, 1, [header(PRICE_TOPIC)], 1),
        (ok_price, PRICE_TOPIC, 1, [header(PRICE_TOPIC)], 1),  # delivered twice
        (ok_volume, VOLUME_TOPIC, 2, [header("POSTGRES_STOCK_VOLUME_FEED")], 2),
        (ok_volume, VOLUME_TOPIC, 3, [header(PRICE_TOPIC), header(VOLUME_TOPIC)], 3),  # stale tag first
        (None, PRICE_TOPIC, 4, [], 4),  # tombstone
        (ok_price, PRICE_TOPIC, 5, None, 5),  # no headers
        (ok_price, PRICE_TOPIC, 6, [{"key": "other", "value": b"x"}], 6),  # no src_topic
        (ok_price, PROFILE_TOPIC, 7, [header(PROFILE_TOPIC)], 7),  # dropped
        (b"\x01" + ok_price[1:], PRICE_TOPIC, 8, [header(PRICE_TOPIC)], 8),
        (framed(77, feed_datum("1.00")), PRICE_TOPIC, 9, [header(PRICE_TOPIC)], 9),
        (ok_price[:-3], PRICE_TOPIC, 10, [header(PRICE_TOPIC)], 10),
        (ok_volume, VOLUME_TOPIC, 11, [header(PRICE_TOPIC)], 11),  # lacks the tagged measure
    ]
    recs = records_df(spark, rows)
    ticks = feeds.feed_ticks(recs, reg).collect()
    rejects = {r.offset: r.reason for r in feeds.feed_rejects(recs, reg).collect()}
    assert sorted((r.offset, r.kind) for r in ticks) == [(1, "price"), (1, "price"), (2, "volume"), (3, "volume")]
    assert rejects == {4: "tombstone", 5: "no_header", 6: "no_header", 8: "bad_frame", 9: "unknown_schema", 10: "bad_body", 11: "bad_body"}
    price = [r for r in ticks if r.kind == "price"][0]
    assert price.price == Decimal("169.01") and price.volume is None and str(price.trade_date) == "2024-04-01"
    assert len(ticks) + len(rejects) + 1 == len(rows)


def test_sf_tables_partition_every_record(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    from tickloom.plans import feeds as plans

    recs = plans.feed_records(spark, root)
    n = recs.count()
    ticks = plans.feed_ticks(spark, root).count()
    rejects = plans.feed_rejects(spark, root).count()
    dropped = plans.feed_route_by_header(spark, root).where("route = 'drop'").count()
    assert ticks + rejects + dropped == n


def test_the_measure_of_a_record_is_read_once(spark, data_dir):
    rows = feeds.split_ticks_and_rejects(records_df(spark, []), _registry(spark, data_dir))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("conv(") == 1
