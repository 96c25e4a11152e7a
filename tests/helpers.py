"""Builders of small inputs for the tests."""

from __future__ import annotations

import datetime as dt
import struct
from decimal import Decimal

from pyspark.sql import types as T

from tickloom.schemas import PRICE_TOPIC, TOPIC_RECORD, VOLUME_TOPIC

BASE = dt.datetime(2024, 4, 1, 14, 30, 0, tzinfo=dt.timezone.utc)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("market", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("volume", T.DecimalType(15, 2)),
        T.StructField("lastupd", T.TimestampNTZType()),
    ]
)

# The tick sequence below covers first price, carried values, new highs and
# lows, smaller volumes, volume before price, a volume-only key, an unknown
# tag, a new day, +-0.5% ties, repeats, case-sensitive keys, a late tick and
# a zero open.
GOLDEN = [
    (1, "AAPL", "2024-04-01", "price", "169.01"),
    (2, "AAPL", "2024-04-01", "volume", "61281215.00"),
    (3, "AAPL", "2024-04-01", "price", "171.50"),
    (4, "AAPL", "2024-04-01", "price", "160.00"),
    (5, "AAPL", "2024-04-01", "volume", "61000000.25"),
    (6, "MSFT", "2024-04-01", "volume", "22740970.00"),
    (7, "MSFT", "2024-04-01", "price", "424.57"),
    (8, "AMZN", "2024-04-01", "volume", "43970295.00"),
    (9, "AAPL", "2024-04-01", "other", "1.00"),
    (10, "AAPL", "2024-04-02", "price", "200.00"),
    (11, "AAPL", "2024-04-02", "price", "201.00"),
    (12, "AAPL", "2024-04-02", "price", "199.00"),
    (13, "AAPL", "2024-04-02", "price", "199.00"),
    (14, "aapl", "2024-04-01", "price", "1.00"),
    (15, "AAPL", "2024-04-01", "price", "169.50"),
    (16, "ZERO", "2024-04-01", "price", "0.00"),
    (17, "ZERO", "2024-04-01", "price", "5.00"),
]

# seq -> (open, low, high, spot, change, volume, ver) after that tick.
GOLDEN_CHANGELOG = {
    1: ("169.01", "169.01", "169.01", "169.01", "0", None, 1),
    2: ("169.01", "169.01", "169.01", "169.01", "0", "61281215.00", 2),
    3: ("169.01", "169.01", "171.50", "171.50", "1", "61281215.00", 3),
    4: ("169.01", "160.00", "171.50", "160.00", "-5", "61281215.00", 4),
    5: ("169.01", "160.00", "171.50", "160.00", "-5", "61000000.25", 5),
    6: (None, None, None, None, None, "22740970.00", 1),
    7: ("424.57", "424.57", "424.57", "424.57", "0", "22740970.00", 2),
    8: (None, None, None, None, None, "43970295.00", 1),
    10: ("200.00", "200.00", "200.00", "200.00", "0", None, 1),
    11: ("200.00", "200.00", "201.00", "201.00", "1", None, 2),
    12: ("200.00", "199.00", "201.00", "199.00", "-1", None, 3),
    13: ("200.00", "199.00", "201.00", "199.00", "-1", None, 4),
    14: ("1.00", "1.00", "1.00", "1.00", "0", None, 1),
    15: ("169.01", "160.00", "171.50", "169.50", "0", "61000000.25", 6),
    16: ("0.00", "0.00", "0.00", "0.00", "0", None, 1),
    17: ("0.00", "0.00", "5.00", "5.00", None, None, 2),
}

# seq -> (change to six places, ver) of the joined variant's history.
GOLDEN_JOIN = {
    2: ("0", 2),
    3: ("1.473286", 3),
    4: ("-5.331046", 4),
    5: ("-5.331046", 4),
    7: ("0", 2),
    15: ("0.289924", 5),
}


def golden_rows(seconds_apart: int = 1):
    rows = []
    for seq, ticker, day, kind, value in GOLDEN:
        if kind == "other":
            continue
        topic = PRICE_TOPIC if kind == "price" else VOLUME_TOPIC
        rows.append(
            (
                topic,
                0,
                seq,
                BASE + dt.timedelta(seconds=seq * seconds_apart),
                "NASDAQ",
                ticker,
                dt.date.fromisoformat(day),
                kind,
                Decimal(value) if kind == "price" else None,
                Decimal(value) if kind == "volume" else None,
                None,
            )
        )
    return rows


def golden_ticks(spark, seconds_apart: int = 1):
    return spark.createDataFrame(golden_rows(seconds_apart), TICK_SCHEMA)


# ---------------------------------------------------------------------------
# Avro encoding of test values (independent of the decoder under test).


def zigzag(n: int) -> bytes:
    u = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_bytes(b: bytes) -> bytes:
    return zigzag(len(b)) + b


def avro_str(s: str) -> bytes:
    return avro_bytes(s.encode("utf-8"))


def unscaled(value: str) -> bytes:
    n = int(Decimal(value) * 100)
    length = max(1, (n.bit_length() + 8) // 8)
    return n.to_bytes(length, "big", signed=True)


def feed_datum(measure_value: str, market="NASDAQ", ticker="AAPL", day=19814, ver=1, micros=1711929600000000, venue=None) -> bytes:
    body = (
        avro_str("00000000-0000-0000-0000-000000000001")
        + avro_str(market)
        + avro_str(ticker)
        + zigzag(day)
        + avro_bytes(unscaled(measure_value))
        + zigzag(ver)
        + zigzag(micros)
        + zigzag(micros)
    )
    if venue is not None:
        body += zigzag(1) + avro_str(venue)
    return body


def framed(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + struct.pack(">i", schema_id) + body


def header(tag: str):
    return {"key": "src_topic", "value": tag.encode("utf-8")}


def records_df(spark, rows):
    """rows: (value, topic, offset, headers, seconds)"""
    data = [
        (b"k", value, topic, 0, offset, BASE + dt.timedelta(seconds=sec), 0, headers)
        for value, topic, offset, headers, sec in rows
    ]
    return spark.createDataFrame(data, TOPIC_RECORD)
