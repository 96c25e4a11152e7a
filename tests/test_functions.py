import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickloom.functions import (
    change_pct_exact,
    change_pct_rounded,
    header_last_value,
    instant_text,
    price_decimal,
    unscaled_integer,
)
from tickloom.functions.change import change_pct_of_cents

# Big-endian two's-complement samples: hex, unscaled integer, value at scale 2.
WIRE = [
    ("00", 0, "0.00"),
    ("4205", 16901, "169.01"),
    ("00A5D9", 42457, "424.57"),
    ("0080", 128, "1.28"),
    ("80", -128, "-1.28"),
    ("FF7F", -129, "-1.29"),
    ("00878BF768", 2274097000, "22740970.00"),
    ("038D7EA4C67FFF", 999999999999999, "9999999999999.99"),
]


def test_unscaled_and_decimal(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _, _ in WIRE] + [(b"",), (bytes(9),), (None,)], "b binary")
    got = df.select(unscaled_integer("b").alias("u"), price_decimal("b", 15, 2).alias("d")).collect()
    for (h, u, d), row in zip(WIRE, got):
        assert row.u == u, h
        assert row.d == Decimal(d), h
    assert [r.u for r in got[-3:]] == [None, None, None]


def test_price_decimal_overflow_is_null(spark):
    df = spark.createDataFrame([(bytes.fromhex("038D7EA4C67FFF"),)], "b binary")
    assert df.select(price_decimal("b", 10, 2).alias("p")).first().p is None


def test_header_last_value(spark):
    rows = [
        ([{"key": "src_topic", "value": b"old"}, {"key": "x", "value": b"y"}, {"key": "src_topic", "value": b"new"}],),
        ([{"key": "SRC_TOPIC", "value": b"upper key"}],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "h array<struct<key:string,value:binary>>")
    got = [r.v for r in df.select(header_last_value("h", "src_topic").alias("v")).collect()]
    assert got == ["new", None, None, None]


def _half_away(x: Decimal, places: int) -> Decimal:
    from decimal import ROUND_HALF_UP

    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_change_matches_decimal_arithmetic(spark):
    pairs = [("169.01", "171.50"), ("200.00", "201.00"), ("200.00", "199.00"), ("169.01", "160.00"), ("3.00", "1.00"), ("0.03", "0.01")]
    pairs += [(f"{o / 100:.2f}", f"{s / 100:.2f}") for o in range(1, 400, 7) for s in range(0, 800, 13)]
    df = spark.createDataFrame([(Decimal(o), Decimal(s)) for o, s in pairs], "o decimal(10,2), s decimal(10,2)")
    got = df.select(
        change_pct_rounded(F.col("s"), F.col("o"), F.lit(2)).alias("r"), change_pct_exact(F.col("s"), F.col("o"), F.lit(2)).alias("e")
    ).collect()
    for (o, s), row in zip(pairs, got):
        ratio = (Decimal(s) - Decimal(o)) / Decimal(o)
        assert row.r == _half_away(ratio, 2) * 100, (o, s)
        exact = (Decimal(s) - Decimal(o)) * 100 / Decimal(o)
        assert row.e == _half_away(exact, 6), (o, s)


def test_change_edge_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00"), Decimal("5.00"), 2), (Decimal("0.00"), Decimal("0.00"), 1), (Decimal("10.00"), Decimal("10.05"), 1), (None, None, 0)],
        "o decimal(10,2), s decimal(10,2), n bigint",
    )
    got = df.select(change_pct_rounded(F.col("s"), F.col("o"), F.col("n")).alias("c")).collect()
    assert [r.c for r in got] == [None, Decimal("0.00"), Decimal("0.00"), None]


def test_change_of_cents_equals_change_of_prices(spark):
    cents = [-700, -3, 0, 1, 3, 199, 200, 201, 16901, 17150, 9_999_999_999]
    rows = [(o, s, n) for o in [*cents, None] for s in [*cents, *range(1, 800, 13), None] for n in (0, 1, 2)]
    df = spark.createDataFrame(rows, "o bigint, s bigint, n bigint")
    price = {c: (F.col(c).cast("decimal(10,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)") for c in "os"}
    of_cents, of_prices = change_pct_of_cents(F.col("s"), F.col("o"), F.col("n")), change_pct_rounded(price["s"], price["o"], F.col("n"))
    both = df.select("*", of_cents.alias("a"), of_prices.alias("b"))
    assert both.schema["a"].dataType == both.schema["b"].dataType
    assert both.where("not a <=> b").collect() == []


def test_instant_text(spark):
    ts = [
        dt.datetime(2024, 4, 1, 14, 30, 3, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 4, 1, 14, 30, 3, 123000, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 4, 1, 14, 30, 3, 123456, tzinfo=dt.timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    got = [r.x for r in df.select(instant_text(F.col("t")).alias("x")).collect()]
    assert got == ["2024-04-01T14:30:03Z", "2024-04-01T14:30:03.123Z", "2024-04-01T14:30:03.123456Z"]


def test_dates_and_times_out_of_range_are_null(spark):
    from tickloom.functions.bytes import epoch_date, local_micros

    df = spark.createDataFrame([(19814, 1711929600000000), (2**31 - 1, 2**63 - 1), (-(2**31), -(2**63))], "d int, m bigint")
    got = df.select(epoch_date("d").alias("d"), local_micros("m").alias("m")).collect()
    assert str(got[0].d) == "2024-04-01" and str(got[0].m) == "2024-04-01 00:00:00"
    assert [(r.d, r.m) for r in got[1:]] == [(None, None), (None, None)]
