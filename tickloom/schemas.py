"""Column names and types shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# Instrument-day key of every quote.
KEY = ["market", "ticker", "trade_date"]

# Topic names of the change feeds and of the published quotes.
PRICE_TOPIC = "postgres_stock_price_feed"
VOLUME_TOPIC = "postgres_stock_volume_feed"
PROFILE_TOPIC = "postgres_stock_company_profile"
QUOTE_TOPIC = "quote"
QUOTE_FEED_TOPIC = "quote_feed"

# Header that carries the source topic of a feed record.
SRC_TOPIC_HEADER = "src_topic"

PRICE_TYPE = T.DecimalType(10, 2)
VOLUME_TYPE = T.DecimalType(15, 2)
RAW_VOLUME_TYPE = T.DecimalType(17, 2)
CHANGE_TYPE = T.DecimalType(18, 2)
EXACT_CHANGE_TYPE = T.DecimalType(18, 6)

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# Records of a topic, in the row shape of Spark's Kafka source with headers.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADERS_TYPE),
    ]
)

# One row of a captured table as the change log stores it (superset of the
# three source tables; fields a table lacks are null).
CHANGE_ROW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.IntegerType()),
        T.StructField("price", T.BinaryType()),
        T.StructField("volume", T.BinaryType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("ver", T.IntegerType()),
        T.StructField("created", T.LongType()),
        T.StructField("lastupd", T.LongType()),
    ]
)

CHANGE_SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
    ]
)

# A captured row-change envelope.
CHANGE_ENVELOPE = T.StructType(
    [
        T.StructField("before", CHANGE_ROW),
        T.StructField("after", CHANGE_ROW),
        T.StructField("source", CHANGE_SOURCE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Quote columns, in published order.
QUOTE_COLUMNS = [
    "market",
    "ticker",
    "trade_date",
    "spot",
    "open",
    "low",
    "high",
    "close",
    "change",
    "volume",
    "ver",
    "last_upd_date",
]
