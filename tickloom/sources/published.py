"""Published quotes read back from their topics.

Quote topics carry a JSON key ``{"market","ticker","tradeDate"}`` and a JSON
value with the quote fields (camelCase).  The unified processor's topic
writes its update time as an ISO instant ending in ``Z``; the joined
variant's topic writes a local date-time, read here as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("tradeDate", T.StringType()),
        T.StructField("spot", T.DecimalType(10, 2)),
        T.StructField("open", T.DecimalType(10, 2)),
        T.StructField("low", T.DecimalType(10, 2)),
        T.StructField("high", T.DecimalType(10, 2)),
        T.StructField("close", T.DecimalType(10, 2)),
        T.StructField("change", T.DecimalType(18, 6)),
        T.StructField("volume", T.DecimalType(17, 2)),
        T.StructField("ver", T.LongType()),
        T.StructField("lastUpdDate", T.StringType()),
    ]
)

REPLAY_COLUMNS = [
    "topic",
    "partition",
    "offset",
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


def _update_time(text):
    zoned = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def parse_quote_value(value) -> list:
    """Typed quote fields of a JSON value (all null if it is not a JSON
    object)."""
    q = F.from_json(value.cast("string"), QUOTE_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return [
        q["market"].alias("market"),
        q["ticker"].alias("ticker"),
        q["tradeDate"].try_cast("date").alias("trade_date"),
        q["spot"].alias("spot"),
        q["open"].alias("open"),
        q["low"].alias("low"),
        q["high"].alias("high"),
        q["close"].alias("close"),
        q["change"].alias("change"),
        q["volume"].alias("volume"),
        q["ver"].alias("ver"),
        _update_time(q["lastUpdDate"]).alias("last_upd_date"),
    ]


def replay(records: DataFrame) -> DataFrame:
    """Every published quote record (tombstones skipped) as a typed row."""
    return records.where(F.col("value").isNotNull()).select("topic", "partition", "offset", *parse_quote_value(F.col("value")))


COMPACT_COLUMNS = ["topic", "market", "ticker", "trade_date", "spot", "open", "low", "high", "change", "volume", "ver", "offset"]


def compact(records: DataFrame) -> DataFrame:
    """The latest record per (topic, key bytes) by offset, as a compacted
    topic keeps it; keys whose latest record is a tombstone vanish."""
    latest = records.groupBy("topic", "key").agg(
        F.max("offset").alias("offset"), F.max_by(F.col("value"), F.col("offset")).alias("value")
    )
    return latest.where(F.col("value").isNotNull()).select("topic", "offset", *parse_quote_value(F.col("value"))).select(*COMPACT_COLUMNS)
