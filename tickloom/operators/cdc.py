"""Transforms of the change capture, as table-level operators.

The capture filters changes to one schema, names a topic per table, keys
each message, tags the value with its topic, moves that tag into a header
and finally replaces the envelope by the new row state.  Each step is a
projection or filter, so the whole chain runs in one stage without a
shuffle, in batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import SRC_TOPIC_HEADER

FEED_TABLES = ("price_feed", "volume_feed")


def schema_filter(changes: DataFrame, schemas: tuple[str, ...] = ("stock",)) -> DataFrame:
    """Changes captured from the given schemas only (exact names)."""
    return changes.where(F.col("schema_name").isin(*schemas))


def topic_name(prefix: str = "postgres", delimiter: str = "_") -> Column:
    """Destination topic: prefix, schema and table joined by the delimiter."""
    return F.concat_ws(delimiter, F.lit(prefix), F.col("schema_name"), F.col("table_name"))


def topic_route(changes: DataFrame, prefix: str = "postgres", delimiter: str = "_") -> DataFrame:
    return changes.withColumn("topic", topic_name(prefix, delimiter))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def message_key(market: Column, ticker: Column, trade_days: Column, id_: Column, table: Column) -> Column:
    """Message key text: ``Struct{market=M,ticker=T,trade_date=D}`` (D in
    epoch days) for the feed tables, ``Struct{market=M,ticker=T}`` for
    company profiles, ``Struct{id=I}`` for any other table.  Null fields
    print as ``null``."""
    feed = F.concat(
        F.lit("Struct{market="), _text(market), F.lit(",ticker="), _text(ticker), F.lit(",trade_date="), _text(trade_days), F.lit("}")
    )
    profile = F.concat(F.lit("Struct{market="), _text(market), F.lit(",ticker="), _text(ticker), F.lit("}"))
    other = F.concat(F.lit("Struct{id="), _text(id_), F.lit("}"))
    return F.when(table.isin(*FEED_TABLES), feed).when(table == "company_profile", profile).otherwise(other)


def envelope_message_key() -> Column:
    """Message key of a change envelope, from ``after`` (``before`` for
    deletes)."""
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return message_key(row["market"], row["ticker"], row["trade_date"], row["id"], F.col("source.table"))


def src_topic_header(topic: Column) -> Column:
    """A one-element header array carrying the topic as ``src_topic``."""
    return F.array(F.struct(F.lit(SRC_TOPIC_HEADER).alias("key"), F.encode(topic, "UTF-8").alias("value")))


def insert_topic_field(changes: DataFrame, prefix: str = "postgres", delimiter: str = "_") -> DataFrame:
    """Change envelopes as a column ``value``, tagged with their destination
    topic in the field ``src_topic``."""
    topic = F.concat_ws(delimiter, F.lit(prefix), "source.schema", "source.table")
    return changes.select(F.struct(*changes.columns, topic.alias(SRC_TOPIC_HEADER)).alias("value"))


def field_to_header(messages: DataFrame, field: str = SRC_TOPIC_HEADER) -> DataFrame:
    """Move ``field`` out of ``value`` into a header of the same name."""
    header = F.struct(F.lit(field).alias("key"), F.encode(F.col("value")[field], "UTF-8").alias("value"))
    return messages.select(F.col("value").dropFields(field).alias("value"), F.array(header).alias("headers"))


def unwrap(changes: DataFrame) -> DataFrame:
    """New row states: changes with op r, c or u and a non-null after row;
    deletes are dropped."""
    return changes.where(F.col("op").isin("r", "c", "u") & F.col("after").isNotNull())
