"""Feed topic records: reading, routing, decoding into ticks.

Feed records have the row shape of Spark's Kafka source with headers
(``tickloom.schemas.TOPIC_RECORD``).  The same functions work on a batch
DataFrame (a Parquet copy of the topics) and on a streaming one
(``readStream.format("kafka")`` with ``includeHeaders``, or a file stream).

A feed record becomes a *tick* when its last ``src_topic`` header names the
price or the volume feed (ignoring case) and its registry-framed Avro value
decodes completely into a datum carrying that measure.  Records tagged with
any other topic are dropped; every other record is quarantined with one
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.bytes import epoch_date, local_micros, scale_unscaled, unscaled_integer
from tickloom.functions.headers import header_last_value
from tickloom.schemas import PRICE_TOPIC, SRC_TOPIC_HEADER, TOPIC_RECORD, VOLUME_TOPIC
from tickloom.sources import avro

TICK_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "market",
    "ticker",
    "trade_date",
    "kind",
    "price",
    "volume",
    "lastupd",
]

REJECT_COLUMNS = ["topic", "partition", "offset", "tag", "reason"]

_RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Topic records as a batch DataFrame."""
    return spark.read.format(fmt).options(**options).load(path).select(*_RECORD_COLUMNS)


def read_record_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Topic records as a stream.  For files (``path``) the schema is given
    explicitly; for ``fmt="kafka"`` pass the broker options instead of a
    path (``includeHeaders`` is set)."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return reader.option("includeHeaders", "true").load().select(*_RECORD_COLUMNS)
    return reader.schema(TOPIC_RECORD).load(path).select(*_RECORD_COLUMNS)


def topic_scan(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Records of one topic (exact name), key decoded from UTF-8."""
    return records.where(F.col("topic") == F.lit(topic)).withColumn("key", F.col("key").cast("string"))


def feed_tag(headers: Column | str = "headers") -> Column:
    """Tag of a feed record: its last ``src_topic`` header, as text."""
    return header_last_value(headers, SRC_TOPIC_HEADER)


def route_by_header(records: DataFrame) -> DataFrame:
    """Adds ``tag`` and ``route``: reject (tombstone or no tag), price,
    volume (the feed topics, ignoring case) or drop (any other tag).

    The tag is computed once into a column: each use of the header lambda
    would otherwise be evaluated again for every row."""
    tagged = records.withColumn("tag", feed_tag())
    lower = F.lower(F.col("tag"))
    route = (
        F.when(F.col("value").isNull() | F.col("tag").isNull(), F.lit("reject"))
        .when(lower == PRICE_TOPIC, F.lit("price"))
        .when(lower == VOLUME_TOPIC, F.lit("volume"))
        .otherwise(F.lit("drop"))
    )
    return tagged.withColumn("route", route)


def _classified(records: DataFrame, registry: dict[int, str], kinds: tuple[str, ...], carry: tuple[str, ...] = ()) -> DataFrame:
    """Routed and decoded records with ``reason`` (null for ticks).

    Dropped records and records routed to a kind outside ``kinds`` are removed
    before decoding.  Only records routed to a feed are decoded.
    """
    routed = route_by_header(
        records.select("topic", "partition", "offset", "timestamp", "value", "headers", *carry)
    ).where(F.col("route").isin("reject", *kinds))
    decoded = avro.decode_framed(
        routed.drop("headers").withColumn("_want", F.col("route") != "reject"), registry, "value", "_want"
    )
    # The measure is read into columns first: each use of the expressions would
    # otherwise read its bytes again.
    is_price, is_volume = F.col("route") == "price", F.col("route") == "volume"
    unscaled = unscaled_integer(F.when(is_price, F.col("avro_price")).when(is_volume, F.col("avro_volume")))
    measured = decoded.withColumn("_unscaled", unscaled).withColumns(
        {
            "_price": F.when(is_price, scale_unscaled(F.col("_unscaled"), 10, 2)),
            "_volume": F.when(is_volume, scale_unscaled(F.col("_unscaled"), 15, 2)),
        }
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("tag").isNull(), F.lit("no_header"))
        .when(F.col("decode_status") != avro.OK, F.col("decode_status"))
        .when(F.col("_price").isNull() & F.col("_volume").isNull(), F.lit(avro.BAD_BODY))
    )
    return measured.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "tag",
        reason.alias("reason"),
        *carry,
        F.col("avro_market").alias("market"),
        F.col("avro_ticker").alias("ticker"),
        epoch_date(F.col("avro_trade_date")).alias("trade_date"),
        F.col("route").alias("kind"),
        F.col("_price").alias("price"),
        F.col("_volume").alias("volume"),
        local_micros(F.col("avro_lastupd")).alias("lastupd"),
    )


def feed_ticks(
    records: DataFrame,
    registry: dict[int, str],
    kinds: tuple[str, ...] = ("price", "volume"),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted feed records as typed ticks (``TICK_COLUMNS``), one per record,
    repeats included.  ``kinds`` restricts the feeds kept (routing happens
    before decoding, so unwanted feeds are never decoded); ``carry`` names
    record columns to pass through."""
    cols = TICK_COLUMNS + list(carry)
    return _classified(records, registry, kinds, carry).where(F.col("reason").isNull() & (F.col("kind") != "reject")).select(*cols)


def feed_rejects(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Records that cannot become ticks, one reason each (``REJECT_COLUMNS``)."""
    return _classified(records, registry, ("price", "volume")).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def split_ticks_and_rejects(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Ticks and rejects in one pass: ``TICK_COLUMNS`` plus ``tag`` and
    ``reason`` (null for ticks), for jobs that write both outputs."""
    return _classified(records, registry, ("price", "volume")).select(*TICK_COLUMNS, "tag", "reason")


INGEST_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "schema_id",
    "id",
    "market",
    "ticker",
    "trade_date",
    "price",
    "volume",
    "company_name",
    "ver",
    "created",
    "lastupd",
]


def ingested(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Every record with its decoded, typed fields and ``decode_status``."""
    decoded = avro.decode_framed(records.select("topic", "partition", "offset", "timestamp", "value"), registry)
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "schema_id",
        F.col("avro_id").alias("id"),
        F.col("avro_market").alias("market"),
        F.col("avro_ticker").alias("ticker"),
        epoch_date(F.col("avro_trade_date")).alias("trade_date"),
        scale_unscaled(unscaled_integer(F.col("avro_price")), 10, 2).alias("price"),
        scale_unscaled(unscaled_integer(F.col("avro_volume")), 15, 2).alias("volume"),
        F.col("avro_company_name").alias("company_name"),
        F.col("avro_ver").alias("ver"),
        local_micros(F.col("avro_created")).alias("created"),
        local_micros(F.col("avro_lastupd")).alias("lastupd"),
        F.col("decode_status"),
    )


def avro_ingest(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Every record whose framed value decodes completely, as a typed feed
    row (``INGEST_COLUMNS``).  Headers and tags are not consulted."""
    return ingested(records, registry).where(F.col("decode_status") == avro.OK).select(*INGEST_COLUMNS)


def avro_ingest_rejects(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Records whose value does not decode: topic, partition, offset,
    schema_id (when the frame is readable) and the reason."""
    return (
        ingested(records, registry)
        .where(F.col("decode_status") != avro.OK)
        .select("topic", "partition", "offset", "schema_id", F.col("decode_status").alias("reason"))
    )


UNION_COLUMNS = ["topic", "partition", "offset", "timestamp", "id", "market", "ticker", "trade_date", "price", "volume", "ver", "lastupd"]


def feed_union(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Price and volume topics merged into one typed table, duplicates kept.

    Classified by topic name; each topic keeps only its own measure."""
    feeds = records.where(F.col("topic").isin(PRICE_TOPIC, VOLUME_TOPIC))
    rows = avro_ingest(feeds, registry)
    return rows.select(
        *UNION_COLUMNS[:8],
        F.when(F.col("topic") == PRICE_TOPIC, F.col("price")).alias("price"),
        F.when(F.col("topic") == VOLUME_TOPIC, F.col("volume")).alias("volume"),
        "ver",
        "lastupd",
    )


def split_by_topic(records: DataFrame, registry: dict[int, str], topics: tuple[str, ...] = (PRICE_TOPIC, VOLUME_TOPIC)) -> DataFrame:
    """Ticks and rejects of ``topics`` in one pass, as
    ``split_ticks_and_rejects`` returns them, classified by topic name:
    headers are ignored, so ``tag`` is null."""
    is_price = F.col("topic") == PRICE_TOPIC
    rows = ingested(records.where(F.col("topic").isin(*topics)), registry)
    measure = F.when(is_price, F.col("price").isNotNull()).otherwise(F.col("volume").isNotNull())
    reason = F.when(F.col("decode_status") != avro.OK, F.col("decode_status")).when(~measure, F.lit(avro.BAD_BODY))
    changed = {
        "kind": F.when(is_price, F.lit("price")).otherwise(F.lit("volume")),
        "price": F.when(is_price, F.col("price")),
        "volume": F.when(~is_price, F.col("volume")),
        "tag": F.lit(None).cast("string"),
        "reason": reason,
    }
    return rows.withColumns(changed).select(*TICK_COLUMNS, "tag", "reason")


def topic_ticks(records: DataFrame, registry: dict[int, str], topics: tuple[str, ...] = (PRICE_TOPIC, VOLUME_TOPIC)) -> DataFrame:
    """Ticks classified by topic name instead of header (headers ignored):
    records of the price topic are price ticks, of the volume topic volume
    ticks, when their value decodes with that measure."""
    rows = feed_union(records.where(F.col("topic").isin(*topics)), registry)
    kind = F.when(F.col("topic") == PRICE_TOPIC, F.lit("price")).otherwise(F.lit("volume"))
    ok = F.when(F.col("topic") == PRICE_TOPIC, F.col("price").isNotNull()).otherwise(F.col("volume").isNotNull())
    return rows.where(ok).select(
        "topic", "partition", "offset", "timestamp", "market", "ticker", "trade_date", kind.alias("kind"), "price", "volume", "lastupd"
    )


def replay_duplicates(records: DataFrame) -> DataFrame:
    """(topic, partition, offset) delivered more than once, with the number
    of copies."""
    return (
        records.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
