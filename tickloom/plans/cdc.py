"""Jobs over the captured change log and the source-table extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.bytes import epoch_date, price_decimal, unscaled_integer, upper_hex
from tickloom.operators import cdc, history, quotes
from tickloom.operators.fold import TickOrder, pack_seq_wide
from tickloom.plans.tables import table, table_path
from tickloom.sources import changes as ch

# Log positions advance by the size of the change records, so a chunk of
# 2^24 bytes (16 MiB) of log holds a bounded number of changes however busy a
# key is, and the history scan of a busy key spreads over many tasks.
LSN_CHUNK = 2**24


def change_log(spark: SparkSession, root: str) -> DataFrame:
    return ch.read_changes(spark, table_path(root, "change_log"))


def cdc_change_scan(spark: SparkSession, root: str) -> DataFrame:
    """The change log as typed change rows."""
    return ch.change_scan(change_log(spark, root))


def cdc_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current source-table rows as snapshot-read changes."""
    return ch.snapshot_changes(table(spark, root, "price_feed"), table(spark, root, "volume_feed"), table(spark, root, "company_profile"))


def cdc_schema_filter(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the stock schema only."""
    return cdc.schema_filter(cdc_change_scan(spark, root)).select("lsn", "op", "schema_name", "table_name", "id", "market", "ticker")


def cdc_topic_route(spark: SparkSession, root: str, prefix: str = "postgres", delimiter: str = "_") -> DataFrame:
    """Destination topic of every change."""
    return cdc.topic_route(cdc_change_scan(spark, root), prefix, delimiter).select("lsn", "schema_name", "table_name", "topic")


def cdc_message_key(spark: SparkSession, root: str) -> DataFrame:
    """Message key of every change."""
    return change_log(spark, root).select(
        F.col("source.lsn").alias("lsn"), "op", F.col("source.table").alias("table_name"), cdc.envelope_message_key().alias("message_key")
    )


def cdc_insert_topic_field(spark: SparkSession, root: str) -> DataFrame:
    """Every change value tagged with its destination topic."""
    tagged = cdc.insert_topic_field(change_log(spark, root))
    return tagged.select("value.source.lsn", "value.op", F.col("value.src_topic").alias("topic"), "value.src_topic")


def cdc_field_to_header(spark: SparkSession, root: str) -> DataFrame:
    """The topic tag moved from the value into a header."""
    moved = cdc.field_to_header(cdc.insert_topic_field(change_log(spark, root)))
    has_field = "src_topic" in moved.schema["value"].dataType.fieldNames()
    return moved.select("value.source.lsn", "headers", F.lit(has_field).alias("has_field"))


def cdc_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """New row states of inserts, updates and snapshot reads."""
    return cdc.unwrap(change_log(spark, root)).select(
        F.col("source.lsn").alias("lsn"), F.col("source.table").alias("table_name"), *ch.decoded_row(F.col("after"))
    )


def feed_epoch_date(spark: SparkSession, root: str) -> DataFrame:
    """Captured epoch days as dates."""
    return (
        change_log(spark, root)
        .where(F.col("after.trade_date").isNotNull())
        .select(F.col("source.lsn").alias("lsn"), F.col("after.trade_date").alias("days"), epoch_date(F.col("after.trade_date")).alias("trade_date"))
    )


def feed_price_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Captured price bytes as decimals at scale 2."""
    return (
        change_log(spark, root)
        .where(F.col("after.price").isNotNull())
        .select(F.col("source.lsn").alias("lsn"), upper_hex(F.col("after.price")).alias("price_hex"), price_decimal(F.col("after.price"), 10, 2).alias("price"))
    )


def feed_unscaled_integer(spark: SparkSession, root: str) -> DataFrame:
    """Captured volume bytes as the unscaled integer."""
    return (
        change_log(spark, root)
        .where(F.col("after.volume").isNotNull())
        .select(F.col("source.lsn").alias("lsn"), upper_hex(F.col("after.volume")).alias("volume_hex"), unscaled_integer(F.col("after.volume")).alias("unscaled"))
    )


def change_ticks(changes: DataFrame, schema: str = "stock") -> DataFrame:
    """Price and volume ticks from change envelopes: inserts, updates and
    snapshot reads of the two feed tables with a non-null measure."""
    table_ = F.col("source.table")
    kind = F.when(table_ == "price_feed", F.lit("price")).when(table_ == "volume_feed", F.lit("volume"))
    price = price_decimal(F.col("after.price"), 10, 2)
    volume = price_decimal(F.col("after.volume"), 15, 2)
    rows = changes.where(
        (F.col("source.schema") == schema) & table_.isin("price_feed", "volume_feed") & F.col("op").isin("r", "c", "u") & F.col("after").isNotNull()
    ).select(
        F.col("source.lsn").alias("lsn"),
        "ts_ms",
        table_.alias("table_name"),
        F.col("after.market").alias("market"),
        F.col("after.ticker").alias("ticker"),
        epoch_date(F.col("after.trade_date")).alias("trade_date"),
        kind.alias("kind"),
        F.when(kind == "price", price).alias("price"),
        F.when(kind == "volume", volume).alias("volume"),
    )
    return rows.where(F.when(F.col("kind") == "price", F.col("price").isNotNull()).otherwise(F.col("volume").isNotNull()))


def log_order() -> TickOrder:
    """Order of captured changes: log position, capture time, table.

    Within one table (log position, capture time) pack into one decimal, so
    the fold runs as hash aggregates grouped by (key, table); the packed
    value already orders the pair, and the table breaks remaining ties.
    """
    seq = pack_seq_wide(F.col("lsn"), F.col("ts_ms"))
    return TickOrder(
        columns=(F.col("lsn"), F.col("ts_ms"), F.col("table_name")),
        packed=(seq, ("table_name",), lambda s: F.struct(s, F.col("table_name"))),
    )


def cdc_quote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current quotes computed straight from the change log, in log order."""
    return quotes.quote_snapshot(change_ticks(change_log(spark, root)), log_order())


def cdc_quote_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Quote history per change of the price and volume tables."""
    t = change_ticks(change_log(spark, root))
    chunk = F.floor(F.col("lsn") / F.lit(LSN_CHUNK)).cast("bigint")
    return history.quote_changelog(t, log_order(), chunk=chunk, ident=("lsn",))


def seed_ticks(price_feed: DataFrame, volume_feed: DataFrame) -> DataFrame:
    """Source-table rows as ticks, as a first capture snapshot reads them."""
    p = price_feed.where(F.col("price").isNotNull()).select(
        "market", "ticker", "trade_date", F.lit("price").alias("kind"), "price", F.lit(None).cast("decimal(15,2)").alias("volume"), "lastupd", "id"
    )
    v = volume_feed.where(F.col("volume").isNotNull()).select(
        "market", "ticker", "trade_date", F.lit("volume").alias("kind"), F.lit(None).cast("decimal(10,2)").alias("price"), "volume", "lastupd", "id"
    )
    return p.unionByName(v)


def seed_order() -> TickOrder:
    """Per key all price rows first, then volume rows; within a table by
    (lastupd, id) with null lastupd last."""
    return TickOrder(
        columns=(
            F.when(F.col("kind") == "price", F.lit(0)).otherwise(F.lit(1)),
            F.col("lastupd").isNull(),
            F.col("lastupd"),
            F.col("id"),
        )
    )


def snapshot_seed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Initial quotes from the current source-table rows."""
    return quotes.quote_snapshot(seed_ticks(table(spark, root, "price_feed"), table(spark, root, "volume_feed")), seed_order())


CAPTURE_COLUMNS = ["lsn", "topic", "message_key", "src_topic", "tombstone", *ch.ROW_COLUMNS]


def capture_records(changes: DataFrame, schemas: tuple[str, ...] = ("stock",), prefix: str = "postgres", delimiter: str = "_") -> DataFrame:
    """Keyed, header-tagged, unwrapped records of one topic per table.

    Inserts, updates and snapshot reads become a record with the new row
    state and ``src_topic`` = its topic; a delete becomes a tombstone keyed
    by the deleted row, with no tag and no row fields.  Repeated changes give
    repeated records.  Works on batch and
    streaming DataFrames (one stage, no shuffle).
    """
    scoped = changes.where(F.col("source.schema").isin(*schemas))
    topic = F.concat_ws(delimiter, F.lit(prefix), F.col("source.schema"), F.col("source.table"))
    is_delete = F.col("op") == "d"
    # Every insert, update, snapshot read and delete gives one record; a
    # change without a row state still gives a record with null fields.
    kept = scoped.where(F.col("op").isin("r", "c", "u", "d"))
    return kept.select(
        F.col("source.lsn").alias("lsn"),
        topic.alias("topic"),
        cdc.envelope_message_key().alias("message_key"),
        F.when(~is_delete, topic).alias("src_topic"),
        is_delete.alias("tombstone"),
        # A delete's row is null, so all its row fields are null.
        *ch.decoded_row(F.when(~is_delete, F.col("after"))),
    )


# Expected-result SQL (DuckDB, tables as views under their names) stating what
# some of the jobs above return; the tests compare the jobs with it.

CDC_TOPIC_ROUTE_SQL = """
SELECT source.lsn AS lsn, source.schema AS schema_name, source."table" AS table_name,
       concat_ws('_', 'postgres', source.schema, source."table") AS topic
FROM change_log
"""

CDC_SCHEMA_FILTER_SQL = """
SELECT source.lsn AS lsn, op, source.schema AS schema_name, source."table" AS table_name,
       CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
       CASE WHEN op = 'd' THEN before.market ELSE after.market END AS market,
       CASE WHEN op = 'd' THEN before.ticker ELSE after.ticker END AS ticker
FROM change_log
WHERE source.schema = 'stock'
"""

FEED_EPOCH_DATE_SQL = """
SELECT source.lsn AS lsn, after.trade_date AS days, DATE '1970-01-01' + after.trade_date AS trade_date
FROM change_log
WHERE after.trade_date IS NOT NULL
"""

CDC_MESSAGE_KEY_SQL = """
SELECT lsn, op, table_name,
       CASE WHEN table_name IN ('price_feed', 'volume_feed')
            THEN 'Struct{market=' || coalesce(market, 'null') || ',ticker=' || coalesce(ticker, 'null')
                 || ',trade_date=' || coalesce(CAST(days AS VARCHAR), 'null') || '}'
            WHEN table_name = 'company_profile'
            THEN 'Struct{market=' || coalesce(market, 'null') || ',ticker=' || coalesce(ticker, 'null') || '}'
            ELSE 'Struct{id=' || coalesce(id, 'null') || '}' END AS message_key
FROM (SELECT source.lsn AS lsn, op, source."table" AS table_name,
             CASE WHEN op = 'd' THEN before.market ELSE after.market END AS market,
             CASE WHEN op = 'd' THEN before.ticker ELSE after.ticker END AS ticker,
             CASE WHEN op = 'd' THEN before.trade_date ELSE after.trade_date END AS days,
             CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id
      FROM change_log)
"""
