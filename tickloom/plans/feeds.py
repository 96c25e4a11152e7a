"""Jobs that read the feed topics: decoding, routing, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import routing
from tickloom.plans.tables import feed_records, registry, table
from tickloom.schemas import PRICE_TOPIC
from tickloom.sources import feeds, published, sinks


def ticks(spark: SparkSession, root: str, kinds: tuple[str, ...] = ("price", "volume")) -> DataFrame:
    """Typed price and volume ticks of the feed topics under ``root``."""
    return feeds.feed_ticks(feed_records(spark, root), registry(spark, root), kinds)


def feed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decode and route the feed topic records into typed ticks."""
    return ticks(spark, root)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that cannot become ticks, with one reason each."""
    return feeds.feed_rejects(feed_records(spark, root), registry(spark, root))


def feed_avro_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All captured topics' framed Avro values as a typed feed table."""
    return feeds.avro_ingest(feed_records(spark, root), registry(spark, root))


def feed_avro_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Values that do not decode, with the schema id when readable."""
    return feeds.avro_ingest_rejects(feed_records(spark, root), registry(spark, root))


def feed_topic_scan(spark: SparkSession, root: str, topic: str = PRICE_TOPIC) -> DataFrame:
    """The records of one feed topic with the key as text."""
    return feeds.topic_scan(feed_records(spark, root), topic)


def feed_union(spark: SparkSession, root: str) -> DataFrame:
    """Price and volume topics merged into one typed table."""
    return feeds.feed_union(feed_records(spark, root), registry(spark, root))


def feed_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once."""
    return feeds.replay_duplicates(feed_records(spark, root))


def header_last_value(spark: SparkSession, root: str, name: str = "src_topic") -> DataFrame:
    """The last header of a given name of every record, as text."""
    from tickloom.functions.headers import header_last_value as last

    return feed_records(spark, root).select("topic", "partition", "offset", last("headers", name).alias("value"))


def feed_route_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Route of every record by its last src_topic header."""
    return feeds.route_by_header(feed_records(spark, root)).select("topic", "partition", "offset", "tag", "route")


def feed_quote_key(spark: SparkSession, root: str) -> DataFrame:
    """Every tick re-keyed by the instrument-day of its value."""
    t = feeds.feed_ticks(feed_records(spark, root), registry(spark, root), carry=("key",))
    return routing.quote_key(t)


def quote_key_case_fold(spark: SparkSession, root: str) -> DataFrame:
    """Exact instrument-day keys grouped by their case-folded form."""
    return routing.key_case_fold(ticks(spark, root))


def quote_time_format(spark: SparkSession, root: str) -> DataFrame:
    """Trade date and tick time of every tick in the published formats."""
    return routing.time_formats(ticks(spark, root))



def quote_topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """Published quote records read back from the beginning."""
    return published.replay(table(spark, root, "quote_records"))


def quote_topic_compact(spark: SparkSession, root: str) -> DataFrame:
    """The latest published quote per topic and key."""
    return published.compact(table(spark, root, "quote_records"))


# Expected-result SQL (DuckDB, tables as views under their names).

FEED_REPLAY_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM feed_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""


def run_feed_ingest(spark: SparkSession, root: str, out_root: str) -> str:
    """Decode the feed topics once and write the ticks and the quarantined
    rejects as one new generation under ``out_root``, partitioned by
    ``outcome`` (``tick`` or ``reject``); returns the generation's path.
    Dropped records (other tags) are not written."""
    both = feeds.split_ticks_and_rejects(feed_records(spark, root), registry(spark, root))
    outcome = F.when(F.col("reason").isNull(), F.lit("tick")).otherwise(F.lit("reject"))
    return sinks.write_generation(both.withColumn("outcome", outcome), out_root, partition_by=["outcome"])


def run_avro_ingest(spark: SparkSession, root: str, out_root: str) -> str:
    """Decode every captured topic's values once and write the typed rows
    and the undecodable records (with reason and readable schema id) as one
    new generation under ``out_root``, partitioned by ``outcome`` (``row`` or
    ``reject``); returns the generation's path."""
    rows = feeds.ingested(feed_records(spark, root), registry(spark, root))
    outcome = F.when(F.col("decode_status") == "ok", F.lit("row")).otherwise(F.lit("reject"))
    return sinks.write_generation(rows.withColumn("outcome", outcome), out_root, partition_by=["outcome"])
