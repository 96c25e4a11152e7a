"""Streaming jobs: sources in, topics (folders) out, checkpointed.

Every job takes streaming DataFrames (Kafka topics via
``tickloom.sources.feeds.read_record_stream(fmt="kafka", ...)``, or file
streams of the same row shape), an output root on shared storage and a
trigger, and returns the started ``StreamingQuery`` objects.  Each query
keeps its checkpoint under ``<out_root>/_checkpoints/<name>``; restarting a
job with the same ``out_root`` resumes after the last committed micro-batch,
so nothing is lost or written twice by the restart itself (the file sink
commits its output with the batch).

Outputs:

* append sinks write Parquet folders (one per topic) in ``append`` mode;
* upsert sinks write every micro-batch's changed rows with its
  ``batch_id`` and compact them now and then; ``read_upserts`` returns the
  latest row per key.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.formats import instant_text, quote_key_json
from tickloom.operators import publish
from tickloom.plans.cdc import capture_records
from tickloom.schemas import KEY, PRICE_TOPIC, QUOTE_FEED_TOPIC, QUOTE_TOPIC, VOLUME_TOPIC
from tickloom.sources import feeds, sinks
from tickloom.streaming import live

QUOTE_RECORD_COLUMNS = [
    "topic",
    "partition",
    "offset",
    *KEY,
    "spot",
    "open",
    "low",
    "high",
    "close",
    "change",
    "volume",
    "ver",
    "last_upd_date",
    "key",
    "value",
]


#: Batches of an upsert sink between two compactions.
COMPACT_EVERY = 20


def _checkpoint(out_root: str, name: str) -> str:
    return os.path.join(out_root, "_checkpoints", name)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def kafka_rows(df: DataFrame, topic: str | None) -> DataFrame:
    """The columns that the Kafka sink writes: key, value, topic and, where
    ``df`` has them, headers.  Without ``topic`` each row names its own."""
    key, value = F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    return df.select(key, value, F.lit(topic).alias("topic") if topic else F.col("topic"), *[c for c in df.columns if c == "headers"])


def append_sink(
    df: DataFrame,
    out_root: str,
    name: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    kafka_options: dict[str, str] | None = None,
    topic_per_row: bool = False,
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``<out_root>/<name>``, or, with
    ``kafka_options`` (``kafka.bootstrap.servers`` and so on), to the Kafka
    topic ``name`` or that of each row: the rows' ``key``, ``value`` and
    ``headers`` become the record's.  The checkpoint stays under ``out_root``."""
    if kafka_options is not None:
        w = kafka_rows(df, None if topic_per_row else name).writeStream.format("kafka").options(**kafka_options).outputMode("append")
        w = w.option("checkpointLocation", _checkpoint(out_root, name))
        return _trigger(w, trigger).start()
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", _checkpoint(out_root, name))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger).start(os.path.join(out_root, name))


def upsert_sink(
    df: DataFrame, out_root: str, name: str, key: list[str], trigger: dict | None = None, kafka_options: dict[str, str] | None = None
) -> StreamingQuery:
    """Write the rows an ``update``-mode stream emits, each micro-batch to a
    folder of its own, ``<out_root>/<name>/batch_id=<n>``, or to the Kafka
    topic ``name``.  A batch that is run again after a restart replaces what
    it wrote before; a topic gets it again.

    Every ``COMPACT_EVERY`` batches the latest row of each ``key`` is written
    to a folder that readers start from, so that they never read more than
    that many batches."""
    if kafka_options is not None:
        w = kafka_rows(df, name).writeStream.format("kafka").options(**kafka_options).outputMode("update")
        return _trigger(w.option("checkpointLocation", _checkpoint(out_root, name)), trigger).start()
    path = os.path.join(out_root, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            rows = read_upserts(batch.sparkSession, out_root, name, key, before=batch_id)
            rows.write.mode("overwrite").parquet(os.path.join(_compacted(out_root, name), f"generation={batch_id}"))

    w = df.writeStream.outputMode("update").option("checkpointLocation", _checkpoint(out_root, name)).foreachBatch(write_batch)
    return _trigger(w, trigger).start()


def _compacted(out_root: str, name: str) -> str:
    return os.path.join(out_root, f"{name}-compacted")


def read_upserts(spark: SparkSession, out_root: str, name: str, key: list[str], before: int | None = None) -> DataFrame:
    """Latest row per key of an upsert sink (greatest batch id wins): the last
    compacted rows, of a batch ``before`` the given one, and what came after."""
    rows = spark.read.parquet(os.path.join(out_root, name))
    done = [g for g in sinks.list_generations(spark, _compacted(out_root, name)) if before is None or g < before]
    if done:
        kept = spark.read.parquet(os.path.join(_compacted(out_root, name), f"generation={done[-1]}"))
        rows = rows.where(F.col("batch_id") > done[-1]).unionByName(kept.withColumn("batch_id", F.lit(done[-1])))
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]), F.col("batch_id")).alias("_r"))
    return latest.select(*key, "_r.*")


def _spread(records: DataFrame, decode_partitions: int | None) -> DataFrame:
    """Optionally spread each micro-batch over ``decode_partitions`` tasks
    before decoding, for sources that deliver few partitions per trigger
    (one file per trigger); Kafka sources already deliver one partition per
    topic partition and need none."""
    return records.repartition(decode_partitions) if decode_partitions else records


def _available_now(trigger: dict | None) -> bool:
    return not trigger or bool(trigger.get("availableNow"))


def _kept_ticks(classified: DataFrame, out_root: str, trigger: dict | None) -> tuple[StreamingQuery, DataFrame]:
    """Write classified records once, ticks and rejects side by side, and
    stream the ticks from there.

    The first stage appends to ``<out_root>/classified``, partitioned by
    ``outcome`` (``tick`` or ``reject``).  With an ``availableNow`` trigger it
    runs to completion before the ticks are read; with others the next stage
    picks up each batch that the first commits."""
    outcome = F.when(F.col("reason").isNull(), F.lit("tick")).otherwise(F.lit("reject"))
    first = append_sink(classified.withColumn("outcome", outcome), out_root, "classified", trigger, partition_by=["outcome"])
    if _available_now(trigger):
        run_to_end([first])
    written = classified.sparkSession.readStream.schema(classified.schema.add("outcome", "string")).parquet(os.path.join(out_root, "classified"))
    return first, written.where(F.col("outcome") == "tick").select(*feeds.TICK_COLUMNS)


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Records that a job quarantined, with their reason."""
    rows = spark.read.parquet(os.path.join(out_root, "classified"))
    return rows.where(F.col("outcome") == "reject").select(*feeds.REJECT_COLUMNS)


def start_quote_processor(
    records: DataFrame,
    registry: dict[int, str],
    out_root: str,
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    decode_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Unified processor: both feed topics, routed by header, are folded per
    key, and every quote update is appended with its JSON key and value to
    ``quote`` (a folder, or the Kafka topic with ``kafka_options``).  Records
    with other tags are dropped; ``read_rejects`` returns the undecodable."""
    first, ticks = _kept_ticks(feeds.split_ticks_and_rejects(_spread(records, decode_partitions), registry), out_root, trigger)
    updates = live.with_quote_json(live.consolidate(ticks)).select(*QUOTE_RECORD_COLUMNS)
    return [first, append_sink(updates, out_root, QUOTE_TOPIC, trigger, kafka_options=kafka_options)]


def start_split_processor(
    price_records: DataFrame | None,
    volume_records: DataFrame | None,
    registry: dict[int, str],
    out_root: str,
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    decode_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Split processor: a price stream and a volume stream classified by
    topic (headers ignored) update one shared state per key and publish to
    ``quote`` as the unified processor does.  Spark state belongs to one
    operator, so the two streams are unioned in front of it.  Either stream
    may be omitted to run one half alone."""
    parts = [
        feeds.split_by_topic(_spread(records, decode_partitions), registry, (topic,))
        for records, topic in ((price_records, PRICE_TOPIC), (volume_records, VOLUME_TOPIC))
        if records is not None
    ]
    first, ticks = _kept_ticks(reduce(DataFrame.unionByName, parts), out_root, trigger)
    updates = live.with_quote_json(live.consolidate(ticks)).select(*QUOTE_RECORD_COLUMNS)
    return [first, append_sink(updates, out_root, QUOTE_TOPIC, trigger, kafka_options=kafka_options)]


def start_join_processor(
    records: DataFrame,
    registry: dict[int, str],
    out_root: str,
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    decode_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Joined processor: feeds classified by topic, both summarized per key
    in one streaming aggregate, keys with both sides re-published to
    ``quote_feed`` (a folder, or the Kafka topic) whenever either changes."""
    first, ticks = _kept_ticks(feeds.split_by_topic(_spread(records, decode_partitions), registry), out_root, trigger)
    quotes = live.with_quote_json(live.joined(ticks), local_time=True).withColumn("topic", F.lit(QUOTE_FEED_TOPIC))
    return [first, upsert_sink(quotes, out_root, QUOTE_FEED_TOPIC, KEY, trigger, kafka_options)]


def _start_table(table, records, registry, out_root, trigger, name, decode_partitions, key=KEY) -> list[StreamingQuery]:
    first, ticks = _kept_ticks(feeds.split_ticks_and_rejects(_spread(records, decode_partitions), registry), out_root, trigger)
    return [first, upsert_sink(table(ticks), out_root, name, key, trigger)]


def start_snapshot(records: DataFrame, registry: dict[int, str], out_root: str, trigger: dict | None = None, name: str = "quote_snapshot", decode_partitions: int | None = None) -> list[StreamingQuery]:
    """Live table of current quotes, upserted by key each micro-batch."""
    return _start_table(live.snapshot, records, registry, out_root, trigger, name, decode_partitions)


def start_feed_tables(records: DataFrame, registry: dict[int, str], out_root: str, trigger: dict | None = None, name: str = "feed_tables", decode_partitions: int | None = None) -> list[StreamingQuery]:
    """Price and volume summary tables kept up to date."""
    return _start_table(live.feed_tables, records, registry, out_root, trigger, name, decode_partitions, ["feed", *KEY])


def start_join(records: DataFrame, registry: dict[int, str], out_root: str, trigger: dict | None = None, name: str = "quote_join", decode_partitions: int | None = None) -> list[StreamingQuery]:
    """The joined variant's quotes (routed by header), re-emitted on change."""
    return _start_table(live.joined, records, registry, out_root, trigger, name, decode_partitions)


ALERT_TOPIC = "price_alert"
ALERT_COLUMNS = ["topic", "partition", "offset", "timestamp", *KEY, "ver", "direction", "open", "spot", "change"]


def start_price_alerts(
    records: DataFrame,
    registry: dict[int, str],
    out_root: str,
    limit: int = 5,
    trigger: dict | None = None,
    kafka_options: dict[str, str] | None = None,
    decode_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Alert once for each move of a price ``limit`` percent away from its
    open, appended to ``price_alert`` (a folder, or the Kafka topic) with the
    instrument-day as JSON key and the alert as JSON value."""
    first, ticks = _kept_ticks(feeds.split_ticks_and_rejects(_spread(records, decode_partitions), registry), out_root, trigger)
    key = quote_key_json(F.col("market"), F.col("ticker"), F.col("trade_date"))
    value = F.to_json(F.struct("direction", "open", "spot", "change", "ver", instant_text(F.col("timestamp")).alias("time")))
    alerts = live.price_alerts(ticks, limit).select(*ALERT_COLUMNS, key.alias("key"), value.alias("value"))
    return [first, append_sink(alerts, out_root, ALERT_TOPIC, trigger, kafka_options=kafka_options)]


def start_capture(changes: DataFrame, out_root: str, trigger: dict | None = None, schemas: tuple[str, ...] = ("stock",)) -> list[StreamingQuery]:
    """Capture job: change envelopes to keyed, tagged, unwrapped records,
    written to one folder per topic (``<out_root>/records/topic=<name>``),
    delete tombstones kept."""
    return [append_sink(capture_records(changes, schemas), out_root, "records", trigger, partition_by=["topic"])]


def start_publish(
    changes: DataFrame,
    writers: dict[str, tuple[int, str]],
    out_root: str,
    trigger: dict | None = None,
    schemas: tuple[str, ...] = ("stock",),
    kafka_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Publish captured changes to one topic per source table, as the records
    that feed consumers read.

    Changes are encoded once and appended to ``<out_root>/published``, by
    ``outcome`` (``record`` or ``reject``) and ``topic``.  With
    ``kafka_options`` a second stream sends the committed records on to their
    Kafka topics.  The folder is written exactly once whatever restarts; a
    Kafka topic may get the records of an interrupted micro-batch again."""
    records = publish.topic_records(changes, writers, schemas)
    outcome = F.when(F.col("reason").isNull(), F.lit("record")).otherwise(F.lit("reject"))
    first = append_sink(records.withColumn("outcome", outcome), out_root, "published", trigger, partition_by=["outcome", "topic"])
    if kafka_options is None:
        return [first]
    if _available_now(trigger):
        run_to_end([first])
    written = changes.sparkSession.readStream.schema(records.schema.add("outcome", "string")).parquet(os.path.join(out_root, "published"))
    return [first, append_sink(written.where("outcome = 'record'"), out_root, "topics", trigger, kafka_options=kafka_options, topic_per_row=True)]


def read_published(spark: SparkSession, out_root: str) -> DataFrame:
    """The records that ``start_publish`` wrote."""
    rows = spark.read.parquet(os.path.join(out_root, "published"))
    return rows.where(F.col("outcome") == "record").select(*publish.PUBLISH_COLUMNS)


def read_unpublished(spark: SparkSession, out_root: str) -> DataFrame:
    """The changes that ``start_publish`` could not encode, with the reason."""
    rows = spark.read.parquet(os.path.join(out_root, "published"))
    return rows.where(F.col("outcome") == "reject").select("lsn", "topic", "key", "reason")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

