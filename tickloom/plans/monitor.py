"""Jobs that watch the live feed and the quotes published from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import monitor
from tickloom.plans.tables import materialize, registry, table_path
from tickloom.sources.feeds import feed_ticks, read_records


def _live_ticks(spark: SparkSession, root: str) -> DataFrame:
    return materialize(feed_ticks(read_records(spark, table_path(root, "live_records")), registry(spark, root)))


def _published(spark: SparkSession, root: str) -> DataFrame:
    return monitor.published_quotes(read_records(spark, table_path(root, "live_quotes")))


def feed_order_audit(spark: SparkSession, root: str, logs: tuple[str, ...] = ("feed_records", "live_records")) -> DataFrame:
    """Offset gaps and timestamps that go backwards, per log, topic and
    partition; either breaks the tick order that quotes rely on."""
    audits = [monitor.order_audit(read_records(spark, table_path(root, log))).select(F.lit(log).alias("log"), "*") for log in logs]
    return reduce(DataFrame.union, audits)


def quote_latency_by_key(spark: SparkSession, root: str) -> DataFrame:
    """How long after a tick its quote is published, per instrument-day."""
    return monitor.quote_latency(_live_ticks(spark, root), _published(spark, root))


def quote_parity_job(spark: SparkSession, root: str) -> DataFrame:
    """Published quotes that differ from those recomputed from the feed."""
    return monitor.quote_parity(_live_ticks(spark, root), _published(spark, root))
