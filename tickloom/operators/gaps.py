"""What never reached a topic, or reached it wrong: changes and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formats import instant_text, quote_key_json, quote_value_json
from tickloom.operators.cdc import FEED_TABLES
from tickloom.operators.monitor import COMPARED
from tickloom.schemas import KEY, QUOTE_TOPIC, RAW_VOLUME_TYPE
from tickloom.sources.feeds import avro_ingest
from tickloom.sources.published import parse_quote_value


def missing_changes(changes: DataFrame, records: DataFrame, registry: dict[int, str], schemas: tuple[str, ...] = ("stock",)) -> DataFrame:
    """The envelopes of price and volume changes that no record of their
    topic carries, one each.

    Every update of a row raises its version, so table, ``id`` and ``ver``
    name a change; of envelopes that share them the last in the log counts.
    Deletes and changes without ``id`` or ``ver`` are not looked for.  Only
    these three columns of the records are compared.
    """
    wanted = changes.where(
        F.col("source.schema").isin(*schemas)
        & F.col("source.table").isin(*FEED_TABLES)
        & F.col("op").isin("r", "c", "u")
        & F.col("after.id").isNotNull()
        & F.col("after.ver").isNotNull()
    )
    name = [F.concat_ws("_", F.lit("postgres"), "source.schema", "source.table").alias("topic"), F.col("after.id").alias("id"), F.col("after.ver").alias("ver")]
    arrived = avro_ingest(records, registry).select("topic", "id", "ver")
    # Only names are compared with the records, which sorts both; the wide
    # envelopes are fetched for the few that are missing.
    names = wanted.select(*name).distinct().join(arrived, ["topic", "id", "ver"], "left_anti")
    missing = wanted.select(*name, F.struct(*changes.columns).alias("change")).join(names, ["topic", "id", "ver"], "left_semi")
    last = F.max_by("change", F.coalesce("change.source.lsn", F.lit(-(2**63))))
    return missing.groupBy("topic", "id", "ver").agg(last.alias("change")).select("change.*")


def quote_repairs(quotes: DataFrame, records: DataFrame) -> DataFrame:
    """The ``quotes`` whose last published record is ``missing`` (or a
    tombstone) or ``stale`` (another value in any of ``COMPARED``), with the
    ``key`` and ``value`` to publish.  Published volumes are in hundredths.
    Records of other keys are left alone."""
    expected = quotes.withColumn("key", quote_key_json(F.col("market"), F.col("ticker"), F.col("trade_date")))
    last = F.max_by(F.struct("value"), F.struct("offset", "partition"))
    published = records.where(F.col("topic") == QUOTE_TOPIC).groupBy(F.col("key").cast("string").alias("key")).agg(last["value"].alias("json"))
    read = published.select("key", F.col("json").isNotNull().alias("is_there"), F.struct(*parse_quote_value(F.col("json"))).alias("published"))
    both = expected.join(read, "key", "left")
    raw_volume = (F.col("volume") * 100).cast(RAW_VOLUME_TYPE)
    sent = {c: F.col(c) for c in quotes.columns} | {"volume": raw_volume}
    same = F.lit(True)
    for name in COMPARED:
        same = same & sent[name].eqNullSafe(F.col("published")[name])
    reason = F.when(~F.coalesce("is_there", F.lit(False)), F.lit("missing")).when(~same, F.lit("stale"))
    value = quote_value_json(sent, instant_text(F.current_timestamp()))
    shown = ["spot", "open", "low", "high", "change", "volume", "ver", "key"]
    return both.select(*KEY, reason.alias("reason"), *shown, value.alias("value")).where("reason is not null")
