"""Watching the live feed: order of its records, delay and correctness of
the quotes published from it.

Every one of these can meet a topic partition or an instrument-day that holds
most of all rows.  Such rows are cut into ranges first; what must be known
of earlier ranges is one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.history import chunked_row_number, quote_changelog, time_chunk
from tickloom.operators.joins import join_on_keys
from tickloom.schemas import KEY, QUOTE_TOPIC
from tickloom.sources.published import parse_quote_value

#: Offsets of a range: no task gets more records of a partition at once.
OFFSETS = 1_000_000
_PARTITION = ["topic", "partition"]


def order_audit(records: DataFrame, range_offsets: int = OFFSETS) -> DataFrame:
    """Per topic and partition: ``records``, ``gaps`` between neighbouring
    offsets and offsets ``missing`` in them; records earlier than one before
    them (``backwards``), the first such offset, and how far back in time they
    lie at most, in milliseconds.  Repeated records count once."""
    once = records.groupBy(*_PARTITION, "offset").agg(F.max(F.unix_micros("timestamp")).alias("at"))
    once = once.withColumn("range", F.floor(F.col("offset") / range_offsets))
    ranges = once.groupBy(*_PARTITION, "range").agg(F.max("offset").alias("last"), F.max("at").alias("latest"))
    earlier = Window.partitionBy(*_PARTITION).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(*_PARTITION, "range", F.max("last").over(earlier).alias("last_before"), F.max("latest").over(earlier).alias("latest_before"))
    inside = Window.partitionBy(*_PARTITION, "range").orderBy("offset")
    placed = once.select(
        "*", F.lag("offset").over(inside).alias("previous"), F.max("at").over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("latest")
    ).join(before, [*_PARTITION, "range"])
    step = F.col("offset") - F.coalesce("previous", "last_before")
    back = F.greatest("latest", "latest_before") - F.col("at")
    return placed.groupBy(*_PARTITION).agg(
        F.count("*").alias("records"),
        F.count_if(step > 1).alias("gaps"),
        F.coalesce(F.sum(step - 1), F.lit(0)).alias("missing"),
        F.count_if(back > 0).alias("backwards"),
        F.min(F.when(back > 0, F.col("offset"))).alias("first_backwards"),
        (F.coalesce(F.max(F.when(back > 0, back)), F.lit(0)) / 1000).alias("max_back_ms"),
    )


def exact_percentile(values: DataFrame, key: list[str], value: str, percent: int, width: int) -> DataFrame:
    """``key`` and ``percentile``: the smallest whole number in ``value`` that
    at least ``percent`` % of the key's values do not exceed.

    Equal values are counted first.  The counts of ranges of ``width`` tell in
    which range the percentile lies, and only that range is put in order."""
    counts = values.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col(value) / width))
    every = Window.partitionBy(*key)
    ranges = counts.groupBy(*key, "range").agg(F.sum("n").alias("held")).select(
        "*",
        F.coalesce(F.sum("held").over(every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.ceil(F.sum("held").over(every) * percent / F.lit(100).cast("decimal(3,0)")).cast("bigint").alias("wanted"),
    )
    reached = ranges.where("before < wanted and wanted <= before + held").drop("held")
    running = F.col("before") + F.sum("n").over(every.orderBy(value))
    inside = join_on_keys(counts, reached, [*key, "range"]).withColumn("running", running)
    return inside.where("running >= wanted").groupBy(*key).agg(F.min(value).alias("percentile"))


def published_quotes(records: DataFrame) -> DataFrame:
    """Quotes of the live processor's topic that name their key and version,
    with the place of their record."""
    live = records.where((F.col("topic") == QUOTE_TOPIC) & F.col("value").isNotNull())
    quotes = live.select("timestamp", "partition", "offset", *parse_quote_value(F.col("value")))
    return quotes.dropna(subset=[*KEY, "ver"])


def quote_latency(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per instrument-day the number of ``ticks``, how many were ``quoted``,
    and the mean, 95th percentile and greatest delay from the tick's record to
    that of its quote, in milliseconds.

    A tick's quote is the first published one whose version is the number of
    the tick.  Negative delays are kept."""
    order = [F.col(c) for c in ("timestamp", "topic", "partition", "offset")]
    numbered = chunked_row_number(ticks, KEY, order, time_chunk(), "ver").select(*KEY, "ver", F.unix_micros("timestamp").alias("at"))
    first = quotes.groupBy(*KEY, "ver").agg(F.min(F.unix_micros("timestamp")).alias("quoted_at"))
    delays = numbered.join(first, [*KEY, "ver"], "left").select(*KEY, (F.col("quoted_at") - F.col("at")).alias("delay"))
    totals = delays.groupBy(*KEY).agg(
        F.count("*").alias("ticks"), F.count("delay").alias("quoted"), (F.avg("delay") / 1000).alias("mean_ms"), (F.max("delay") / 1000).alias("max_ms")
    )
    high = exact_percentile(delays, KEY, "delay", 95, 1_000_000)
    return join_on_keys(totals, high, KEY, "left").select(*KEY, "ticks", "quoted", "mean_ms", (F.col("percentile") / 1000).alias("p95_ms"), "max_ms")


COMPARED = ["spot", "open", "low", "high", "change", "volume"]


def quote_parity(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Where published quotes and those computed from the same ticks
    disagree: ``KEY, ver, status, differs``.

    A quote is ``missing`` (not published), ``extra`` (nothing to publish) or
    ``different``, with the names of the differing values.  Of quotes published
    several times the last counts.  The live processor writes volumes in
    hundredths."""
    published = F.max_by(F.struct(*COMPARED), F.struct("timestamp", "partition", "offset")).alias("published")
    theirs = quotes.groupBy(*KEY, "ver").agg(published)
    ours = quote_changelog(ticks).withColumn("volume", F.col("volume") * 100).select(*KEY, "ver", F.struct(*COMPARED).alias("expected"))
    both = ours.join(theirs, [*KEY, "ver"], "full")

    def differing(name: str) -> Column:
        return F.when(~F.col("expected")[name].eqNullSafe(F.col("published")[name]), F.lit(name))

    is_pair = F.col("expected").isNotNull() & F.col("published").isNotNull()
    differs = F.when(is_pair, F.array_compact(F.array(*map(differing, COMPARED)))).otherwise(F.array().cast("array<string>"))
    status = F.when(F.col("published").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("different")
    return both.select(*KEY, "ver", status.alias("status"), differs.alias("differs")).where((F.col("status") != "different") | (F.size("differs") > 0))
