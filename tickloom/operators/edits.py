"""Manual corrections of the price and volume source tables.

A correction (an *edit*) names a target table (``price`` or ``volume``), an
instrument-day and a new value.  Missing market means the default market,
missing trade date the load date.  Valid edits (value present, not
negative, and for prices within ``decimal(10,2)``) apply in
``(edited_at, edit_id)`` order: a matched row takes the last edit's value
and time and its version rises by the number of edits; edits for an
instrument-day the table does not hold yet insert a row with defaults.

Edits are summarized per (target, key) with hash aggregates before they
meet the tables, so a key edited many times costs one row in the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.bytes import ntz_micros
from tickloom.operators.fold import pack_seq
from tickloom.operators.history import carried, chunked_row_number
from tickloom.schemas import KEY, PRICE_TYPE, VOLUME_TYPE

DEFAULT_MARKET = "NASDAQ"
TARGETS = {"price": ("price_feed", "price"), "volume": ("volume_feed", "volume")}

EDIT_ROW_COLUMNS = ["target", "id", "market", "ticker", "trade_date", "value", "ver", "created", "lastupd"]


def normalized_edits(edits: DataFrame, load_date: dt.date) -> DataFrame:
    """Edits with defaults filled, each ``edit_id`` once, and ``reason``
    (null when the edit is valid)."""
    e = edits.dropDuplicates(["edit_id"]).select(
        "edit_id",
        "target",
        F.coalesce(F.col("market"), F.lit(DEFAULT_MARKET)).alias("market"),
        "ticker",
        F.coalesce(F.col("trade_date"), F.lit(load_date)).alias("trade_date"),
        "value",
        "edited_at",
    )
    reason = (
        F.when(~F.col("target").isin(*TARGETS), F.lit("unknown_target"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value") < 0, F.lit("negative_value"))
        .when((F.col("target") == "price") & F.col("value").try_cast(PRICE_TYPE).isNull(), F.lit("price_overflow"))
    )
    return e.withColumn("reason", reason)


def edit_summary(valid: DataFrame) -> DataFrame:
    """Per (target, key): number of edits, last value, first and last edit
    time."""
    order = pack_seq(ntz_micros(F.col("edited_at")), F.col("edit_id"))
    return valid.groupBy("target", *KEY).agg(
        F.count(F.lit(1)).alias("m"),
        F.max_by(F.col("value"), order).alias("last_value"),
        F.min("edited_at").alias("first_at"),
        F.max("edited_at").alias("last_at"),
    )


def source_rows(price_feed: DataFrame, volume_feed: DataFrame) -> DataFrame:
    """Both source tables in one shape, with ``target`` and ``value``."""
    p = price_feed.select(F.lit("price").alias("target"), "id", *KEY, F.col("price").cast(VOLUME_TYPE).alias("value"), "ver", "created", "lastupd")
    v = volume_feed.select(F.lit("volume").alias("target"), "id", *KEY, F.col("volume").cast(VOLUME_TYPE).alias("value"), "ver", "created", "lastupd")
    return p.unionByName(v)


def versioned_update(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Every source row, with the edits that match its exact key applied;
    ``changed`` tells which rows an edit touched."""
    j = rows.join(summary, on=["target", *KEY], how="left")
    hit = F.col("m").isNotNull()
    return j.select(
        "target",
        "id",
        *KEY,
        F.when(hit, F.col("last_value")).otherwise(F.col("value")).alias("value"),
        # A version beyond the int range becomes null instead of failing.
        F.when(hit, F.col("ver") + F.col("m")).otherwise(F.col("ver")).try_cast("int").alias("ver"),
        "created",
        F.when(hit, F.col("last_at")).otherwise(F.col("lastupd")).alias("lastupd"),
        hit.alias("changed"),
    )


def insert_defaults(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """One new row per (target, key) edited but absent from its table: the
    last value, ``ver`` = number of edits, created/lastupd = first/last edit
    time and a new random id."""
    present = rows.select("target", *KEY).distinct()
    new = summary.join(present, on=["target", *KEY], how="left_anti")
    return new.select(
        "target",
        F.expr("uuid()").alias("id"),
        *KEY,
        F.col("last_value").alias("value"),
        F.col("m").try_cast("int").alias("ver"),
        F.col("first_at").alias("created"),
        F.col("last_at").alias("lastupd"),
    )


def applied_changes(valid: DataFrame, rows: DataFrame) -> DataFrame:
    """One change row per applied edit: ``op`` ``u`` for an existing key, or
    ``c`` for the edit that inserts a new key and ``u`` for later ones, with
    the version after the edit."""
    base = rows.groupBy("target", *KEY).agg(F.max("ver").alias("base_ver"))
    # Edits are numbered per key in (edited_at, edit_id) order, in chunks of
    # one second so that a key edited very often is not held by one task.
    chunk = F.floor(ntz_micros(F.col("edited_at")) / F.lit(1_000_000)).cast("bigint")
    ranked = chunked_row_number(valid, ["target", *KEY], [F.col("edited_at"), F.col("edit_id")], chunk, "_k").join(
        base, on=["target", *KEY], how="left"
    )
    is_new = F.col("base_ver").isNull()
    return ranked.select(
        "edit_id",
        "target",
        *KEY,
        F.when(is_new & (F.col("_k") == 1), F.lit("c")).otherwise(F.lit("u")).alias("op"),
        "value",
        (F.coalesce(F.col("base_ver"), F.lit(0)) + F.col("_k")).try_cast("int").alias("ver"),
        F.col("edited_at").alias("lastupd"),
    )


def deviation_pct(value: Column, from_value: Column) -> Column:
    """How far ``value`` lies from another amount, in percent of that amount
    with two decimals, halves away from zero; null if it is 0."""
    # Whole hundredths of any two amounts divide at scale 16, where only an
    # exact tie looks like one.
    difference = ((value - from_value) * 1_000_000).cast("decimal(20,0)")
    hundredths = F.round(F.try_divide(difference, (from_value * 100).cast("decimal(15,0)")), 0)
    return (hundredths.cast("decimal(22,0)") / 100).cast("decimal(22,2)")


def edit_review(edits: DataFrame, ticks: DataFrame, load_date: dt.date) -> DataFrame:
    """Every edit, valid or not, beside the last price or volume of its
    instrument-day when it was made (``live_value, live_time``), and its
    ``deviation`` from that in percent.

    Edits take their place among the ticks in time, after ticks of the same
    moment.  Only ticks of edited instrument-days are looked at."""
    key = ["target", *KEY]
    asked = normalized_edits(edits, load_date).select(*key, ntz_micros(F.col("edited_at")).alias("at"), F.struct("edit_id", "value", "edited_at").alias("edit"))
    value = F.coalesce(F.col("price").cast(VOLUME_TYPE), F.col("volume"))
    live = ticks.select(
        F.col("kind").alias("target"), *KEY, F.unix_micros("timestamp").alias("at"), "topic", "partition", "offset", F.struct(value.alias("value"), "timestamp").alias("live")
    ).join(asked.select(*key).distinct(), key, "left_semi")
    order = [F.col("at"), F.col("edit").isNotNull(), F.col("topic"), F.col("partition"), F.col("offset")]
    second = F.floor(F.col("at") / F.lit(1_000_000)).cast("bigint")
    found = carried(live.unionByName(asked, allowMissingColumns=True), key, order, second, F.col("live"), "last").where("edit is not null")
    return found.select(
        "edit.edit_id", *key, "edit.value", "edit.edited_at", F.col("last.value").alias("live_value"), F.col("last.timestamp").alias("live_time"),
        deviation_pct(F.col("edit.value"), F.col("last.value")).alias("deviation"),
    )
