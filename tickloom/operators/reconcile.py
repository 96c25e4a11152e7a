"""Checks of the feeds against each other and against the calendar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formats import utc_wall_clock
from tickloom.operators.joins import join_on_keys
from tickloom.schemas import KEY

COMPARED = ["open", "low", "high", "spot", "volume", "ver"]


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks recorded on a (UTC) day after their trade date, per key and
    delay in days: how many, and the first and last record time.  A late
    tick still updates its own day's quote, so these keys change after the
    day has closed."""
    delay = F.date_diff(F.to_date(utc_wall_clock(F.col("timestamp"))), F.col("trade_date"))
    return (
        ticks.withColumn("delay_days", delay.cast("int"))
        .where(F.col("delay_days") > 0)
        .groupBy(*KEY, "delay_days")
        .agg(F.count(F.lit(1)).alias("ticks"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


def reconcile(left: DataFrame, right: DataFrame, left_name: str = "feed", right_name: str = "log") -> DataFrame:
    """Keys whose quotes differ between two quote tables: present on one
    side only, or with any of ``COMPARED`` different (nulls compare equal).
    Output: the key, ``status`` and both sides' compared values."""
    a = left.select(*KEY, *[F.col(c).alias(f"{left_name}_{c}") for c in COMPARED], F.lit(True).alias("_l"))
    b = right.select(*KEY, *[F.col(c).alias(f"{right_name}_{c}") for c in COMPARED], F.lit(True).alias("_r"))
    j = join_on_keys(a, b, KEY, "full")
    differs = reduce(lambda x, y: x | y, [~F.col(f"{left_name}_{c}").eqNullSafe(F.col(f"{right_name}_{c}")) for c in COMPARED])
    status = (
        F.when(F.col("_r").isNull(), F.lit(f"{left_name}_only"))
        .when(F.col("_l").isNull(), F.lit(f"{right_name}_only"))
        .when(differs, F.lit("differs"))
    )
    out = j.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(*KEY, "status", *[f"{left_name}_{c}" for c in COMPARED], *[f"{right_name}_{c}" for c in COMPARED])
