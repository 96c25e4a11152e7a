"""Audits of table extracts against the source's declared constraints.

The source declares every column NOT NULL, market and ticker of at most 20
characters (company names 100), primary keys and a unique instrument-day.
Extracts of the tables can break all of these; each audit returns one row
per violation with the rule that was broken.  Lengths count Unicode code
points.  Key rules aggregate by key (one shuffle, combined map-side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_AUDIT_COLUMNS = ["table_name", "rule", "id", "market", "ticker", "trade_date", "n"]
PROFILE_AUDIT_COLUMNS = ["rule", "market", "ticker", "n"]


def _any_null(df: DataFrame):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def feed_constraint_check(extract: DataFrame, table_name: str, max_len: int = 20) -> DataFrame:
    """Violations in one feed table extract (``FEED_AUDIT_COLUMNS``)."""
    one = F.lit(1).cast("bigint")
    row_cols = ["id", "market", "ticker", "trade_date"]
    not_null = extract.where(_any_null(extract)).select(F.lit("not_null").alias("rule"), *row_cols, one.alias("n"))
    too_long = extract.where((F.length("market") > max_len) | (F.length("ticker") > max_len)).select(
        F.lit("length").alias("rule"), *row_cols, one.alias("n")
    )
    pk = (
        extract.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("primary_key").alias("rule"), "id", F.lit(None).cast("string").alias("market"), F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("date").alias("trade_date"), "n")
    )
    uk = (
        extract.groupBy("market", "ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("unique_key").alias("rule"), F.lit(None).cast("string").alias("id"), "market", "ticker", "trade_date", "n")
    )
    out = not_null.unionByName(too_long).unionByName(pk).unionByName(uk)
    return out.select(F.lit(table_name).alias("table_name"), *FEED_AUDIT_COLUMNS[1:])


def profile_constraint_check(profiles: DataFrame, max_key_len: int = 20, max_name_len: int = 100) -> DataFrame:
    """Violations in a company profile extract (``PROFILE_AUDIT_COLUMNS``)."""
    one = F.lit(1).cast("bigint")
    cols = ["market", "ticker", "company_name", "ver", "created", "lastupd"]
    p = profiles.select(*cols)
    not_null = p.where(_any_null(p)).select(F.lit("not_null").alias("rule"), "market", "ticker", one.alias("n"))
    too_long = p.where(
        (F.length("market") > max_key_len) | (F.length("ticker") > max_key_len) | (F.length("company_name") > max_name_len)
    ).select(F.lit("length").alias("rule"), "market", "ticker", one.alias("n"))
    pk = (
        p.groupBy("market", "ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("primary_key").alias("rule"), "market", "ticker", "n")
    )
    return not_null.unionByName(too_long).unionByName(pk)
