"""Jobs that maintain and audit the source tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import audit, edits
from tickloom.plans.feeds import ticks
from tickloom.plans.tables import materialize, new_folder, table
from tickloom.sources import sinks

DEFAULT_LOAD_DATE = dt.date(2026, 5, 29)


def _inputs(spark: SparkSession, root: str, load_date: dt.date):
    rows = edits.source_rows(table(spark, root, "price_feed"), table(spark, root, "volume_feed"))
    norm = edits.normalized_edits(table(spark, root, "feed_edits"), load_date)
    valid = norm.where(F.col("reason").isNull())
    return rows, norm, valid


def feed_versioned_update(spark: SparkSession, root: str, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Source rows with the matching corrections applied."""
    rows, _, valid = _inputs(spark, root, load_date)
    return edits.versioned_update(rows, edits.edit_summary(valid))


def feed_insert_defaults(spark: SparkSession, root: str, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """New rows for corrections of instrument-days not in the tables yet."""
    rows, _, valid = _inputs(spark, root, load_date)
    return edits.insert_defaults(rows, edits.edit_summary(valid))


def merged_tables(rows: DataFrame, valid: DataFrame) -> DataFrame:
    """New contents of both source tables: updated rows plus inserted rows."""
    summary = edits.edit_summary(valid)
    updated = edits.versioned_update(rows, summary).drop("changed")
    return updated.unionByName(edits.insert_defaults(rows, summary))


def feed_edit_merge_job(spark: SparkSession, root: str, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """New contents of the price and volume tables after a batch of
    corrections, as ``run_edit_merge`` wrote them."""
    names = ("price_feed", "volume_feed", "feed_edits")
    written = run_edit_merge(spark, *[table(spark, root, name) for name in names], new_folder(spark, "edit-merge"), load_date)
    return spark.read.parquet(os.path.join(written, "tables"))


def run_edit_merge(
    spark: SparkSession,
    price_feed: DataFrame,
    volume_feed: DataFrame,
    edit_batch: DataFrame,
    out_root: str,
    load_date: dt.date = DEFAULT_LOAD_DATE,
) -> str:
    """Upsert a batch of corrections and record what was done.

    Writes one new generation under ``out_root`` holding ``tables`` (the new
    contents of both tables, column ``target`` tells which), ``changes``
    (one ``c`` or ``u`` change row per applied edit, with the new version)
    and ``rejects`` (invalid edits with their reason).  The tables are read
    from the newest complete generation when one exists, else from the given
    extracts; edits already recorded in any earlier generation's changes are
    skipped, so rerunning a batch applies no edit twice.  Returns the path
    of the new generation.
    """
    prev = sinks.latest_generation(spark, out_root)
    if prev is not None:
        current = spark.read.parquet(os.path.join(prev, "tables"))
        # Only complete generations count: a run that failed half-way left no
        # marker, and its edits are applied again.
        done = [os.path.join(out_root, f"generation={g}", "changes") for g in sinks.list_generations(spark, out_root)]
        applied = spark.read.parquet(*done).select("edit_id")
    else:
        current = edits.source_rows(price_feed, volume_feed)
        applied = None
    norm = edits.normalized_edits(edit_batch, load_date)
    if applied is not None:
        norm = norm.join(applied.distinct(), on="edit_id", how="left_anti")
    valid = norm.where(F.col("reason").isNull())
    gen = sinks.next_generation(spark, out_root)
    merged = merged_tables(current, valid)
    merged.write.mode("errorifexists").parquet(os.path.join(gen, "tables"))
    edits.applied_changes(valid, current).write.mode("errorifexists").parquet(os.path.join(gen, "changes"))
    norm.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(os.path.join(gen, "rejects"))
    # The generation counts as complete once its marker exists.
    sinks.mark_complete(spark, gen)
    return gen


def edit_review_job(spark: SparkSession, root: str, load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Manual corrections beside the live price or volume of their moment, so
    that typing errors stand out before they are applied."""
    return edits.edit_review(table(spark, root, "feed_edits"), materialize(ticks(spark, root)), load_date)


def feed_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations in the price and volume table extracts."""
    return audit.feed_constraint_check(table(spark, root, "price_feed"), "price_feed").unionByName(
        audit.feed_constraint_check(table(spark, root, "volume_feed"), "volume_feed")
    )


def profile_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations in the company profile extract."""
    return audit.profile_constraint_check(table(spark, root, "company_profile"))


# Expected-result SQL (DuckDB, tables as views under their names).

FEED_CONSTRAINT_CHECK_SQL = """
SELECT 'price_feed' AS table_name, 'not_null' AS rule, id, market, ticker, trade_date, CAST(1 AS BIGINT) AS n
FROM price_feed
WHERE id IS NULL OR market IS NULL OR ticker IS NULL OR trade_date IS NULL OR price IS NULL
   OR ver IS NULL OR created IS NULL OR lastupd IS NULL
UNION ALL
SELECT 'price_feed', 'length', id, market, ticker, trade_date, 1 FROM price_feed WHERE length(market) > 20 OR length(ticker) > 20
UNION ALL
SELECT 'price_feed', 'primary_key', id, NULL, NULL, NULL, count(*) FROM price_feed GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'price_feed', 'unique_key', NULL, market, ticker, trade_date, count(*) FROM price_feed
GROUP BY market, ticker, trade_date HAVING count(*) > 1
UNION ALL
SELECT 'volume_feed' AS table_name, 'not_null' AS rule, id, market, ticker, trade_date, CAST(1 AS BIGINT) AS n
FROM volume_feed
WHERE id IS NULL OR market IS NULL OR ticker IS NULL OR trade_date IS NULL OR volume IS NULL
   OR ver IS NULL OR created IS NULL OR lastupd IS NULL
UNION ALL
SELECT 'volume_feed', 'length', id, market, ticker, trade_date, 1 FROM volume_feed WHERE length(market) > 20 OR length(ticker) > 20
UNION ALL
SELECT 'volume_feed', 'primary_key', id, NULL, NULL, NULL, count(*) FROM volume_feed GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'volume_feed', 'unique_key', NULL, market, ticker, trade_date, count(*) FROM volume_feed
GROUP BY market, ticker, trade_date HAVING count(*) > 1
"""

PROFILE_CONSTRAINT_CHECK_SQL = """
SELECT 'not_null' AS rule, market, ticker, CAST(1 AS BIGINT) AS n
FROM company_profile
WHERE market IS NULL OR ticker IS NULL OR company_name IS NULL OR ver IS NULL OR created IS NULL OR lastupd IS NULL
UNION ALL
SELECT 'length', market, ticker, 1 FROM company_profile
WHERE length(market) > 20 OR length(ticker) > 20 OR length(company_name) > 100
UNION ALL
SELECT 'primary_key', market, ticker, count(*) FROM company_profile GROUP BY market, ticker HAVING count(*) > 1
"""
