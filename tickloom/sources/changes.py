"""Captured row changes of the source tables.

The change log holds one envelope per row change of the ``stock`` schema's
tables (``tickloom.schemas.CHANGE_ENVELOPE``): the row state ``before`` and
``after`` the change, where it came from (``source``: schema, table, log
position ``lsn``, transaction, commit time) and ``op``: ``r`` snapshot read,
``c`` insert, ``u`` update, ``d`` delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.bytes import epoch_date, epoch_millis, local_micros, price_decimal
from tickloom.schemas import CHANGE_ENVELOPE, PRICE_TYPE, VOLUME_TYPE

ROW_COLUMNS = ["id", "market", "ticker", "trade_date", "price", "volume", "company_name", "ver", "created", "lastupd"]

SCAN_COLUMNS = ["lsn", "tx_id", "op", "schema_name", "table_name", "commit_time", *ROW_COLUMNS]


def read_changes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The change log as a batch DataFrame, with its explicit schema."""
    return spark.read.format(fmt).schema(CHANGE_ENVELOPE).load(path)


def read_change_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The change log as a stream, with its explicit schema."""
    return spark.readStream.format(fmt).schema(CHANGE_ENVELOPE).options(**options).load(path)


def decoded_row(row: Column) -> list[Column]:
    """The fields of a captured row struct, typed: epoch days to date,
    unscaled bytes to decimals at scale 2, microseconds of local time to
    ``timestamp_ntz``."""
    return [
        row["id"].alias("id"),
        row["market"].alias("market"),
        row["ticker"].alias("ticker"),
        epoch_date(row["trade_date"]).alias("trade_date"),
        price_decimal(row["price"], 10, 2).alias("price"),
        price_decimal(row["volume"], 15, 2).alias("volume"),
        row["company_name"].alias("company_name"),
        row["ver"].alias("ver"),
        local_micros(row["created"]).alias("created"),
        local_micros(row["lastupd"]).alias("lastupd"),
    ]


def change_row() -> Column:
    """The row a change is about: ``after``, or ``before`` for deletes."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def change_scan(changes: DataFrame) -> DataFrame:
    """Typed change rows (``SCAN_COLUMNS``), one per envelope, all schemas
    and ops.  Works on batch and streaming DataFrames."""
    return changes.select(
        F.col("source.lsn").alias("lsn"),
        F.col("source.txId").alias("tx_id"),
        "op",
        F.col("source.schema").alias("schema_name"),
        F.col("source.table").alias("table_name"),
        epoch_millis(F.col("source.ts_ms")).alias("commit_time"),
        *decoded_row(change_row()),
    )


SNAPSHOT_COLUMNS = ["table_name", "op", *ROW_COLUMNS]


def snapshot_changes(price_feed: DataFrame, volume_feed: DataFrame, company_profile: DataFrame) -> DataFrame:
    """The current rows of the three source tables as snapshot-read changes
    (op ``r``), as the capture emits them when it first starts."""

    def typed(df: DataFrame, table: str) -> DataFrame:
        have = set(df.columns)
        types = {"id": "string", "trade_date": "date", "price": PRICE_TYPE, "volume": VOLUME_TYPE, "company_name": "string"}
        cols = [
            F.col(c) if c in have else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in ROW_COLUMNS
        ]
        return df.select(F.lit(table).alias("table_name"), F.lit("r").alias("op"), *cols)

    return (
        typed(price_feed, "price_feed")
        .unionByName(typed(volume_feed, "volume_feed"))
        .unionByName(typed(company_profile, "company_profile"))
    )
