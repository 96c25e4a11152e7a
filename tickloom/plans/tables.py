"""Loading the tables a job reads from a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import avro
from tickloom.sources.feeds import read_records


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, table_path(root, "feed_records"))


def registry(spark: SparkSession, root: str) -> dict[int, str]:
    """The registered Avro schemas by id (a small, size-checked table)."""
    return avro.load_registry(table(spark, root, "avro_schemas"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, on the storage that the session names
    in ``spark.checkpoint.dir`` and shares with its executors.  Its files stay
    until the owner of that storage clears it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint directory (shared
    storage on a cluster) and read it back, cutting its lineage.

    Jobs whose plan reads the decoded ticks in more than one branch use this
    so the Python decoding runs once.  Without a checkpoint directory the
    DataFrame is returned as it is (correct, but decoded per branch).
    """
    try:
        has_dir = bool(df.sparkSession.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = False
    return df.checkpoint(eager=True) if has_dir else df
