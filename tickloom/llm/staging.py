"""Intermediate tables on the storage that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``.  Only a purely local
    session that names none gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage: later steps neither repeat the work nor depend on
    the executors that did it.  The files stay until the owner of the
    checkpoint folder clears it, as those of ``checkpoint()`` do.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_by_hash(df: DataFrame, key: str, n: int, n_rows: int, seed: int = 0) -> DataFrame:
    """``n`` rows of ``df``, which has ``n_rows``: those whose ``key`` has the
    lowest hashes.

    A plain limit gets up to ``n`` rows from every task.  Here only rows below
    a hash that leaves slightly more than ``n`` in all leave their task; that
    fewer than ``n`` are left is as good as impossible."""
    place = F.xxhash64(F.lit(seed), F.col(key))
    share = (n + 8 * n**0.5 + 16) / max(n_rows, 1)
    few = df if share >= 1 else df.where(place < int((share - 0.5) * 2**64))
    return few.orderBy(place, key).limit(n)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``, in whatever store it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
