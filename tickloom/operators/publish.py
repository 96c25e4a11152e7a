"""Captured row changes as records of their topics.

Consumers of the feeds read one topic per source table: keyed records with a
``src_topic`` header and a registry-framed Avro value.  Here they are made
from the change log, to publish it anew or to repair what never arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import cdc
from tickloom.schemas import HEADERS_TYPE
from tickloom.sources.avro_write import encode_framed
from tickloom.sources.changes import ROW_COLUMNS

PUBLISH_COLUMNS = ["lsn", "topic", "key", "value", "headers"]


def topic_records(changes: DataFrame, writers: dict[str, tuple[int, str]], schemas: tuple[str, ...] = ("stock",)) -> DataFrame:
    """``PUBLISH_COLUMNS`` and ``reason`` for every change of ``schemas``,
    repeats included.

    A delete becomes a tombstone: no value, no headers.  ``reason`` is null
    for records to publish; otherwise it is ``no_row`` (an insert or update
    without its row), ``unknown_op``, ``unknown_schema`` (none registered for
    the topic) or ``null_field`` (null where the schema requires a value).
    Works on batch and streaming DataFrames, in one stage.
    """
    is_delete, has_row = F.col("op") == "d", F.col("op").isin("r", "c", "u")
    rows = changes.where(F.col("source.schema").isin(*schemas)).select(
        F.col("source.lsn").alias("lsn"),
        "op",
        F.concat_ws("_", F.lit("postgres"), "source.schema", "source.table").alias("topic"),
        F.encode(cdc.envelope_message_key(), "UTF-8").alias("key"),
        F.coalesce(has_row & F.col("after").isNotNull(), F.lit(False)).alias("encoded"),
        *[F.col("after")[c].alias(c) for c in ROW_COLUMNS],
    )
    reason = (
        F.when(is_delete, F.lit(None))
        .when(F.col("encoded"), F.col("encode_reason"))
        .otherwise(F.when(has_row, F.lit("no_row")).otherwise(F.lit("unknown_op")))
    )
    headers = F.when(is_delete, F.array().cast(HEADERS_TYPE)).otherwise(cdc.src_topic_header(F.col("topic")))
    return encode_framed(rows, writers, ROW_COLUMNS, "encoded").select("lsn", "topic", "key", "value", headers.alias("headers"), reason.alias("reason"))
