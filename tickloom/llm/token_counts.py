"""Token counts with a cache keyed by content.

Counting tokens is the dearest pass over a corpus, and most texts of a new
load were in the last one.  The cache is a Parquet table of ``(tokenizer,
digest, n_tokens)``: the digest of the text and that of the tokenizer's
definition together name a count.  A run looks every digest up, encodes each
distinct text that is missing once, and appends what it found.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import PieceEncoder, slices
from tickloom.llm.slots import mark_possible, slot_bitmap
from tickloom.llm.staging import new_path, staged, table_exists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def counts_by_piece(definition: str) -> bool:
    """Whether the tokenizer splits as ``PieceEncoder`` expects: byte level
    with its own pattern, nothing rewritten before, no added token with a
    space or with a claim on the space beside it."""
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", []))
    )


def _encoded(texts: DataFrame, definition: str, version: str) -> DataFrame:
    """Cache rows for ``texts`` (digest, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)
    by_piece = counts_by_piece(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value, by_piece, len, sum)
        for rows, values in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(values)), rows.column("digest"), pa.array([encoder(v) for v in values], pa.int64())],
                names=["tokenizer", "digest", "n_tokens"],
            )

    return texts.select("digest", "text").mapInArrow(count, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    Counts are those of the tokenizers library for the whole text, without
    added special tokens, truncation or padding.  ``cache_path`` may not
    exist yet; several runs may append to it, and entries found twice agree.
    A null text counts as an empty one and has no tokens.  Rows that repeat
    an id are counted each; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = staged(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"), "token-digests")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path) if table_exists(spark, cache_path) else spark.createDataFrame([], CACHE_SCHEMA)
    stored = stored.where(F.col("tokenizer") == version).select("digest").distinct()

    # A digest seen once and not stored is encoded where its text lies.  Only
    # texts that may be copies or stored travel, and one of each is encoded.
    by_digest = digests.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    settled = by_digest.where("copies > 1").select("digest").unionByName(stored)
    marked = mark_possible(texts, F.col("digest"), slot_bitmap(settled, F.col("digest")), "maybe_settled")
    firsts = by_digest.join(stored, "digest", "left_anti").select(F.col("doc_id").alias("first_id"), F.col("digest").alias("first_digest"))
    # The first id is null where all copies have none.
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeated = marked.where("maybe_settled").join(firsts.hint("shuffle_hash"), is_first, "left_semi")
    for missing in (marked.where("not maybe_settled"), repeated):
        _encoded(missing, definition, version).write.mode("append").parquet(cache_path)

    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("tokenizer") == version)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 1024, cache_path: str | None = None
) -> DataFrame:
    """Token count of every document and whether it exceeds a context of
    ``limit`` tokens.  Runs that name the same ``cache_path`` encode only texts
    that none of them has seen; without one the run has a cache of its own."""
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return count_tokens(docs, tokenizer_path, cache_path or new_path(spark, "token-cache")).withColumn("over_limit", F.col("n_tokens") > limit)
