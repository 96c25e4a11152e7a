"""Exact duplicates, found by progressive refinement.

Texts are compared without their ASCII white space.  Three levels, each over
what the one before could not tell apart:

1. rows are grouped by the length of the text; a length seen once is unique;
2. the rest are grouped by length and a hash of the first characters;
3. only what is left is grouped by the SHA-256 digest of the whole text.

The first two levels move a few bytes a row.  The keys that survive them
become a bitmap of fixed size, so the last level reads whole texts where they
lie and shuffles digests alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.slots import mark_possible, slot_bitmap
from tickloom.llm.staging import staged

PREFIX_CHARS = 128


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    digest_all: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the one with
    the smallest id.  ``text_sha256`` is the digest of the text without white
    space; unless ``digest_all`` is set it is null for texts that length or
    prefix already tell apart from all others.

    A null text counts as an empty one, and empty texts equal each other.
    Rows that repeat an id are separate members of their group and are kept
    or dropped together.  An empty table gives an empty result; other columns
    of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).withColumn("norm", _without_space(F.col("body")))
    level = source.select(
        F.length("norm").alias("norm_length"),
        F.xxhash64(F.substring("norm", 1, prefix_chars)).alias("prefix_hash"),
    )
    measured = staged(level, "text-lengths")
    lengths = measured.groupBy("norm_length").count().where("count > 1").select("norm_length")
    prefixes = (
        measured.join(lengths, "norm_length", "left_semi").groupBy("norm_length", "prefix_hash").count().where("count > 1")
    )
    key = F.struct("norm_length", "prefix_hash")
    digest = F.unhex(F.sha2(F.col("norm").cast("binary"), 256))
    marked = mark_possible(
        source.withColumn("norm_length", F.length("norm")).withColumn(
            "prefix_hash", F.xxhash64(F.substring("norm", 1, prefix_chars))
        ),
        key,
        slot_bitmap(prefixes, key),
        "maybe_copy",
    )
    hashed = staged(
        marked.select(
            "doc_id",
            F.length("body").alias("n_points"),
            "maybe_copy",
            (digest if digest_all else F.when(F.col("maybe_copy"), digest)).alias("digest"),
        ),
        "text-digests",
    )
    survivors = hashed.where("maybe_copy")
    groups = (
        survivors.groupBy("digest")
        .agg(F.max(F.struct("n_points", -F.col("doc_id"))).alias("best"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("digest", (-F.col("best.col2")).alias("keep_id"), "group_size")
    )
    # A group is one row here and may be a third of all rows on the other
    # side; adaptive execution splits such a join partition.
    copies = survivors.join(groups, "digest", "left")
    singles = hashed.where("not maybe_copy").withColumns({"keep_id": F.lit(None).cast("bigint"), "group_size": F.lit(1).cast("bigint")})
    return copies.unionByName(singles).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("keep_id").eqNullSafe(F.col("doc_id")) | F.col("keep_id").isNull(), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, with every text's digest, so
    that later loads can be compared with this one."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"), digest_all=True)
