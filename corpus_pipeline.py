"""From raw documents to a token stream for training.

Five stages in turn: junk documents go, lines that many documents repeat go,
one document of each group of near copies stays, the sources are interleaved
by their target weights, and the texts become token ids.  Each stage takes
what the one before kept; its result is written as Parquet and read again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import decode_documents, encode_documents, rank_file
from tickloom.llm.jaccard_join import similar_groups
from tickloom.llm.line_dedup import drop_common_lines
from tickloom.llm.mixing import mix_sources
from tickloom.llm.quality import quality_scores
from tickloom.llm.staging import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(staged(rejected, "rejected").hint("shuffle_hash"), "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them hold.

    A text of which nothing would be left is a copy of other documents.  It
    stays whole, and the next stage keeps one of its group."""
    cleaned = drop_common_lines(docs.withColumn("whole", F.coalesce("text", F.lit(""))))
    text = F.when(F.btrim("text", F.lit(" \t\n\x0b\f\r")) == "", F.col("whole")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with similar word shingles, the one with the smallest id."""
    copies = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(staged(copies, "near-copies").hint("shuffle_hash"), "doc_id", "left_anti").select(*COLUMNS)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``mix_position``, written in that order."""
    return mix_sources(docs).repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(*COLUMNS, "mix_position")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, proven to decode to its text.

    Readers of the table get its files in any order, so ``mix_position`` stays
    beside the ids: training reads the documents by it."""
    encoded = encode_documents(docs.withColumn("place", F.struct("doc_id", "mix_position")), rank_file(), id_col="place")
    checked = decode_documents(encoded, rank_file()).withColumn("decoded_sha256", F.sha2("decoded", 256))
    return checked.select("doc_id.doc_id", "doc_id.mix_position", "n_tokens", "token_ids", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", interleave_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
