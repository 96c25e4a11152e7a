"""Quality scores for documents.

Junk gives itself away by its statistics: signs between words, capitals
throughout, the same words or lines again and again.  Every text becomes one
short row of such figures in a single pass; boosted trees learn from the
labelled ones and score all.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import boosting
from tickloom.llm.byte_bpe import slices
from tickloom.llm.staging import first_by_hash, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
N_STATISTICS = 21


def _classes() -> np.ndarray:
    """Class of each byte: 0 lower case, 1 capital, 2 digit, 3 space, 4 line
    feed, 5 end of sentence or comma, 6 other ASCII sign, 7 beyond ASCII."""
    table = np.full(256, 6)
    table[128:] = 7
    for signs, kind in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), ((9, 11, 12, 13, 32), 3), ((10,), 4), (b".,;:?'\"()-", 5)):
        table[list(signs)] = kind
    return table


def text_statistics(text: str, classes: np.ndarray) -> list[float]:
    """Figures of one text; all are 0 for an empty one."""
    raw = text.encode("utf-8", "replace")
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    codes = np.frombuffer(raw, np.uint8)
    by_byte = np.bincount(codes, minlength=256)
    share = np.bincount(classes, by_byte, 8) / len(raw)
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    counts = Counter(words)
    top = np.sort(np.fromiter(counts.values(), np.int32, len(counts)))[::-1]
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    lines = text.split("\n")
    p = by_byte[by_byte > 0] / len(raw)
    signs = np.sort(by_byte[33:48])[::-1]
    return [
        *share,
        np.log1p(len(raw)),
        lengths.mean(),
        lengths.std(),
        float(lengths.max()),
        len(counts) / len(words),
        len(counts) / np.sqrt(len(words)),
        top[0] / len(words),
        top[:10].sum() / len(words),
        pairs,
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        float(-(p * np.log2(p)).sum()),
        signs[:3].sum() / len(words),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, statistics`` of every whole text, null as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes()
        for rows, texts in slices(batches, "text"):
            figures = pa.array([text_statistics(t, classes) for t in texts], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), figures], names=["doc_id", "statistics"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(measure, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, statistics array<float>")


def fit_quality(statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Trees from ``labels`` (doc_id, label).  At most ``training_rows``
    labelled documents are used, chosen by a hash of their id; four fifths
    grow the trees and one fifth calibrates the scores.  Null labels are left
    out."""
    known = statistics.join(labels.where(F.col("label").isNotNull()), "doc_id")
    rows = first_by_hash(known, "doc_id", training_rows, known.count()).select("statistics", "label").collect()
    x = np.array([r["statistics"] for r in rows], dtype=np.float32).reshape(len(rows), N_STATISTICS)
    y = np.array([r["label"] for r in rows], dtype=np.float64)
    check = np.arange(len(y)) % 5 == 4
    trees = boosting.fit_trees(x[~check], y[~check])
    return boosting.calibrated(trees, x[check], y[check]) if check.any() else trees


def score_documents(statistics: DataFrame, trees: boosting.Trees) -> DataFrame:
    """``doc_id, score``: how likely label 1 is, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = batch.column("statistics")
            x = figures.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.probability(x), pa.float64())], names=["doc_id", "score"])

    return statistics.mapInArrow(score, f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id):
    """True for the quarter of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad); the held-out
    quarter of ids is left out of training.  Only the text decides a score.
    Null and empty texts are scored like any other.  Rows that repeat an id
    are scored each; without any labels all scores are equal; other columns
    are not read.
    """
    statistics = staged(document_statistics(docs, id_col, text_col), "text-statistics")
    trees = fit_quality(statistics, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(statistics, trees).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"), labels)
