"""Removal of lines that many documents repeat: menus, footers, licences.

Line digests live in sorted runs, as in a log-structured store.  A run is a
Parquet table of ``(line, n_docs)`` sorted by digest.  Every batch of
documents is merged against the runs: lines already known to be common are
settled and left out, the others are added as a run of the batch's own.
Once ``fanout`` runs stand at a level they are merged into one of the next,
so a lookup reads few runs however many batches there were.

A line's key is the line without ASCII white space at its ends and with A-Z
in lower case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.slots import mark_possible, slot_bitmap
from tickloom.llm.staging import new_path, staged

MIN_DOCS = 10
BATCHES = 4
RUN_SCHEMA = "line binary, n_docs bigint"


class LineRuns:
    """The runs of one collection of documents, by level."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame, level: int) -> None:
        path = new_path(self.spark, f"lines-{level}")
        counts.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema(RUN_SCHEMA).parquet(p) for p in paths]
        empty = self.spark.createDataFrame([], RUN_SCHEMA)
        return reduce(DataFrame.unionByName, runs, empty).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """Digests of the lines found in at least ``min_docs`` documents."""
        return self._merged([p for level in self.levels for p in level]).where(F.col("n_docs") >= self.min_docs).select("line")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row for each document and distinct ``line``."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"))
        if any(self.levels):
            counts = counts.join(self.common(), "line", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def _line_keys(text: Column) -> Column:
    """Digest of each line's key; null for a line of white space alone."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
        return F.when(bare != "", F.unhex(F.md5(bare.cast("binary"))))

    return F.transform(F.split(lowered, "\n", -1), key)


def drop_common_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_docs`` documents
    hold, in every document, with ``n_lines`` (before) and ``n_dropped``.

    Kept lines stay as they are, joined by line feeds.  A null text counts as
    one empty line and comes back empty; lines of white space alone always
    stay.  Rows that repeat an id are documents of their own.  Columns of
    ``docs`` named ``n_lines`` or ``n_dropped`` are replaced, all others stay.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col), F.lit(""))
    row_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(body).alias("hash"))
    keyed = staged(
        docs.select(row_key.alias("row_key"), _line_keys(body).alias("lines")).withColumn(
            "batch", F.pmod(F.xxhash64("row_key"), F.lit(batches)).cast("int")
        ),
        "line-keys",
    )
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        distinct = F.explode(F.array_distinct(F.filter("lines", lambda line: line.isNotNull())))
        runs.add(keyed.where(F.col("batch") == batch).select(distinct.alias("line")))

    common = runs.common().withColumn("hit", F.lit(True))
    found = keyed.select("row_key", F.posexplode("lines").alias("at", "line")).join(common, "line", "left")
    flags = staged(
        found.groupBy("row_key")
        .agg(F.sort_array(F.collect_set(F.struct("at", F.coalesce("hit", F.lit(False)).alias("hit")))).alias("each"), F.max("hit").alias("any"))
        .where("any")
        .select("row_key", F.col("each.hit").alias("line_hits")),
        "line-hits",
    )

    # Only documents that lose a line meet their flags in a shuffle.
    # A document travels as one column, so that its names meet no others.
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    named = docs.select(row_key.alias("row_key"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"))
    marked = mark_possible(named, F.col("row_key"), slot_bitmap(flags, F.col("row_key")), "maybe_hit")
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    lines = F.split(text, "\n", -1)
    touched = marked.where("maybe_hit").join(flags.hint("shuffle_hash"), "row_key", "left")
    untouched = marked.where("not maybe_hit").withColumn("line_hits", F.lit(None).cast("array<boolean>"))
    kept = F.filter(lines, lambda line, at: ~F.get("line_hits", at))
    dropped = F.coalesce(F.size(F.filter("line_hits", lambda hit: hit)), F.lit(0)).cast("bigint")
    left = F.when(F.col("line_hits").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return touched.unionByName(untouched).select(
        *[(left if c == text_col else F.col("doc")[c]).alias(c) for c in names],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.greatest(dropped, F.lit(0)).alias("n_dropped"),
    )


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines are common to many documents, and
    the digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
