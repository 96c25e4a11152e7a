"""Groups of documents whose sets of word shingles are similar.

Similar sets share tokens at the front of *any* order of all tokens.  Under
one order that also holds for many pairs that merely share a passage, so the
filters of several orders are intersected: two documents become candidates
only if they begin with the same token under each of ``orders`` orders.  A
pair of similarity s passes one such test with probability s ** orders;
``tests`` independent tests miss a pair at the threshold with a probability
below 1e-9.  Pairs that only share a passage hardly ever pass.

Candidates form families, usually of two or three documents.  Within a family
all pairs are verified on their whole sets, in blocks of bounded size, and
only what connects the members leaves a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import slices
from tickloom.llm.components import connected_components
from tickloom.llm.slots import mark_possible, slot_bitmap
from tickloom.llm.staging import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS, PERCENT = 5, 80
#: Documents and shingles in a block, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 400, 1_000_000
KNOWN_WORDS = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def plan_orders(percent: int) -> tuple[int, int]:
    """Orders in a test, and tests, for a threshold in percent."""
    s = min(percent, 99) / 100
    orders = max(1, round(-0.85 / math.log(s)))
    return orders, math.ceil(math.log(1e-9) / math.log(1 - s**orders))


class Shingler:
    """Sets of hashed word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text with fewer than ``words`` words has all of them as one shingle.
    """

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: str) -> np.ndarray:
        found = text.encode("utf-8", "replace").lower().split()
        if not found:
            return np.zeros(0, dtype=np.uint64)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(found).difference(self.known):
            self.known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        hashes = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        width = min(self.words, len(found))
        mixed = np.full(len(found) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i : i + len(mixed)]) * _ODD
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def first_tokens(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The place of the first shingle under each order.  An order is an odd
    factor; it sorts shingles by the product modulo 2 ** 64."""
    first = np.full(len(orders), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        first = np.minimum(first, (shingles[i : i + 1024, None] * orders).min(axis=0))
    return first


def _measured(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, tests`` of each text's set."""
    orders, tests = plan_orders(percent)
    factors = np.random.default_rng(7).integers(0, 2**63, orders * tests, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        salt = np.arange(tests, dtype=np.uint64) * _ODD
        for rows, values in slices(batches, "text"):
            sizes, digests, keys = [], [], []
            for text in values:
                shingles = shingler(text)
                key = salt.copy()
                for column in first_tokens(shingles, factors).reshape(orders, tests):
                    key = (key ^ column) * _ODD
                    key ^= key >> np.uint64(31)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "tests"],
            )

    return texts.mapInArrow(measure, "doc_id bigint, n_shingles bigint, digest binary, tests array<bigint>")


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` reach the threshold."""
    sizes = [np.array([len(s) for s in side], dtype=np.int64) for side in (left, right)]
    tokens, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    spread = np.bincount(place, minlength=len(tokens))
    # Tokens of one set cannot meet, and those of all sets meet everywhere.
    everywhere = spread == len(left) + len(right)
    useful = (spread > 1) & ~everywhere
    column = np.cumsum(useful) - 1
    kept = useful[place]
    owner, place = owner[kept], column[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.full((len(left), len(right)), everywhere.sum(), dtype=np.float64)
    step = 8192
    for start in range(0, int(useful.sum()), step):
        a, b = np.searchsorted(place, (start, start + step))
        table = np.zeros((len(left) + len(right), step), dtype=np.float32)
        table[owner[a:b], place[a:b] - start] = 1
        shared += table[: len(left)] @ table[len(left) :].T
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)


def _leaders(links: np.ndarray) -> np.ndarray:
    """For a symmetric table of links, the first member each row reaches."""
    label = np.arange(len(links))
    for start in range(len(links)):
        if label[start] != start:
            continue
        front = np.zeros(len(links), dtype=bool)
        front[start] = True
        reached = front.copy()
        while front.any():
            front = links[front].any(axis=0) & ~reached
            reached |= front
        label[reached] = start
    return label


def _verified(blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, leader, n_links`` from rows sorted by block pair."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        key, members = None, []

        def result() -> pa.RecordBatch:
            left = [m for m in members if m[0] == key[1]]
            right = [m for m in members if m[0] == key[2]]
            links = linked_pairs([m[3] for m in left], [m[3] for m in right], percent)
            copies = np.array([m[2] for m in right]), np.array([m[2] for m in left])
            if key[1] == key[2]:
                np.fill_diagonal(links, False)
                ids, whole, counts = [m[1] for m in left], links, links @ copies[0]
            else:
                ids = [m[1] for m in left + right]
                whole = np.zeros((len(ids), len(ids)), dtype=bool)
                whole[: len(left), len(left) :] = links
                whole |= whole.T
                counts = np.concatenate([links @ copies[0], links.T @ copies[1]])
            leader = [ids[i] for i in _leaders(whole)]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(leader, pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "leader", "n_links"])

        for rows, texts in slices(batches, "text"):
            columns = [rows.column(c).to_pylist() for c in ("family", "low", "high", "block", "doc_id", "copies")]
            for family, low, high, block, doc_id, copies, text in zip(*columns, texts):
                if (family, low, high) != key:
                    if members:
                        yield result()
                    key, members = (family, low, high), []
                members.append((block, doc_id, copies, shingler(text)))
        if members:
            yield result()

    return blocks.mapInArrow(verify, "doc_id bigint, leader bigint, n_links bigint")


def similar_groups(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, n_links``.

    Two documents link when their shared shingles are at least ``percent`` of
    all their shingles.  ``component_id`` is the smallest id that links reach,
    the document's own included, and ``n_links`` counts the other documents
    linked directly.

    A null or empty text, or one of white space, has no shingles and links
    with nothing.  Ids must be whole numbers; rows that repeat one are copies
    of each other if their texts are.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = staged(_measured(texts, words, percent), "shingle-sets")

    # Equal sets are one from here on, represented by the smallest id.
    sets = measured.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    sets = staged(sets, "distinct-sets")
    fronts = measured.join(sets.select("digest", F.col("set_id").alias("doc_id")), ["digest", "doc_id"], "left_semi").select(
        "doc_id", F.explode("tests").alias("test")
    )
    shared = fronts.groupBy("test").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last").select("test", "leader")
    candidates = fronts.join(shared, "test").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    families = connected_components(candidates).select(F.col("node").alias("set_id"), F.col("component").alias("family"))

    # A family of n blocks meets in n * (n + 1) / 2 pairs of blocks.
    members = families.join(sets, "set_id")
    sizes = members.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    dealt = staged(
        members.join(sizes, "family").select(
            F.col("set_id").alias("doc_id"), "family", "copies", "n_blocks", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int").alias("block")
        ),
        "families",
    )
    marked = mark_possible(texts, F.col("doc_id"), slot_bitmap(dealt, F.col("doc_id")), "maybe_member").where("maybe_member")
    pairs = (
        marked.join(dealt.hint("shuffle_hash"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "copies", "text")
    )
    blocks = pairs.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "doc_id")
    verified = staged(_verified(blocks, words, percent), "verified-links")

    groups = connected_components(verified.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    degrees = verified.groupBy("doc_id").agg(F.sum("n_links").alias("links"))
    by_set = (
        sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(degrees.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
        .select("digest", F.coalesce("component", "set_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = measured.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("bigint").alias("n_links"))
    return measured.where("n_shingles > 0").join(by_set, "digest").select("doc_id", "n_shingles", "component_id", "n_links").unionByName(alone)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in a few words: at least 90 percent of
    their three-word shingles are shared."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
