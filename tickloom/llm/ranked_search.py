"""Ranked lexical search: for each of many items the documents that match
its words best.

Items and documents are both arranged as trees of similar ones.  A node of
documents holds, for each term, the highest value any of them reaches, and a
node of items holds all terms of its items.  Together they bound the score of
every pair below them.  Where that bound stays under the weakest result that
the items of the node still accept, whole batches of documents are settled
for whole batches of items, and no result is lost.

The trees of the documents are built batch by batch where the documents lie.
The items are sent to them in blocks of bounded size.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.staging import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of letters, digits and all characters beyond ASCII, A-Z lower-cased.
#: In UTF-8 those are bytes from 128, so texts need not be decoded.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Terms of the items of a block, repeats counted, on average at most.
BLOCK_TERMS = 500_000
ITEM_LEAF, DOC_LEAF = 8, 32
#: Numbers in the dense matrix of a batch of documents: 32 MiB.
CELLS = 1 << 22
#: Sums of this many weighted terms are exact in double precision.
EXACT_TERMS = 100_000
#: One document in so many is searched first, to begin with good limits.
LEAD = 64


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return text.translate(_FOLD).split()


def _weighted(values: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``values[:, terms] @ weights`` in whole numbers."""
    parts = range(0, len(terms), EXACT_TERMS)
    return sum((values[:, terms[a : a + EXACT_TERMS]] @ weights[a : a + EXACT_TERMS]).astype(np.int64) for a in parts)


class ItemNode:
    """Items with all their terms; a leaf also has the terms of each item."""

    def __init__(self, places: np.ndarray, item_terms: list[np.ndarray], weights: np.ndarray):
        self.places = places
        self.terms = np.unique(np.concatenate([item_terms[p] for p in places]))
        self.weights = weights[self.terms]
        self.children = []
        if len(places) > ITEM_LEAF:
            # Items nearer to one of two unlike items go to either side.
            def shared(other: np.ndarray) -> np.ndarray:
                return np.array([weights[np.intersect1d(item_terms[p], other, assume_unique=True)].sum() for p in places])

            to_first = shared(item_terms[places[0]])
            order = np.argsort(to_first - shared(item_terms[places[to_first.argmin()]]), kind="stable")
            self.children = [ItemNode(places[half], item_terms, weights) for half in np.array_split(order, 2)]
        else:
            each = np.stack([np.isin(self.terms, item_terms[p], assume_unique=True) for p in places], axis=1)
            self.each = each * self.weights[:, None]


def _alike(values: np.ndarray) -> np.ndarray:
    """An order of the rows in which similar ones stand together: rows are
    halved by which of two unlike rows they are nearer to, down to leaves."""
    groups = [np.arange(len(values))]
    while len(groups[0]) > DOC_LEAF:
        halves = []
        for rows in groups:
            part = values[rows]
            first = part @ part[0]
            order = rows[np.argsort(first - part @ part[first.argmin()], kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    return np.concatenate(groups)


class Search:
    """The ``k`` best documents of each item so far."""

    def __init__(self, root: ItemNode, least: np.ndarray, k: int):
        self.root, self.k = root, k
        #: Scores that a document must reach to be among them.
        self.least = least.copy()
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in least]

    def add(self, doc_ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents given as a matrix of the values of all terms.
        Their number is a leaf's times a power of two; rows of zeros fill it up."""
        order = _alike(values)
        self.doc_ids, self.values = doc_ids[order], values[order]
        self.levels = [self.values.reshape(-1, DOC_LEAF, values.shape[1]).max(axis=1)]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, self.levels[0].reshape(-1, 2, values.shape[1]).max(axis=1))
        self._descend(self.root, np.zeros(1, dtype=np.int64), 0)

    def _descend(self, items: ItemNode, nodes: np.ndarray, level: int) -> None:
        bounds = _weighted(self.levels[level][nodes], items.terms, items.weights)
        nodes = nodes[bounds >= self.least[items.places].min()]
        if not len(nodes):
            return
        deeper = level + 1 < len(self.levels)
        if deeper:
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        if items.children:
            for child in items.children:
                self._descend(child, nodes, level + deeper)
        elif deeper:
            self._descend(items, nodes, level + 1)
        else:
            self._score(items, (nodes[:, None] * DOC_LEAF + np.arange(DOC_LEAF)).ravel())

    def _score(self, items: ItemNode, rows: np.ndarray) -> None:
        scores = _weighted(self.values[rows], items.terms, items.each)
        for place, column in zip(items.places, scores.T):
            good = np.flatnonzero(column >= self.least[place])
            if len(good):
                score = np.concatenate([self.best[place][0], column[good]])
                doc_id = np.concatenate([self.best[place][1], self.doc_ids[rows[good]]])
                top = np.lexsort((doc_id, -score))[: self.k]
                self.best[place] = score[top], doc_id[top]
                if len(top) == self.k:
                    self.least[place] = score[top[-1]]


def _values(rows: pa.RecordBatch, n_docs: int, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and value of each term that a document shares with an item."""
    terms, times = rows.column("terms"), rows.column("times").flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(rows.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
    size = 50 + 50 * rows.column("n_terms").to_numpy() * n_docs // n_words
    return row, terms.flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 20 * size[row])


def _searcher(root: ItemNode, ids: list, weights: np.ndarray, least: np.ndarray, k: int, n_docs: int, n_words: int):
    most = max(1, CELLS // len(weights) // DOC_LEAF)
    tile = DOC_LEAF * min(32, 1 << most.bit_length() - 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(root, least, k)
        for batch in batches:
            for at in range(0, batch.num_rows, tile):
                rows = batch.slice(at, tile)
                row, term, value = _values(rows, n_docs, n_words)
                values, doc_ids = np.zeros((tile, len(weights))), np.zeros(tile, dtype=np.int64)
                values[row, term] = value
                doc_ids[: rows.num_rows] = rows.column("doc_id").to_numpy()
                found.add(doc_ids, values)
        for item_id, (score, doc_id) in zip(ids, found.best):
            if len(score):
                columns = [pa.array([item_id] * len(score), pa.int64()), pa.array(doc_id), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return search


def _matched(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` of every document with those of its terms that are
    in the vocabulary, as numbers, and how often it holds them."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                terms += counts.keys()
                times += counts.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(match, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, item_terms: dict, k: int) -> DataFrame | None:
    """The best documents for the items of one block."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*item_terms.values())))}
    matched = staged(_matched(docs, vocabulary), "matched-terms")
    total = matched.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("words")).first()
    if not total["docs"]:
        return None
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in matched.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.float64)
    ids = list(item_terms)
    numbered = [np.array(sorted(map(vocabulary.get, item_terms[i])), dtype=np.int64) for i in ids]
    root = ItemNode(np.arange(len(ids)), numbered, weights)

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        return rows.mapInArrow(_searcher(root, ids, weights, least, k, total["docs"], total["words"]), "item_id bigint, doc_id bigint, score bigint")

    least = np.ones(len(ids), dtype=np.int64)
    lead = search(matched.where(F.pmod(F.xxhash64("doc_id"), F.lit(LEAD)) == 0), least)
    limits = {r["item_id"]: r["score"] for r in _best(lead, k).where(F.col("rank") == k).collect()}
    return search(matched, np.array([limits.get(i, 1) for i in ids], dtype=np.int64))


def best_documents(
    items: DataFrame, docs: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of highest score
    for each item ``item_id, text``, ties by the smaller id.

    A term weighs more the fewer documents hold it, and counts for more the
    more often it stands in a document and the shorter that is.  All is
    computed in whole numbers, so that equal documents have equal scores.
    Documents without a term of the item are not returned, and items that
    match nothing have no rows.

    Null texts have no terms.  Items that repeat an ``item_id`` are one item
    with the terms of all; documents that repeat an id are documents of their
    own.  Ids must be whole numbers, and rows without one are left out.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    as_bytes = lambda column: F.coalesce(F.col(column), F.lit("")).cast("binary").alias("text")
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"), as_bytes(text_col))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], names=["item_id", "terms"])

    items = items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), as_bytes("text"))
    items = staged(items.mapInArrow(split, "item_id bigint, terms array<binary>").where(F.size("terms") > 0), "item-terms")
    n_terms = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    n_blocks = -(-n_terms // block_terms)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(n_blocks):
        item_terms: dict[int, set] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator():
            item_terms.setdefault(row["item_id"], set()).update(map(bytes, row["terms"]))
        results = _search_block(docs, item_terms, k) if item_terms else None
        if results is not None:
            found = found.union(results)
    return _best(found, k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to review
    what of the benchmark the corpus may hold."""
    return best_documents(spark.read.parquet(f"{root}/benchmark.parquet"), spark.read.parquet(f"{root}/documents.parquet"))
