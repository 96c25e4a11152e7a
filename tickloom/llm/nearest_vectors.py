"""The nearest vectors of many query vectors, exact.

Queries and candidates meet in a grid: blocks of queries against strips of
candidates, one task for each pair.  A task goes through its strip tile by
tile.  Vectors are rounded to 8-bit integers, and one matrix product of those
gives all cosines of a tile together with a bound on the rounding error.  A
pair whose upper bound does not reach the query's worst result so far is
settled; only the others are computed again from the original vectors.  The
results of a query are a heap in each task, and the heaps of its strips are
merged at the end.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.staging import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Queries of a block and candidates of a strip, at most on average: a task
#: keeps its block in memory and streams its strip.
BLOCK, STRIP = 16_384, 1_000_000
TILE = 2048
#: Sums of this many products of 8-bit integers are exact in single precision.
EXACT_TERMS = 1024
NEIGHBOUR = "query_id bigint, vec_id bigint, score double"


class Rounded(NamedTuple):
    """Vectors as they are and, scaled to length 1, as 8-bit integers with a
    factor; ``error`` is the length of what the rounding left out."""

    exact: np.ndarray
    length: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def part(self, rows: slice) -> Rounded:
        return Rounded(*(values[rows] for values in self))


def rounded(vectors: np.ndarray) -> Rounded:
    # Scaling by powers of two changes no digit and keeps squares finite.
    exact = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    length = np.sqrt((exact * exact).sum(axis=1))
    unit = exact / length[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return Rounded(exact, length, codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1))


def cosine_bounds(queries: Rounded, others: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of all pairs from their integers, and how far off each may be.

    With u = a + r and v = b + s, where a and b are the rounded vectors, uv - ab
    is rv + as, which is at most |r| + |a||s|, and |a| is at most 1 + |r|.
    """
    product = np.zeros((len(queries.codes), len(others.codes)))
    for at in range(0, queries.codes.shape[1], EXACT_TERMS):
        part = slice(at, at + EXACT_TERMS)
        product += queries.codes[:, part].astype(np.float32) @ others.codes[:, part].astype(np.float32).T
    slack = 1e-9
    off = queries.error[:, None] + (1 + queries.error[:, None]) * others.error + slack
    return product * queries.scale[:, None] * others.scale, off


def exact_cosines(queries: Rounded, i: np.ndarray, others: Rounded, j: np.ndarray) -> np.ndarray:
    """Cosines of the pairs (i, j) in double precision.  Each is summed on its
    own, so that equal vectors have equal cosines wherever they stand."""
    out = np.empty(len(i))
    for at in range(0, len(i), 65_536):
        a, b = i[at : at + 65_536], j[at : at + 65_536]
        out[at : at + 65_536] = (queries.exact[a] * others.exact[b]).sum(axis=1) / (queries.length[a] * others.length[b])
    return out


class Block:
    """A block of queries with the heap of each: its ``k`` nearest so far,
    the worst on top."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, rounded(vectors), k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.worst = np.full(len(ids), -np.inf)

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        others = rounded(vectors)
        for at in range(0, len(self.ids), TILE):
            part = slice(at, at + TILE)
            queries = self.queries.part(part)
            cosine, off = cosine_bounds(queries, others)
            own = self.ids[part][:, None] == ids
            least = self.worst[part]
            if len(ids) > self.k:
                # The k-th highest lower bound of the tile is a limit as well.
                lower = np.where(own, -np.inf, cosine - off)
                least = np.maximum(least, np.partition(lower, -self.k, axis=1)[:, -self.k])
            i, j = np.nonzero((cosine + off >= least[:, None]) & ~own)
            scores = exact_cosines(queries, i, others, j)
            open_ = scores >= self.worst[part][i]
            asked = at + i[open_]
            for q, score, vec_id in zip(asked.tolist(), scores[open_].tolist(), ids[j[open_]].tolist()):
                heap, item = self.heaps[q], (score, -vec_id)
                if len(heap) < self.k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
            for q in np.unique(asked):
                if len(self.heaps[q]) == self.k:
                    self.worst[q] = self.heaps[q][0][0]

    def results(self) -> pa.RecordBatch:
        rows = [(q, -negative, score) for q, heap in zip(self.ids.tolist(), self.heaps) for score, negative in heap]
        query_id, vec_id, score = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "vec_id", "score"]
        )


def _search(k: int):
    """Goes through rows sorted by grid cell, in each the queries first."""

    def matrix(rows: pa.RecordBatch) -> np.ndarray:
        return rows.column("value").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Parts of the batch that belong to one cell and one side."""
        keys = np.stack([batch.column(c).to_numpy() for c in ("block", "strip", "side")], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            for at in range(a, b, TILE):
                yield tuple(keys[a].tolist()), batch.slice(at, min(TILE, b - at))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            for (*place, side), rows in runs(batch):
                if place != cell:
                    if block:
                        yield block.results()
                    cell, asked, block = place, [], None
                ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows)
                if side == 0:
                    asked.append((ids, vectors))
                elif asked or block:
                    if block is None:
                        block = Block(np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked]), k)
                        asked = []
                    block.compare(ids, vectors)
        if block:
            yield block.results()

    return search


def nearest_vectors(table: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK, strip: int = STRIP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where the column
    expression ``is_query`` holds, the ``k`` rows of highest cosine, itself
    left out, best first and ties by the smaller id.

    If there are fewer than ``k`` other vectors, all are returned.  Vectors
    that are null, empty or zero, that hold a null or a non-finite component,
    or whose length is not the most frequent one take no part.  Of rows that
    repeat an id, the one with the smallest vector counts.  Ids must be whole
    numbers; rows without one are left out, and other columns are only read
    by ``is_query``.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("value"), is_query.alias("asked"))
    finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & (F.size("value") > 0) & finite & F.exists("value", lambda x: x != 0))
    usable = staged(usable.groupBy("vec_id").agg(F.min("value").alias("value"), F.max("asked").alias("asked")), "search-vectors")
    sizes = usable.groupBy(F.size("value").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None or not common["asked"]:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("value") == common["n"])

    # Of equal vectors only the first k + 1 ids can be among the k nearest of
    # any query, so that a crowd of copies is no work.
    same = Window.partitionBy(F.xxhash64(F.lit(1), "value"), F.xxhash64(F.lit(2), "value")).orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)

    n_blocks = -(-common["asked"] // block)
    n_strips = max(-(-common["rows"] // strip), table.sparkSession.sparkContext.defaultParallelism)
    place, every = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = usable.where("asked").select(place(n_blocks).alias("block"), every(n_strips).alias("strip"), F.lit(0).alias("side"), "vec_id", "value")
    others = candidates.select(every(n_blocks).alias("block"), place(n_strips).alias("strip"), F.lit(1).alias("side"), "vec_id", "value")
    cells = asked.union(others).repartition(n_blocks * n_strips, "block", "strip").sortWithinPartitions("block", "strip", "side")
    heaps = cells.mapInArrow(_search(k), NEIGHBOUR)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
