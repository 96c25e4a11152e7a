"""Groups of embedding vectors that are nearly equal.

The index is a flat graph: each vector points to a few others, chosen by
robust pruning so that no neighbour is much closer to another neighbour than
to the vector itself.  It is built shard by shard.  Pivots, a bounded sample
of the vectors, define the shards, and every vector goes to its nearest few,
so that shards overlap; the lists that a vector got in different shards are
united.  Each vector is then looked up within its own shard, greedily from
the medoid and from its own place in the graph; once in range the search
widens over all neighbours in range.  Every link is verified in double
precision, and a sample of vectors is compared with all others to audit the
recall.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.staging import first_by_hash, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE = 0.95
SHARD, BLOCK = 1000, 2000
#: Pivots at most: 16,384 vectors are sent to every task.
PIVOTS = 16_384
NEIGHBOURS, BEAM = 24, 8
AUDITED, LEAST_RECALL = 256, 0.9


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def pruned_neighbours(vectors: np.ndarray, most: int = NEIGHBOURS, alpha: float = 1.2) -> list[np.ndarray]:
    """For each unit vector the places of its neighbours, nearest first.

    A candidate is passed over if ``alpha`` times its distance to a chosen
    neighbour is less than its distance to the vector."""
    wide = min(len(vectors) - 1, 3 * most)
    if wide < 1:
        return [np.zeros(0, dtype=np.int64) for _ in vectors]
    out = []
    for start in range(0, len(vectors), 512):
        closeness = vectors[start : start + 512] @ vectors.T
        closeness[np.arange(len(closeness)), np.arange(start, start + len(closeness))] = -np.inf
        near = np.argpartition(-closeness, wide - 1, axis=1)[:, :wide]
        for row, places in zip(closeness, near):
            places = places[np.argsort(-row[places], kind="stable")]
            away = np.sqrt(np.maximum(0, 2 - 2 * row[places]))
            apart = np.sqrt(np.maximum(0, 2 - 2 * vectors[places] @ vectors[places].T))
            open_, chosen = np.ones(wide, dtype=bool), []
            while open_.any() and len(chosen) < most:
                first = int(open_.argmax())
                chosen.append(first)
                open_ &= alpha * apart[first] > away
                open_[first] = False
            out.append(places[chosen])
    return out


def _both_ways(graph: list[np.ndarray]) -> list[np.ndarray]:
    """The graph with every link also reversed, so that each vector can be
    reached from those it points to."""
    tail = np.repeat(np.arange(len(graph)), [len(n) for n in graph])
    head = np.concatenate(graph)
    links = np.unique(np.stack([np.concatenate([tail, head]), np.concatenate([head, tail])], axis=1), axis=0)
    return np.split(links[:, 1], np.searchsorted(links[:, 0], np.arange(1, len(graph))))


def search_range(vectors: np.ndarray, graph: list[np.ndarray], starts: list[int], query: np.ndarray, cosine: float) -> np.ndarray:
    """Places of the vectors in range that a search from ``starts`` finds."""
    seen = np.zeros(len(vectors), dtype=bool)
    places = np.unique(starts)
    seen[places] = True
    closeness = vectors[places] @ query
    in_range = [places[closeness >= cosine]]
    beam, beam_closeness = places, closeness
    front = places
    while len(front):
        fresh = np.unique(np.concatenate([graph[p] for p in front]))
        fresh = fresh[~seen[fresh]]
        if not len(fresh):
            break
        seen[fresh] = True
        closeness = vectors[fresh] @ query
        hits = closeness >= cosine
        in_range.append(fresh[hits])
        worst = beam_closeness.min() if len(beam) >= BEAM else -np.inf
        better = closeness > worst
        front = fresh[hits | better]
        beam, beam_closeness = np.concatenate([beam, fresh[better]]), np.concatenate([beam_closeness, closeness[better]])
        if len(beam) > BEAM:
            top = np.argsort(-beam_closeness, kind="stable")[:BEAM]
            beam, beam_closeness = beam[top], beam_closeness[top]
            front = np.intersect1d(front, np.concatenate([beam, fresh[hits]]))
    return np.concatenate(in_range)


def _pivots(vectors: DataFrame, n_vectors: int) -> np.ndarray:
    """A sample of the vectors, none of them close to another: a crowd of
    near-equal vectors must not be cut up between pivots of its own."""
    n = min(PIVOTS, -(-n_vectors // SHARD) * 2)
    rows = first_by_hash(vectors, "vec_id", n, n_vectors).select("vector").collect()
    sample = np.frombuffer(b"".join(r["vector"] for r in rows), dtype=np.float64).reshape(len(rows), -1)
    kept: list[int] = []
    for i, vector in enumerate(sample):
        if not kept or (sample[kept] @ vector).max() < 0.8:
            kept.append(i)
    return sample[kept]


def _dealt(vectors: DataFrame, pivots: np.ndarray, overlap: int) -> DataFrame:
    """Every vector once for each of its shards, and there once for each
    pair of blocks that its block is in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                closeness = _matrix(rows.column("vector").to_pylist()) @ pivots.T
                shards = np.argsort(-closeness, axis=1, kind="stable")[:, :overlap].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(shards), pa.list_(pa.int32()))], names=[*rows.schema.names, "shards"])

    spread = vectors.mapInArrow(deal, "vec_id bigint, copies bigint, vector binary, shards array<int>").select(
        "vec_id", "copies", "vector", F.posexplode("shards").alias("turn", "shard")
    )
    sizes = spread.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")).cast("int")
    return (
        spread.join(sizes, "shard")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "vec_id", "copies", "vector", (F.col("turn") == 0).alias("own"),
        )
    )


def _lists(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids, "neighbours": [ids[n] for n in pruned_neighbours(_matrix(rows["vector"]))]})


def _searcher(cosine: float):
    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        ids, vectors, block = rows["vec_id"].to_numpy(), _matrix(rows["vector"]), rows["block"].to_numpy()
        copies = rows["copies"].to_numpy()
        order = np.argsort(ids)
        graph = []
        for neighbours in rows["neighbours"]:
            at = np.minimum(np.searchsorted(ids, neighbours, sorter=order), len(ids) - 1)
            graph.append(order[at][ids[order[at]] == neighbours])
        graph = _both_ways(graph)
        medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        n_links, found, label = np.zeros(len(ids), dtype=np.int64), {}, np.arange(len(ids))
        for i in np.flatnonzero(rows["own"].to_numpy()):
            hits = search_range(vectors, graph, [medoid, int(i)], vectors[i], cosine)
            hits = hits[(hits != i) & ((low == high) | (block[hits] != block[i]))]
            if len(hits):
                n_links[i], found[i] = copies[hits].sum(), hits
        changed = True
        while changed:
            changed = False
            for i, hits in found.items():
                least = min(label[i], label[hits].min())
                if label[i] != least or (label[hits] != least).any():
                    label[i], label[hits], changed = least, least, True
        return pd.DataFrame({"vec_id": ids, "leader": ids[label], "n_links": n_links})[(n_links > 0) | (label != np.arange(len(ids)))]

    return search


def _recall(vectors: DataFrame, n_vectors: int, degrees: DataFrame, cosine: float) -> float:
    """Share of the links of ``AUDITED`` vectors that ``degrees`` counts,
    against a comparison with all vectors."""
    rows = first_by_hash(vectors, "vec_id", AUDITED, n_vectors, seed=1).collect()
    ids = np.array([r["vec_id"] for r in rows])
    queries = np.frombuffer(b"".join(r["vector"] for r in rows), dtype=np.float64).reshape(len(rows), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            close = _matrix(batch.column("vector").to_pylist()) @ queries.T >= cosine
            others = close & (batch.column("vec_id").to_numpy()[:, None] != ids)
            total += batch.column("copies").to_numpy() @ others
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["vec_id", "expected"])

    expected = vectors.mapInArrow(compare, "vec_id bigint, expected bigint").groupBy("vec_id").agg(F.sum("expected").alias("expected"))
    both = expected.join(degrees, "vec_id", "left").agg(F.sum("expected").alias("all"), F.sum(F.least("expected", F.coalesce("links", F.lit(0)))).alias("found"))
    counts = both.first()
    return counts["found"] / counts["all"] if counts["all"] else 1.0


def near_equal_vectors(
    table: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", overlap: int = 3
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their cosine is at least ``cosine``.  ``n_links``
    counts the other vectors linked directly, ``component_id`` is the
    smallest id that links reach and ``kept`` marks the vector of that id.
    If the audit finds fewer than nine tenths of the links of its sample, the
    search is repeated with more overlap, and fails if that does not help.

    Vectors that are null, empty or zero, that hold a null or a non-finite
    component, or whose length is not the most frequent one link with
    nothing.  Rows that repeat an id are copies of each other if their
    vectors are.  Ids must be whole numbers; other columns are not read.
    """
    value = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), value.alias("value"))
    finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size("value") > 0) & finite & F.exists("value", lambda x: x != 0))
    digest = F.struct(F.xxhash64(F.lit(1), "value"), F.xxhash64(F.lit(2), "value"))
    usable = staged(usable.withColumn("digest", digest), "usable-vectors")
    common = usable.groupBy(F.size("value").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = lambda df: df.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if common is None:
        return alone(rows)
    usable = usable.where(F.size("value") == common["n"])

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("value").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge and tiny values finite
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("copies"), pa.array([v.tobytes() for v in x], pa.binary())], names=["vec_id", "copies", "vector"])

    # Equal vectors are one from here on, represented by the smallest id.
    distinct = usable.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("value").alias("value"))
    vectors = staged(distinct.select("vec_id", "copies", "value").mapInArrow(unit, "vec_id bigint, copies bigint, vector binary"), "unit-vectors")
    n_vectors = vectors.count()
    pivots = _pivots(vectors, n_vectors)
    while True:
        dealt = staged(_dealt(vectors, pivots, overlap), "vector-shards")
        lists = dealt.groupBy("shard", "low", "high").applyInPandas(_lists, "vec_id bigint, neighbours array<bigint>")
        united = staged(lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "vector-graph")
        found = staged(
            dealt.join(united, "vec_id").groupBy("shard", "low", "high").applyInPandas(_searcher(cosine), "vec_id bigint, leader bigint, n_links bigint"),
            "vector-links",
        )
        degrees = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
        recall = _recall(vectors, n_vectors, degrees, cosine)
        if recall >= LEAST_RECALL:
            break
        if overlap >= len(pivots):
            raise RuntimeError(f"the vector search finds only {recall:.0%} of the links of its sample")
        overlap *= 2

    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("node", "set_id")
    by_set = (
        usable.groupBy("digest")
        .agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies"))
        .join(groups, "set_id", "left")
        .join(degrees.withColumnRenamed("vec_id", "set_id"), "set_id", "left")
        .select("digest", F.coalesce("component", "set_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = usable.join(by_set, "digest").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(alone(rows.join(usable.select("vec_id").distinct(), "vec_id", "left_anti")))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return near_equal_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
