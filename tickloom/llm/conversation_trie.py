"""The prefix trie of conversations.

Conversations that begin with the same turns share that beginning as a path
of nodes from the root.  The trie tells how much of a training set repeats
and how many tokens a prefix cache saves.

It is built by peeling, from the deepest level up.  A level holds the
conversations that end there and the nodes of the level below it, each cut by
its last turn; grouping them by what is left gives the nodes of the level and
their totals at once.  A beginning that many conversations share is thus one
row from the level where they meet, and no level reads all turns again.

A very long conversation would ask for a level a turn.  Where it goes on alone
its nodes are a plain chain, so it is cut there and joins the levels above.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.staging import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
#: Nodes with more than this share of all nodes as children are looked up by
#: broadcast; there can be no more than its inverse of them.
BUSY_SHARE = 1 / 10_000
#: Conversations longer than this are cut where they are alone, at a depth of
#: this times a power of two.
LONG = 8
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id, turns``, from one row per turn
    (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, then by role and text; rows
    that repeat a turn are turns of their own.  A null role or text becomes
    empty, and rows without ``conv_id`` belong to no conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(turns.alias("turns"))


def _key(path: Column) -> Column:
    """Names the node that ``path`` leads to."""
    return F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(""))


def _paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: for each turn a digest of all turns so far and the
    number of its words."""

    def step(path: Column, turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        key = F.sha2(F.concat_ws(":", _key(path), F.length(role), role, text), 256)
        words = F.regexp_count(text, F.lit(WORD)).cast("bigint")
        return F.concat(path, F.array(F.struct(key.alias("key"), words.alias("words"))))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    path = F.aggregate(turns, F.array().cast("array<struct<key:string,words:bigint>>"), step)
    return conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), path.alias("path"))


def _lone_tails(paths: DataFrame) -> DataFrame:
    """Long conversations, equal ones as one, with the depth ``cut`` from
    which they share nothing with others."""
    whole = paths.where(F.col("depth") > LONG).groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    whole = staged(whole.withColumn("key", _key(F.col("path"))), "long-conversations")
    depths = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.col("depth") / LONG)).cast("int")), lambda i: (LONG * F.pow(2, i)).cast("int"))
    tried = whole.select("key", "path", "depth", F.explode(depths).alias("cut")).where("cut < depth")
    alone = tried.groupBy(F.element_at("path", F.col("cut"))["key"]).agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("cut").alias("cut"))
    return whole.join(alone.where("n = 1").groupBy("key").agg(F.min("cut").alias("cut")), "key")


def _ending(paths: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of the ids of the conversations that end
    at each node, in ascending order.

    Most of all conversations may be equal and end at one node.  Their ids are
    sorted and joined to longer pieces in many tasks; only the digest itself,
    which has to see all bytes in order, reads the pieces of a node in turn.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(zero_copy_only=False), batch.column("conv_id").to_pylist()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()] if len(ids) else []
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            columns = [pa.array([keys[a] for a in starts], pa.string()), pa.array([ids[a] for a in starts], pa.int64()), pa.array(pieces, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "first_id", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[tuple[str, str]]) -> pa.RecordBatch:
            keys, digests = zip(*done) if done else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])

        current, state = None, None
        for batch in batches:
            done = []
            for key, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
                if key == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(piece.encode())
            yield batch_of(done)
        yield batch_of([(current, state.hexdigest())] if state else [])

    ids = paths.select(_key(F.col("path")).alias("key"), "conv_id")
    ordered = ids.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ordered.mapInArrow(join, "key string, first_id bigint, piece string")
    return pieces.repartition("key").sortWithinPartitions("key", "first_id").mapInArrow(digest, "key string, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations ``conv_id, turns``,
    ``turns`` being an array of ``(role, text)``:

    * ``conv_id``: the smallest conversation that begins so, which with
      ``depth``, the number of turns, names the node;
    * ``parent_conv_id``: that of the beginning one turn shorter, null for the
      root, which has no turns and holds all conversations;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so,
      nodes one turn longer, and nodes without children in its subtree;
    * ``saved_tokens``: words that need not be read again when every turn of
      the subtree is processed once;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here,
      ascending and joined by commas.

    A conversation with null or no turns ends at the root.  Null roles and
    texts count as empty.  Rows that repeat a ``conv_id`` are conversations of
    their own, rows without one are left out, and an empty table has no
    nodes.  Other columns are not read.
    """
    paths = staged(_paths(conversations).withColumn("depth", F.size("path")), "conversation-paths")
    none = F.lit(0).cast("bigint")
    tails = staged(_lone_tails(paths), "lone-tails")
    # The nodes below the cut, and what the node at the cut gets from them.
    words = F.aggregate(F.slice("path", F.col("at"), F.col("depth") - F.col("at") + 1), none, lambda total, turn: total + turn["words"])
    chain = tails.withColumn("at", F.explode(F.sequence(F.col("cut") + 1, F.col("depth")))).select(
        "conv_id", F.col("at").cast("bigint").alias("depth"), "n_convs", F.when(F.col("at") < F.col("depth"), none + 1).otherwise(none).alias("n_children"),
        (none + 1).alias("n_leaves"), ((F.col("n_convs") - 1) * words).alias("saved_tokens"),
        F.element_at("path", F.col("at"))["key"].alias("key"), F.element_at("path", F.col("at") - 1)["key"].alias("parent_key"), "cut",
    )
    chain = staged(chain, "chain-nodes")
    tops = chain.where("depth = cut + 1").select(F.col("parent_key").alias("top"), (none + 1).alias("n_children"), "n_leaves", "saved_tokens")
    cut = tails.join(tops, F.element_at("path", F.col("cut"))["key"] == F.col("top")).select(
        F.slice("path", 1, F.col("cut")).alias("path"), F.col("cut").alias("depth"), "conv_id", *TOTALS
    )
    is_long = F.col("depth") > LONG
    whole = paths.where(~is_long).unionByName(paths.where(is_long).join(tails.select("path"), "path", "left_anti")).select(
        "path", "depth", "conv_id", (none + 1).alias("n_convs"), *[none.alias(c) for c in TOTALS[1:]]
    )
    # Sorted by depth, so that a level reads only the parts that hold it.
    entering = staged(whole.union(cut).sortWithinPartitions("depth"), "trie-entries")
    deepest = entering.agg(F.max("depth")).first()[0]
    if deepest is None:
        return conversations.sparkSession.createDataFrame([], NODE)

    nodes, below = chain.drop("cut"), None
    path = F.col("path")
    for depth in range(deepest, -1, -1):
        level = entering.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            level = level.union(below.select(F.slice("path", 1, depth), "conv_id", "n_convs", none + 1, "n_leaves", "saved_tokens"))
        own_words = F.coalesce(F.try_element_at(path, F.lit(-1))["words"], none)
        merged = (
            level.groupBy("path")
            .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in TOTALS])
            .withColumn("n_leaves", F.greatest("n_leaves", none + 1))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * own_words)
        )
        below = staged(merged, f"trie-level-{depth}")
        parent_key = F.when(F.size(path) > 0, _key(F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))))
        nodes = nodes.union(below.select("conv_id", F.size(path).cast("bigint"), *TOTALS, _key(path), parent_key))

    nodes = staged(nodes.join(_ending(paths), "key", "left"), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    is_busy = F.col("n") > nodes.count() * BUSY_SHARE
    busy = F.broadcast(parents.where(is_busy).drop("n"))
    others = nodes.join(busy, "parent_key", "left_anti").join(parents.where(~is_busy).drop("n"), "parent_key", "left")
    found = nodes.join(busy, "parent_key").unionByName(others)
    nothing = hashlib.sha256().hexdigest()
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).select(*[field.split()[0] for field in NODE.split(", ")])
