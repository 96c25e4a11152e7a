"""Interleaving sources so that each keeps its share at every point.

A training run that reads sources one after another, or shuffles them, sees
shares that drift from their targets.  Here sources are merged two at a time,
as the leaves of a binary tree: of the first ``t`` turns of a pair with weights
``a`` and ``b``, the first has ``t * a / (a + b)``, rounded.  The place of a
turn in the merged order follows from its number by whole arithmetic, so each
document finds its place in the mixture on its own, without a schedule or a
global order, however many sources there are.

Each merge adds half a turn of rounding, and the merges above it shrink that
by the source's part in them.  Sources of like weight are merged first and
heavy ones last, so these errors add up to less than two turns.  A turn is half
a block of documents, which keeps every source within one block of its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.staging import staged

#: Parts into which all weights together are divided.
CYCLE = 1 << 28
BLOCK_DOCS = 16
CHUNKS = 1024


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.7) -> DataFrame:
    """``source, weight``: each source's number of documents to the power
    ``exponent``, which lifts small sources.  A null source is one of its own."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def cycle_shares(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """``source, share``: weights as whole parts of a cycle, rounded, at least
    one each.  Null or negative weights count as 0; if all do, shares are equal."""
    positive = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    totals = weights.agg(F.sum(positive).alias("total"), F.count("*").alias("n"))
    part = F.coalesce(F.try_divide(positive, F.col("total")), 1 / F.col("n"))
    return weights.crossJoin(F.broadcast(totals)).select("source", F.greatest(F.round(part * cycle), F.lit(1)).cast("bigint").alias("share"))


def _source_key(source: str) -> Column:
    """A source as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _numbered(rows: DataFrame, group: str, id_col: str, about: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``mix_row``, their number within ``group`` from 0, and the
    columns that ``about`` has for the group.

    Rows are numbered within chunks, so that a large group is spread over many
    tasks; the chunks' sizes give each its first number."""
    keyed = rows.withColumn("mix_chunk", F.pmod(F.xxhash64(id_col), F.lit(CHUNKS)).cast("int"))
    before = Window.partitionBy(group).orderBy("mix_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(group, "mix_chunk").count().select(group, "mix_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("mix_start"))
    if about is not None:
        starts = starts.join(about, group)
    within = Window.partitionBy(group, "mix_chunk").orderBy(id_col)
    numbered = keyed.withColumn("mix_row", F.row_number().over(within) - 1).join(starts, [group, "mix_chunk"])
    return numbered.withColumn("mix_row", F.col("mix_start") + F.col("mix_row")).drop("mix_chunk", "mix_start")


def merge_paths(shares: DataFrame) -> DataFrame:
    """``mix_source, mix_path``: the merges from each source up to the whole
    mixture, as ``(second, a, b)``: whether it is on the second side, and the
    weights of both sides.

    ``shares`` has ``mix_source, share``.  Shares with the same number of
    binary digits form a class, merged as a balanced tree; then each class is
    merged with all lighter ones.
    """
    leaves = _numbered(shares.withColumn("mix_class", F.length(F.bin("share"))), "mix_class", "mix_source")
    # One row for each class, 29 at most by default.
    lighter = Window.partitionBy().orderBy("mix_class").rowsBetween(Window.unboundedPreceding, -1)
    classes = (
        leaves.groupBy("mix_class")
        .agg(F.sum("share").alias("a"), F.count("*").alias("n"))
        .withColumn("b", F.sum("a").over(lighter))
        .agg(F.sort_array(F.collect_list(F.struct("mix_class", "a", "b", "n"))).alias("classes"))
    )
    sides = (
        leaves.crossJoin(F.broadcast(classes))
        .withColumn("level", F.explode(F.expr("sequence(0, length(bin(filter(classes, c -> c.mix_class = mix_class)[0].n)))")))
        .select("mix_source", "mix_class", "share", "level", F.expr("shiftright(mix_row, level + 1)").alias("node"), F.expr("shiftright(mix_row, level) % 2 = 1").alias("second"))
    )
    merges = (
        sides.groupBy("mix_class", "level", "node")
        .agg(F.sum(F.when(~F.col("second"), F.col("share"))).alias("a"), F.sum(F.when(F.col("second"), F.col("share"))).alias("b"))
        .where("a is not null and b is not null")
    )
    within = (
        sides.join(merges, ["mix_class", "level", "node"])
        .groupBy("mix_source")
        .agg(F.sort_array(F.collect_list(F.struct("level", "second", "a", "b"))).alias("within"))
    )
    path = F.expr("""concat(
        transform(coalesce(within, array()), m -> struct(m.second as second, m.a as a, m.b as b)),
        transform(filter(classes, c -> c.mix_class >= mix_class and c.b is not null), c -> struct(c.mix_class > mix_class as second, c.a as a, c.b as b)))""")
    return leaves.join(within, "mix_source", "left").crossJoin(F.broadcast(classes)).select("mix_source", path.alias("mix_path"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    cycle: int = CYCLE,
    block_docs: int = BLOCK_DOCS,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``mix_position``, the place of each row in the mixture.

    Every row stays.  Reading by ``mix_position`` gives each source its share
    of documents, less than one block off at any point, until a source runs
    out; its later places then stay empty and the others follow in the same
    order.  ``weights`` (source, weight) must name every source of ``docs``
    once; by default they are ``tempered_weights``.  Weights are rounded to
    whole parts of ``cycle``, at least one each.

    A null source is a source of its own.  Rows that repeat an id each get a
    place.  A column named ``mix_position`` is replaced, all others stay.
    """
    weights = tempered_weights(docs, source_col) if weights is None else weights
    shares = staged(cycle_shares(weights, cycle).select(_source_key("source").alias("mix_source"), "share"), "mix-shares")
    # A document travels as one column, so that its names meet no others.
    names = [c for c in docs.columns if c != "mix_position"]
    rows = docs.select(_source_key(source_col).alias("mix_source"), F.col(id_col).alias("mix_id"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("mix_doc"))
    numbered = _numbered(rows, "mix_source", "mix_id", merge_paths(shares))
    # From the number of a turn on one side of a merge to its number in both.
    # The cycle of a merge has a + b turns, so products stay below 2 ** 63.
    turn_docs = max(1, block_docs // 2)
    turn = F.expr(f"""aggregate(mix_path, mix_row div {turn_docs}, (t, m) -> if(m.second,
        t div m.b * (m.a + m.b) + (2 * (t % m.b) + 1) * (m.a + m.b) div (2 * m.b),
        t div m.a * (m.a + m.b) + ((2 * (t % m.a) + 1) * (m.a + m.b) - 1) div (2 * m.a)))""")
    position = (turn * turn_docs + F.col("mix_row") % turn_docs).cast("bigint")
    return numbered.select("mix_doc.*", position.alias("mix_position"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of all sources that lifts
    small ones."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source"))
