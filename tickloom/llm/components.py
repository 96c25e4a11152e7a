"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (a, b): the smallest
    node that can be reached.

    Each round every node joins the neighbour, or itself, that comes first in
    an order drawn anew, and the links are carried over to what was joined.
    A fixed share of the nodes disappears each round whatever the shape of
    the graph.  A node with very many links costs one partial minimum a task.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    members = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def place(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        joined = (
            both.groupBy(F.col("a").alias("root"))
            .agg(F.min(place("b")).alias("best"))
            .select("root", F.least("best", place("root"))["node"].alias("next"))
        )
        joined = staged(joined, "joined-nodes")
        members = members.join(joined, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        first, second = joined.toDF("a", "next_a"), joined.toDF("b", "next_b")
        moved = edges.join(first, "a").join(second, "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
        edges = staged(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    members = staged(members, "members")
    smallest = members.groupBy("root").agg(F.min("node").alias("component"))
    return members.join(smallest, "root").select("node", "component")
