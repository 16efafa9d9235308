"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two long columns ``a, b``); root is the component's smallest node.

    In each round every node joins the neighbour, or itself, that comes first
    in a fresh hash order, and the graph shrinks to the nodes joined. The
    number of rounds grows with the logarithm of the longest path. Nothing but
    the round count reaches the driver.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    moves, turn = [], 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("b", F.lit(turn)).alias("h"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("h"), F.col("a").alias("node"))
        move = saved(both.groupBy("a").agg(F.min(order).alias("near")).select("a", F.least("near", own)["node"].alias("to")), "moves")
        moves.append(move)
        ends = edges.join(move.withColumnRenamed("to", "ra"), "a").join(move.select(F.col("a").alias("b"), F.col("to").alias("rb")), "b")
        edges = saved(ends.where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
        turn += 1
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    at = moves[0].select(F.col("a").alias("node"), F.col("to").alias("end"))
    for move in moves[1:]:
        at = at.join(move.select(F.col("a").alias("end"), "to"), "end", "left").select("node", F.coalesce("to", "end").alias("end"))
    at = saved(at, "component-ends")
    return at.join(at.groupBy("end").agg(F.min("node").alias("root")), "end").select("node", "root")
