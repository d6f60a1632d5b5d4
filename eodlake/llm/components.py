"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eodlake.llm.storage import materialize


def connected(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: rows (node, component), component being its smallest node.

    links has two columns of node ids, in either order. In each round every node joins the neighbour of the
    lowest rank, and links between what has joined disappear. Ranks are hashes, so that long chains shrink by
    a constant factor a round, whatever their ids.
    """
    rank = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    places = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("lowest")).select(
            F.col("a").alias("at"), F.least("lowest", rank("a"))["node"].alias("to")))
        if joins.isEmpty():
            break
        if places is None:
            places = joins.withColumnsRenamed({"at": "node", "to": "root"})
        else:
            places = places.join(joins, F.col("root") == F.col("at"), "left").select(
                "node", F.coalesce("to", "root").alias("root"))
        to_a, to_b = (joins.withColumnsRenamed({"at": side, "to": f"to_{side}"}) for side in "ab")
        edges = materialize(edges.join(to_a, "a").join(to_b, "b").select(
            F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct())
    if places is None:
        return links.select(F.col(a).alias("node"), F.col(a).alias("component")).limit(0)
    places = materialize(places)
    least = places.groupBy("root").agg(F.min("node").alias("component"))
    return places.join(least, "root").select("node", "component")
