"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``; a component is
    named after its smallest node. Edges with a null end are ignored; no edges give no rows.

    Each round, every node takes the smallest node within two steps as its label, and the edges
    are rewritten between labels. Edges inside one label vanish, so the graph shrinks by a large
    factor per round and a chain of n nodes takes about log(n) rounds. Only whether edges are
    left reaches the driver. Rounds are cut by checkpoints, so a lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null").select("a", "b").distinct().checkpoint()
    labels = edges.selectExpr("a as node").union(edges.selectExpr("b as node")).distinct().selectExpr("node", "node as component")
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.selectExpr("b as a", "a as b"))
        up = both.groupBy(F.col("a").alias("from")).agg(F.least(F.first("a"), F.min("b")).alias("to")).checkpoint()
        second = up.select(F.col("from").alias("to"), F.col("to").alias("further"))
        up = up.join(second, "to").select("from", F.col("further").alias("to")).checkpoint()
        labels = (
            labels.join(up, F.col("component") == F.col("from"), "left")
            .select("node", F.coalesce("to", "component").alias("component"))
            .checkpoint()
        )
        ends = up.select(F.col("from").alias("b"), F.col("to").alias("new_b"))
        edges = (
            edges.join(up.withColumnRenamed("from", "a"), "a")
            .join(ends, "b")
            .selectExpr("to as a", "new_b as b")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return labels
