"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: long) is connected with.

    Gives node and component. In each round every node joins its smallest neighbour, and the
    edges are redrawn between the nodes that remain, without loops and repeats. A star is
    done after one round and a chain halves, so later rounds work on ever fewer edges. Each
    round is stored; the search ends when no edge is left.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(edges.where("a <> b").select(*ordered("a", "b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        # The larger end of an edge always has a smaller neighbour; the others stay as they are.
        joined = stored(edges.groupBy("a").agg(F.min("b").alias("to")), "joined")
        if labels is None:
            labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
        step = joined.select(F.col("a").alias("component"), "to")
        labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = stored(labels, "labels")
        ends = edges.join(joined, "a").select("to", "b").join(joined.select(F.col("a").alias("b"), F.col("to").alias("other")), "b", "left")
        ends = ends.select(F.col("to").alias("a"), F.coalesce("other", "b").alias("b")).where("a <> b")
        edges = stored(ends.select(*ordered("a", "b")).distinct(), "edges")
    return labels
