"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``edges (a, b)``; the component id is
    the smallest id that links reach.

    Each pass lets every node join the neighbour (or itself) that comes first in
    a random order drawn for that pass, and keeps the edges between the merged
    nodes.  The graph shrinks by a constant factor a pass, whatever its shape, and
    a node with very many neighbours only meets aggregations that combine before
    the shuffle.
    """
    steps: list[DataFrame] = []
    edges = saved(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("to", F.lit(len(steps))).alias("rank"), "to")
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("to")),
            F.struct(F.col("b").alias("id"), F.col("a").alias("to")),
            F.struct(F.col("a").alias("id"), F.col("a").alias("to")),
            F.struct(F.col("b").alias("id"), F.col("b").alias("to")),
        )).alias("e")).select("e.*")
        step = saved(ends.groupBy("id").agg(F.min(order)["to"].alias("into")), "merged-nodes")
        steps.append(step)
        edges = saved(
            edges.join(step.select(F.col("id").alias("a"), F.col("into").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        later = labels.select(F.col("id").alias("into"), F.col("into").alias("last"))
        labels = step.join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    labels = saved(labels, "labels")
    smallest = labels.groupBy("into").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "into").select("id", "component_id")
