"""Connected components by repeated contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.sources.scratch import stage_table

_STEPS_PER_ORDERING = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the representative node of its ``component``.

    Each step merges every node into the lowest-ranked of itself and its neighbours. The ranking is rehashed every
    few steps, so that even a long chain shrinks geometrically. Each step is staged in the shared directory, and
    adaptive query execution splits the skewed joins caused by high-degree nodes.
    """
    edges = stage_table(input_edges.select("a", "b"))
    steps = []
    while not steps or not edges.isEmpty():
        epoch = len(steps) // _STEPS_PER_ORDERING
        rank = (
            F.struct(F.xxhash64("component", F.lit(epoch)), "component")
            if epoch
            else F.col("component")
        )
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        candidates = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("component")
        )
        steps.append(
            stage_table(
                candidates.groupBy("node").agg(
                    F.min_by("component", rank).alias("component")
                )
            )
        )
        merged = relabel(relabel(edges, "a", steps[-1]), "b", steps[-1]).filter(
            F.col("a") != F.col("b")
        )
        edges = stage_table(
            merged.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    components = steps.pop()
    for step in reversed(steps):
        components = stage_table(relabel(step, "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components. An isolated node is its own component."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_renamed")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_renamed", column))
        .drop("_renamed")
    )
