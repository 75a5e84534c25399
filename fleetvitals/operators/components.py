"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows logarithmically with the longest path, and the edge count never increases. A node's
neighbours are only ever aggregated to their minimum, so the edges of a high-degree node are not collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack, when

from fleetvitals.runtime import join_lookup, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``parent``. The roots themselves have no output row.
    """
    # Materialize each iteration to truncate the lineage and give Spark accurate size statistics for the edges.
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, _find_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias("node", "is_child")
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("is_child").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter((col("parents") > 0) & (col("edges") > 1)).isEmpty()
