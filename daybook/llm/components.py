"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from daybook.operators.skew import aggregate_for_join
from daybook.tasks import register_module_by_value
from daybook.workspace import IterationCheckpoint

register_module_by_value(__name__)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component.

    ``pairs`` holds undirected edges in columns ``a`` and ``b``. The number of iterations is
    logarithmic in the longest path. Neighbours are aggregated with a minimum, never collected into
    a list, and each iteration is checkpointed to shared storage.
    """
    edges = pairs.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    checkpoint = IterationCheckpoint()
    while True:
        edges = checkpoint.stage(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _large_star(_small_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(edges, ["node"], F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent, if it has one."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(min_grandparents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
    unresolved = bool_or("is_child") & (count("*") > 1)
    return (
        nodes.groupBy("node").agg(unresolved.alias("tangled")).filter("tangled").count()
        == 0
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges into a local union-find in place, keeping each set's smallest node as root."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
