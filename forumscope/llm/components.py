"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.operators.keyed import lookup
from forumscope.sources.scratch import materialize


def with_root(df: DataFrame, roots: DataFrame, node_col: str, name: str) -> DataFrame:
    """Set column ``name`` to the root of ``node_col``. Nodes not in ``roots`` map to themselves."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    return (
        lookup(df, root_lookup, [node_col])
        .withColumn(name, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every node points to its root."""
    while True:
        forest = with_root(
            forest.withColumn("parent", F.col("root")), forest, "parent", "root"
        )
        forest = materialize(forest, "roots")
        converged = forest.filter(F.col("parent") != F.col("root")).count() == 0
        forest = forest.select("node", "root")
        if converged:
            return forest


def find_connected_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in the materialized ``edges`` (a, b).

    The root is the smallest node in the component. Pass existing ``roots`` to update them
    incrementally with new edges. Each iteration attaches every root to its smallest neighbour,
    which converges in a logarithmic number of iterations.
    """
    while True:
        if roots is not None:
            edges = with_root(with_root(edges, roots, "a", "a"), roots, "b", "b")
            edges = materialize(edges.filter(F.col("a") != F.col("b")), "open-links")
            if edges.count() == 0:
                return roots
        parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        parents = parents.filter(F.col("node") != F.col("root"))
        roots = _compress_paths(
            parents if roots is None else roots.unionByName(parents)
        )
