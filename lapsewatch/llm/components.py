"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration links every node to its smallest neighbour, flattens the resulting trees by pointer jumping, and
    contracts each tree to its root. Two iterations at least halve the number of nodes that still have edges.
    Neighbours are only combined through partial aggregation, so node degree can be arbitrarily high.
    """
    edges = _canonicalize_edges(edges)
    roots = edges.selectExpr("a AS node", "b AS root").limit(0)
    while not edges.isEmpty():
        min_neighbours = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        roots = _compress_paths(roots.unionByName(min_neighbours))
        edges = _canonicalize_edges(
            map_to_roots(map_to_roots(edges, roots, "a"), roots, "b")
        )
    return roots


def map_to_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with its root. Nodes missing from ``roots`` are left unchanged."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_root", node_col))
        .select(*df.columns)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    return store(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct(),
        "edges",
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents = store(parents, "parents")
    while True:
        grandparents = store(
            map_to_roots(parents.withColumn("before", F.col("root")), parents, "root"),
            "parents",
        )
        parents = grandparents.drop("before")
        if grandparents.filter("root != before").isEmpty():
            return parents
