"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step only needs the smallest
neighbour of a node, so no task holds a full adjacency list in memory, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.groups import with_group_aggregates
from loantide.llm.lineage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest id in its component.

    ``edges`` has two id columns, in either order. Duplicates, self-loops and edges with a null endpoint are ignored.
    Every intermediate step and the result are saved in ``scratch``.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = scratch.save(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
    return edges


def with_root(df: DataFrame, roots: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add the component root of ``id_col``, which may be the id itself, as ``out_col``. Null ids bypass the join."""
    roots = roots.select(F.col("node").alias(id_col), F.col("root").alias(out_col))
    joined = (
        df.filter(F.isnotnull(id_col))
        .join(roots, id_col, "left")
        .withColumn(out_col, F.coalesce(out_col, id_col))
    )
    return joined.unionByName(df.filter(F.isnull(id_col)), allowMissingColumns=True)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["centre"],
        "neighbour",
        {"smallest": F.min("neighbour")},
    )
    return with_min.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(
        edges, ["node"], "root", {"smallest": F.min("root")}
    )
    return with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter("smallest < centre AND degree > 1").isEmpty()
