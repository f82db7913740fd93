"""Connected components using alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from turnout.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Input rows are edges between `a` and `b`. The number of iterations is logarithmic in the length
    of the longest path. Neighbours are aggregated to their minimum rather than collected, so node
    degree is not limited.
    """
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_merge_roots(_compress_paths(edges_df)))
    return edges_df


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    parents_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(parents_df, "root", "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _merge_roots(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root and attach its other roots to that root."""
    joined_df = edges_df.join(_min_root_per_node(edges_df), "node")
    merged_df = joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return merged_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has at most one root and no root has a parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, false, root, true) AS (id, is_root)"
    )
    role_counts_df = endpoints_df.groupBy("id").agg(
        expr("count_if(NOT is_root) + int(any(is_root)) AS roles")
    )
    return role_counts_df.filter("roles > 1").isEmpty()
