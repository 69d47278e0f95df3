"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
increases, and each step roughly halves the length of a chain. Neighbours are aggregated rather than
collected into adjacency lists, so high-degree nodes are handled safely.
"""

from pyspark.sql import DataFrame

from stayledger.functions.sql import aliased_columns
from stayledger.operators.joins import join_materialized
from stayledger.sinks.scratch import stage


def connected_components(input_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` of an edge list with its ``root``, the smallest node in its component."""
    oriented_df = input_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges_df = stage(oriented_df.where("node != root").distinct())
    while not _has_converged(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = join_materialized(
        edges_df,
        _get_min_neighbours(edges_df).toDF("root", "lowest"),
        ["root"],
        "left",
        spread_by="node",
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = join_materialized(
        edges_df, _get_min_neighbours(edges_df), ["node"], spread_by="root"
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return stage(edges_df.groupBy("node").agg(*aliased_columns(lowest="min(root)")))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*aliased_columns(unsettled="any(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )
