"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The iteration count grows with the logarithm of a component's size rather than with its diameter. Each
step is a min aggregation and a salted join, so a node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.skew import HotKeys
from hooplake.workspace import IterationState


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its component. Roots themselves get no row."""
    state = IterationState(edges.sparkSession, "components")
    current_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS other",
    )
    while True:
        current_edges = state.advance(current_edges.filter("node != other").distinct())
        if _is_star_forest(current_edges):
            return current_edges.withColumnRenamed("other", "root")
        hot_keys = HotKeys.sampled(_symmetrize_edges(current_edges), ["node"])
        current_edges = _small_star(_large_star(current_edges, hot_keys), hot_keys)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(other)) AS smallest")
    )
    return hot_keys.join(edges, min_neighbours, spread_by="other")


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "smallest AS other")


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges, hot_keys).selectExpr(
        "explode(array(node, other)) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND min(other) < node AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
