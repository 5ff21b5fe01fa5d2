"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree built on a bounded sample partitions the space into cells with similar candidate counts.
Each query point first searches its own cell, which gives an upper bound on the search radius, and
then searches the other cells within that radius. Spark shuffles by cell; within each task the same
two steps run on a finer tree.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.operators.ranking import top_n_per_group
from hooplake.operators.skew import get_max_group_rows
from hooplake.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_PER_CELL = 16
MAX_CELLS = 50_000
BLOCK_ROWS = 128


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest candidates per query by Euclidean distance, breaking ties by smallest id.

    Both inputs have a unique string `id` and a `profile` array of doubles. The result has `id`,
    `place`, `candidate_id` and `distance`.
    """
    spark = queries.sparkSession
    # Among candidates with identical profiles, only the k smallest ids can appear in the result.
    candidates = materialize(
        top_n_per_group(candidates, ["profile"], [F.asc("id")], k).drop("place")
    )
    n_candidates = candidates.count()
    n_cells = min(
        max(
            spark.sparkContext.defaultParallelism,
            n_candidates // get_max_group_rows(spark),
        ),
        MAX_CELLS,
    )
    fraction = min(1.0, SAMPLE_PER_CELL * n_cells / max(n_candidates, 1))
    sample = (
        candidates.sample(fraction, seed=0)
        .select("profile")
        .toArrow()["profile"]
        .to_pylist()
    )
    tree = KDTree(np.array(sample, ndmin=2), max(SAMPLE_PER_CELL // 2, k))

    @F.pandas_udf("int")
    def assign_cell(profiles: pd.Series) -> pd.Series:
        return pd.Series(tree.own_cells(np.stack(profiles)))

    @F.pandas_udf("array<int>")
    def find_nearby_cells(profiles: pd.Series, radius: pd.Series) -> pd.Series:
        query_idx, cells = tree.other_cells(np.stack(profiles), radius.to_numpy())
        order = np.argsort(query_idx)
        return pd.Series(
            np.split(
                cells[order],
                np.searchsorted(query_idx[order], np.arange(1, len(profiles))),
            )
        )

    indexed_candidates = materialize(
        candidates.withColumn("cell", assign_cell("profile"))
    )
    local_matches = materialize(
        _search_cells(
            queries.withColumn("cell", assign_cell("profile")), indexed_candidates, k
        )
    )
    radii = local_matches.groupBy("id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("reach")
    )
    probes = queries.join(radii, "id", "left").select(
        "id",
        "profile",
        F.explode(
            find_nearby_cells("profile", F.coalesce("reach", F.lit(math.inf)))
        ).alias("cell"),
    )
    matches = local_matches.union(_search_cells(probes, indexed_candidates, k))
    top_k = top_n_per_group(
        matches, ["id"], [F.asc("distance"), F.asc("candidate_id")], k
    )
    return top_k.select("id", "place", "candidate_id", "distance")


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find the k nearest candidates per query and cell, salting cells with many queries across tasks."""
    queries = materialize(queries)
    limit = get_max_group_rows(queries.sparkSession)
    shard_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / limit).alias("shards")
    )
    salted_queries = join_groups(queries, shard_counts, ["cell"]).selectExpr(
        "cell", "pmod(xxhash64(id), shards) AS shard", "id", "profile"
    )
    replicated_candidates = join_groups(candidates, shard_counts, ["cell"]).selectExpr(
        "cell",
        "explode(sequence(0, shards - 1)) AS shard",
        "id AS candidate_id",
        "profile AS offered",
    )
    cogrouped = salted_queries.groupBy("cell", "shard").cogroup(
        replicated_candidates.groupBy("cell", "shard")
    )
    return cogrouped.applyInPandas(
        lambda queries_pdf, candidates_pdf: _search_cell(
            queries_pdf, candidates_pdf, k
        ),
        "id string, candidate_id string, distance double",
    )


def _search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("candidate_id")
    query_points = np.stack(queries["profile"])
    candidate_points = np.stack(candidates["offered"])
    tree = KDTree(candidate_points, max(BLOCK_ROWS, k))
    blocks = dict(_group_indices_by_label(tree.own_cells(candidate_points)))
    distances = np.full((len(query_points), k), np.inf)
    neighbour_idx = np.zeros((len(query_points), k), dtype=int)

    def update_top_k(rows: np.ndarray, block: np.ndarray) -> None:
        for batch in np.array_split(
            rows, math.ceil(len(rows) * len(block) / 1_000_000)
        ):
            block_distances = np.linalg.norm(
                query_points[batch, None] - candidate_points[block], axis=2
            )
            merged_distances = np.hstack([distances[batch], block_distances])
            merged_idx = np.hstack(
                [neighbour_idx[batch], np.broadcast_to(block, block_distances.shape)]
            )
            top_k = np.lexsort((merged_idx, merged_distances))[:, :k]
            distances[batch] = np.take_along_axis(merged_distances, top_k, axis=1)
            neighbour_idx[batch] = np.take_along_axis(merged_idx, top_k, axis=1)

    for cell, rows in _group_indices_by_label(tree.own_cells(query_points)):
        update_top_k(rows, blocks[cell])
    query_idx, nearby_cells = tree.other_cells(query_points, distances[:, -1])
    for cell, probe_idx in _group_indices_by_label(nearby_cells):
        update_top_k(query_idx[probe_idx], blocks[cell])

    row, rank = np.nonzero(np.isfinite(distances))
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy()[row],
            "candidate_id": candidates["candidate_id"].to_numpy()[
                neighbour_idx[row, rank]
            ],
            "distance": distances[row, rank],
        }
    )


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


class KDTree:
    """A k-d tree whose leaves (cells) cover the entire space and hold at least `min_points` points each."""

    def __init__(self, points: np.ndarray, min_points: int):
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(points, -unbounded, unbounded)]
        splits = []
        for node_points, low, high in nodes:
            axis, threshold = self._choose_cut(node_points, min_points)
            splits.append((axis, threshold, len(nodes)))
            if axis >= 0:
                axis_mask = np.arange(len(low)) == axis
                left_mask = node_points[:, axis] < threshold
                nodes.append(
                    (node_points[left_mask], low, np.where(axis_mask, threshold, high))
                )
                nodes.append(
                    (node_points[~left_mask], np.where(axis_mask, threshold, low), high)
                )
        self._axis, self._cut, self._left = map(np.array, zip(*splits))
        self._low = np.array([low for _, low, _ in nodes])
        self._high = np.array([high for _, _, high in nodes])

    @staticmethod
    def _choose_cut(points: np.ndarray, min_points: int) -> tuple[int, float]:
        """Return the most balanced split on the highest-variance axis that ties allow, or axis -1 if none."""
        n = len(points)
        for axis in np.argsort(-points.std(axis=0)) if n >= 2 * min_points else ():
            values, n_below = np.unique(np.sort(points[:, axis]), return_index=True)
            median_idx = np.abs(2 * n_below - n).argmin()
            if min_points <= n_below[median_idx] <= n - min_points:
                return axis, values[median_idx]
        return -1, 0.0

    def own_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        node = np.zeros(len(points), dtype=np.int32)
        while (active := np.flatnonzero(self._axis[node] >= 0)).size:
            parent = node[active]
            node[active] = self._left[parent] + (
                points[active, self._axis[parent]] >= self._cut[parent]
            )
        return node

    def other_cells(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with every cell within its `radius`, except its own."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        while (internal := self._axis[node] >= 0).any():
            active = np.tile(point_idx[internal], 2)
            child = np.concatenate(
                [self._left[node[internal]], self._left[node[internal]] + 1]
            )
            closest = np.clip(points[active], self._low[child], self._high[child])
            in_range = (
                np.linalg.norm(points[active] - closest, axis=1) <= radius[active]
            )
            point_idx = np.concatenate([point_idx[~internal], active[in_range]])
            node = np.concatenate([node[~internal], child[in_range]])
        is_other_cell = node != self.own_cells(points)[point_idx]
        return point_idx[is_other_cell], node[is_other_cell].astype(np.int32)
