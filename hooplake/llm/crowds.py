"""Exact search for similarity edges missed in dense regions of the LSH forest.

Neighbour and hub comparisons merge most of a dense region into one connected component. A missing edge
connects two components, so one endpoint is an outlier (the `stray` column): a document outside the
largest component in its bucket (the `cell` column). Similar sets must also share one of their rarest
shingles, so prefix filtering prunes most outliers in linear time. The rest are compared with every
document that shares such a shingle, in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.llm.arrays import counts_to_bounds, segment_sums
from hooplake.llm.corpus import join_documents, materialize
from hooplake.llm.shingles import meets_jaccard_threshold
from hooplake.operators.skew import HotKeys

# Target number of shingles on each side of a tile. Each document counts as at least 1% of this.
TILE_SHINGLES = 100_000


def hidden_links(
    assignments_df: DataFrame,
    shingle_sets_df: DataFrame,
    components_df: DataFrame,
    threshold: Fraction,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame | None:
    """Return enough edges (`doc_id`, `other`) to merge all components linked within a dense region, or None."""
    roots_df = components_df.withColumnRenamed("node", "doc_id")
    members_df = assignments_df.filter("depth > 0").join(roots_df, "doc_id", "left")
    members_df = members_df.selectExpr(
        "region AS cell", "doc_id", "n_shingles", "coalesce(root, doc_id) AS component"
    )
    regions_df = _find_multi_component_cells(members_df)
    if regions_df.isEmpty():
        return None
    region_docs_df = materialize(
        _join_cells(members_df, regions_df, "left_semi").drop("cell").distinct(),
        "involved",
    )
    shingle_sets_df = materialize(
        join_documents(shingle_sets_df, region_docs_df), "crowd-sets"
    )
    prefixes_df = materialize(
        _get_prefix_shingles(shingle_sets_df, threshold), "prefixes"
    )
    can_meet_threshold = meets_jaccard_threshold(
        F.col("rest"), F.col("n_shingles"), F.col("smallest"), threshold
    )
    candidates_df = materialize(
        _join_cells(prefixes_df, _find_multi_component_cells(prefixes_df)).filter(
            can_meet_threshold
        ),
        "hopeful",
    )
    outliers_df = candidates_df.filter("component != main")
    if outliers_df.isEmpty():
        return None
    edges_df = materialize(
        _compare_in_tiles(
            outliers_df, candidates_df, shingle_sets_df, threshold, tile_shingles
        ),
        "hidden-links",
    )
    return None if edges_df.isEmpty() else edges_df


def _join_cells(
    members_df: DataFrame, cells_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return HotKeys(cells_df, ["cell"], "size").join(members_df, cells_df, "doc_id", how)


def _find_multi_component_cells(members_df: DataFrame) -> DataFrame:
    """Return each multi-component `cell` with its `size`, largest component (`main`) and `smallest` set size."""
    component_stats_df = members_df.groupBy("cell", "component").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    cells_df = component_stats_df.groupBy("cell").agg(
        F.count("*").alias("components"),
        F.sum("n").alias("size"),
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.min("smallest").alias("smallest"),
    )
    return materialize(
        cells_df.filter("components > 1").drop("components"), "contested"
    )


def _get_prefix_shingles(shingle_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's prefix shingles as `cell`: those that could be the rarest it shares with a match.

    `rest` counts the document's shingles from that one onward, rarest first, and is an upper bound on the overlap.
    """
    shingles_df = shingle_sets_df.select(
        "doc_id", "component", "n_shingles", F.explode("shingles").alias("cell")
    )
    counts_df = materialize(
        shingles_df.groupBy("cell").agg(F.count("*").alias("size")).filter("size > 1"),
        "shingle-counts",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("size"), "cell")
    ranked_df = _join_cells(shingles_df, counts_df).withColumn(
        "rest", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked_df.filter(
        meets_jaccard_threshold(
            F.col("rest"), F.col("n_shingles"), F.col("rest"), threshold
        )
    ).drop("size")


def _compare_in_tiles(
    outliers_df: DataFrame,
    members_df: DataFrame,
    shingle_sets_df: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Group outliers into blocks by their largest cell, then compare each block with all its cells' members in tiles."""
    doc_columns = ["doc_id", "component", "n_shingles"]
    weight = F.greatest(F.col("n_shingles"), F.lit(tile_shingles // 100))
    n_partitions = F.ceil(F.sum(weight) / tile_shingles).alias("parts")

    def assign_partition(seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("parts")).alias("part")

    largest_cells_df = outliers_df.groupBy(*doc_columns).agg(
        F.max_by("cell", F.struct("size", "cell")).alias("home")
    )
    largest_cells_df = largest_cells_df.join(
        materialize(largest_cells_df.groupBy("home").agg(n_partitions), "stray-homes"),
        "home",
    )
    blocks_df = materialize(
        largest_cells_df.select(
            *doc_columns, F.xxhash64("home", assign_partition(0)).alias("block")
        ),
        "stray-blocks",
    )
    block_cells_df = (
        outliers_df.select("doc_id", "cell")
        .join(blocks_df, "doc_id")
        .select("block", "cell")
        .distinct()
    )
    candidates_df = materialize(
        members_df.join(block_cells_df, "cell")
        .select(*doc_columns, "block")
        .distinct(),
        "rivals",
    )
    partition_counts_df = materialize(
        candidates_df.groupBy("block").agg(n_partitions), "tiles"
    )
    tile_members_df = candidates_df.join(partition_counts_df, "block").select(
        *doc_columns, "block", assign_partition(1), F.lit(False).alias("stray")
    )
    all_partitions = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tile_members_df = tile_members_df.union(
        blocks_df.join(partition_counts_df, "block").select(
            *doc_columns, "block", all_partitions, F.lit(True)
        )
    )
    tiles = tile_members_df.join(
        shingle_sets_df.select("doc_id", "shingles"), "doc_id"
    ).groupBy("block", "part")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "doc_id bigint, other bigint"
    ).distinct()


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the similarity edges from the tile's outliers, as component pairs."""
    set_sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    encoded = pc.dictionary_encode(tile["shingles"].combine_chunks().flatten())
    bounds = counts_to_bounds(set_sizes)
    shingle_ids = encoded.indices.to_numpy()
    edges = [np.zeros((0, 2), np.int64)]
    for outlier_idx in np.flatnonzero(tile["stray"].to_numpy()):
        has_shingle = np.zeros(len(encoded.dictionary), bool)
        has_shingle[shingle_ids[bounds[outlier_idx] : bounds[outlier_idx + 1]]] = True
        is_similar = meets_jaccard_threshold(
            segment_sums(has_shingle.take(shingle_ids), bounds),
            set_sizes,
            set_sizes[outlier_idx],
            threshold,
        )
        matched_components = np.setdiff1d(
            components[is_similar], components[outlier_idx]
        )
        edges.append(
            np.column_stack(
                [
                    np.full(len(matched_components), components[outlier_idx]),
                    matched_components,
                ]
            )
        )
        components[np.isin(components, matched_components)] = components[outlier_idx]
    src, dst = np.concatenate(edges).T
    return pa.table({"doc_id": src, "other": dst})
