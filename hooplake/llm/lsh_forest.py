"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented by sorting.

Each tree builds a label from its own sequence of MinHash values and sorts the documents by it. The
first `ROOT_DEPTH` values identify a *region* (an LSH bucket). A region with at most `LEAF_SIZE`
documents is a leaf. An *oversized* region is split on further values until every part is a leaf.
A document's candidates are its neighbours in sort order: the documents in its leaf, plus the adjacent
one on either side, which shares the longest prefix with it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    counts_to_bounds,
    to_list_array,
    mix64,
    segment_sums,
    slice_batches,
    hash_windows,
)
from hooplake.llm.corpus import materialize
from hooplake.llm.shingles import shingle_sets
from hooplake.operators.skew import HotKeys

ROOT_DEPTH = 5
# Number of label values below the root. One byte of each is packed into a single integer.
TAIL_DEPTH = 8
LEAF_SIZE = 8

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, regions array<bigint>, tails array<bigint>"
_PLACEMENT_SCHEMA = "doc_id bigint, n_shingles bigint, region bigint, depth int, neighbours array<bigint>"


def required_tree_count(threshold: float, miss_rate: float) -> int:
    """Return the tree count needed so a pair at `threshold` shares no region with probability at most `miss_rate`."""
    tree_miss_rate = 1 - threshold**ROOT_DEPTH
    return max(
        (
            math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 0
        ),
        3,
    )


def sketches(docs: DataFrame, width: int, trees: int) -> DataFrame:
    """Compute each document's `n_shingles`, 128-bit shingle set hash (`set_key`) and label in every tree."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_compute_sketches, width=width, trees=trees), _SKETCH_SCHEMA
    )


def places(doc_sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared region, with its `neighbours` and its leaf's `depth` in the region.

    The depth is 0 if and only if the region is not oversized. Oversized regions are range-partitioned
    so that they are sorted across many tasks.
    """
    labels = F.inline(
        F.arrays_zip(F.col("regions").alias("region"), F.col("tails").alias("tail"))
    )
    entries = doc_sketches.select("doc_id", "n_shingles", labels)
    region_sizes = materialize(
        entries.groupBy("region").agg(F.count("*").alias("size")).filter("size > 1"),
        "regions",
    )
    shared_entries = materialize(
        HotKeys(region_sizes, ["region"], "size").join(entries, region_sizes, "doc_id"),
        "forest",
    )
    split_keys = [
        F.when(F.col("size") > LEAF_SIZE, F.col(name)) for name in ("tail", "doc_id")
    ]
    sorted_entries = shared_entries.repartitionByRange(
        "region", *split_keys
    ).sortWithinPartitions("region", "tail", "doc_id")
    return materialize(
        sorted_entries.mapInArrow(_scan_sorted_partition, _PLACEMENT_SCHEMA), "places"
    )


def generate_candidate_pairs(placements: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return a linear number of candidate pairs (`doc_id`, `other`), along with the hot keys of `other`.

    A document in oversized regions is paired with its neighbours in the tree where its leaf is deepest,
    and with each region's *hub*: the member with the greatest total depth over all trees, which makes
    it the most representative.
    """
    leaf_pairs = placements.filter("depth = 0").select(
        "doc_id", F.explode("neighbours").alias("other")
    )
    oversized_region_docs = (
        placements.filter("depth > 0")
        .groupBy("doc_id")
        .agg(
            F.sum("depth").alias("total_depth"),
            F.max_by("neighbours", F.struct("depth", "region")).alias("neighbours"),
            F.collect_list("region").alias("regions"),
        )
    )
    oversized_region_docs = materialize(oversized_region_docs, "crowd")
    memberships = oversized_region_docs.select(
        "doc_id", "total_depth", F.explode("regions").alias("region")
    )
    hub = F.max_by("doc_id", F.struct("total_depth", "doc_id")).alias("other")
    hubs = materialize(
        memberships.groupBy("region").agg(hub, F.count("*").alias("size")), "hubs"
    )
    neighbour_pairs = leaf_pairs.union(
        oversized_region_docs.select("doc_id", F.explode("neighbours"))
    )
    neighbour_pairs = neighbour_pairs.selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
    )
    hub_pairs = (
        HotKeys(hubs, ["region"], "size")
        .join(memberships, hubs, "doc_id")
        .select("doc_id", "other")
    )
    return neighbour_pairs.union(
        hub_pairs.filter("doc_id != other")
    ).distinct(), HotKeys(hubs, ["other"], "size")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, trees: int
) -> Iterator[pa.RecordBatch]:
    multipliers = mix64(np.arange(1, trees * ROOT_DEPTH + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    # Below its root, each tree reuses the next trees' MinHash values. The first is the most significant byte.
    tail_indices = (
        ROOT_DEPTH * np.arange(1, trees + 1)[:, None] + np.arange(TAIL_DEPTH)[::-1]
    ) % len(multipliers)
    for batch in slice_batches(batches):
        hashes, bounds = shingle_sets(batch["text"], width)
        sizes = np.diff(bounds)
        values, starts = (hashes >> np.uint64(32)).astype(np.uint32), bounds[:-1][
            sizes > 0
        ]
        signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
        signatures[sizes > 0] = np.transpose(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        signatures = mix64(
            signatures + (np.arange(len(multipliers), dtype=np.uint64) << np.uint64(32))
        )
        regions = hash_windows(signatures.ravel(), ROOT_DEPTH)[::ROOT_DEPTH]
        tails = (
            np.ascontiguousarray(signatures[:, tail_indices], np.uint8)
            .view("<i8")
            .ravel()
        )
        set_keys = np.column_stack(
            [segment_sums(hashes, bounds), segment_sums(mix64(hashes), bounds)]
        )
        doc_bounds = np.arange(len(batch) + 1) * trees
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_key": pa.array([key.tobytes() for key in set_keys], pa.binary()),
                "regions": to_list_array(np.ascontiguousarray(regions), doc_bounds),
                "tails": to_list_array(tails, doc_bounds),
            }
        )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute placements for one sorted partition, buffering `LEAF_SIZE` rows of context around each batch."""
    buffered, emit_start = [], 0
    for batch in batches:
        entries = pa.concat_batches([*buffered, batch])
        emit_end = max(len(entries) - LEAF_SIZE, emit_start)
        yield _find_neighbours(entries)[emit_start:emit_end]
        context_start = max(emit_end - LEAF_SIZE, 0)
        buffered = [entries[context_start:]]
        emit_start = emit_end - context_start
    if buffered:
        yield _find_neighbours(buffered[0])[emit_start:]


def _find_neighbours(entries: pa.RecordBatch) -> pa.RecordBatch:
    ids, regions, tails, sizes = (
        entries[name].to_numpy() for name in ("doc_id", "region", "tail", "size")
    )
    tail_xor = (tails[1:] ^ tails[:-1]).view(np.uint64)
    common_bytes = sum(
        (tail_xor >> np.uint64(8 * byte) == 0).astype(np.int8)
        for byte in range(TAIL_DEPTH)
    )
    prefix_lengths = np.pad(
        np.where(regions[1:] == regions[:-1], common_bytes, -1),
        LEAF_SIZE,
        constant_values=-1,
    )
    # Row i holds the common prefix lengths of adjacent entries, from LEAF_SIZE before entry i to LEAF_SIZE after it.
    windows = sliding_window_view(prefix_lengths, 2 * LEAF_SIZE)
    max_oversized_depths = (
        sliding_window_view(windows, LEAF_SIZE, axis=1).min(axis=2).max(axis=1)
    )
    depths = np.maximum(max_oversized_depths + 1, sizes > LEAF_SIZE)
    left_prefix_lengths = np.minimum.accumulate(windows[:, LEAF_SIZE - 1 :: -1], axis=1)
    right_prefix_lengths = np.minimum.accumulate(windows[:, LEAF_SIZE:], axis=1)
    offsets = np.concatenate(
        [-np.arange(1, LEAF_SIZE + 1), np.arange(1, LEAF_SIZE + 1)]
    )
    is_neighbour = np.hstack([left_prefix_lengths, right_prefix_lengths]) >= np.where(
        abs(offsets) == 1, 0, depths[:, None]
    )
    rows, columns = is_neighbour.nonzero()
    neighbours = to_list_array(
        ids[rows + offsets[columns]], counts_to_bounds(is_neighbour.sum(axis=1))
    )
    passthrough = {name: entries[name] for name in ("doc_id", "n_shingles", "region")}
    return pa.record_batch(
        {**passthrough, "depth": depths.astype(np.int32), "neighbours": neighbours}
    )
