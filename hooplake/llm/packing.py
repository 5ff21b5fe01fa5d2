"""Sequence packing with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

Let `gap_counts[g]` be the number of open sequences with `g` tokens of remaining capacity. Each piece
is assigned to the sequence that minimizes the sum of the squared counts. This keeps gaps of all sizes
available, so later pieces tend to fill a sequence exactly. All pieces are known up front, so they are
packed longest first, and a new sequence is opened only when a piece fits in no existing one.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.corpus import materialize

# Pieces are hash-partitioned into groups (the `lane` column) of about this size, which are packed
# independently. Each group fills thousands of sequences and wastes about one.
PIECES_PER_GROUP = 16_384
# The upper bits of a sequence ID store the group ID, shifted left by this amount.
_GROUP_ID_SHIFT = 32

_PLACEMENT_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int, lane_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing each sequence contiguously from 0.

    `pieces` must have one row per (`doc_id`, `piece`), as returned by `tokenize_pieces`, with a `length`
    from 1 to `capacity`; any other length fails the job. Ties go to the tightest fit and equal-length
    pieces are ordered by ID, so the result does not depend on partitioning. Existing `sequence_id` and
    `offset` columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(-(-pieces.count() // lane_pieces), 1)
    group_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups)).alias("lane")
    partitioned = pieces.select("doc_id", "piece", "length", group_id).repartition(
        num_groups, "lane"
    )
    placements = partitioned.groupBy("lane").applyInArrow(
        lambda group: _pack_group(group, capacity), _PLACEMENT_SCHEMA
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' `doc_ids`, `lengths` and concatenated `ids`, in offset order."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def pack_sum_of_squares(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack pieces in the given order and return the (sequence index, offset) of each."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    placements, num_sequences = [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            cost_deltas = (
                np.where(residual_gaps > 0, 2 * gap_counts[residual_gaps] + 1, 0)
                - 2 * gap_counts[residual_gaps + length]
            )
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            sequence_index = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_index = num_sequences
            num_sequences = num_sequences + 1
        placements.append((sequence_index, capacity - gap))
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_index)
            gap_counts[gap - length] += 1
    return placements


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sequence_indices, offsets = np.array(
        pack_sum_of_squares(group["length"].to_pylist(), capacity), np.int64
    ).T
    sequence_ids = sequence_indices + (group["lane"][0].as_py() << _GROUP_ID_SHIFT)
    return pa.table(
        {
            "doc_id": group["doc_id"],
            "piece": group["piece"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
