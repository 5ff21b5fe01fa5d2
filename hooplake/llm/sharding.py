"""Size-balanced corpus sharding by minimax contiguous partitioning.

Identical texts form a group that is never split. Groups are sorted by SHA-256 digest, which also acts
as a deterministic shuffle. A binary search finds the smallest capacity at which a greedy pass over the
sorted groups needs at most the requested number of shards, and that pass sets the shard boundaries.

The search runs on a histogram of the groups, with one bucket per digest prefix holding its total size.
It assumes a multi-group bucket can be split anywhere, which gives a lower bound on the capacity.
Buckets that contain a split point are refined until all split points fall between groups, at which point
the capacity is the true minimum. The histogram grows with the shard count and the log of the corpus size.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.llm.corpus import deduplicate_by_id, materialize, text_or_empty

DIGEST_DIGITS = 64
DIGITS_PER_STEP = 2
# A bucket with at most this many groups is refined into individual groups in one step.
LEAF_GROUPS = 2048
# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_PARTITION_ID_SHIFT = 33


class PrefixRange(NamedTuple):
    """A histogram bucket covering the groups whose digests start with `prefix`."""

    prefix: str
    size: int
    groups: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    row_overhead: int = 0,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """Return each `doc_id` with its `size`, `shard` and `slot` (row number within the shard), both zero-based.

    `size` is the text's UTF-8 byte length plus `row_overhead`, with a minimum of 1. `carry` maps extra
    output column names to expressions over `text`, such as the text itself. The maximum shard size is
    minimized for the digest order. A group that exceeds the capacity gets its own shard without raising
    the capacity of the others. Shards are empty only if there are fewer groups than shards. Identical
    texts, including null and empty ones, get consecutive slots ordered by `doc_id`. See the package
    docstring for the handling of null and duplicate IDs, extra columns and empty input.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    carry = carry or {}
    size = F.greatest(
        F.octet_length(text_or_empty()).cast("bigint") + row_overhead, F.lit(1)
    )
    columns = {"digest": F.sha2(text_or_empty(), 256), "size": size, **carry}
    rows = deduplicate_by_id(docs, "text").select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )
    rows = materialize(rows, "shard-rows")
    sharded = rows.withColumn(
        "shard", _bisect_right(F.col("digest"), _find_shard_boundaries(rows, shards))
    )
    return _with_slots(sharded).select("doc_id", "size", *carry, "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, shards: int, row_overhead: int = 0
) -> None:
    """Write `doc_id`, `text` and `slot` as Parquet, partitioned by shard. `path` must not already exist."""
    sharded = assign_shards(docs, shards, row_overhead, {"text": F.col("text")})
    sharded.drop("size").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_minimax_cuts(histogram: list[PrefixRange], shards: int) -> list[int]:
    """Return the starting byte offset of each shard after the first, using the smallest feasible capacity."""
    bucket_bounds = [0, *accumulate(bucket.size for bucket in histogram)]

    def partition_greedily(capacity: int) -> list[int]:
        shard_bounds = [0]
        while len(shard_bounds) <= shards and shard_bounds[-1] < bucket_bounds[-1]:
            end = min(shard_bounds[-1] + capacity, bucket_bounds[-1])
            index = bisect_right(bucket_bounds, end) - 1
            if end > bucket_bounds[index] and histogram[index].groups == 1:
                end = (
                    bucket_bounds[index]
                    if bucket_bounds[index] > shard_bounds[-1]
                    else bucket_bounds[index + 1]
                )
            shard_bounds.append(end)
        return shard_bounds

    capacities = range(1, bucket_bounds[-1] + 1)
    shard_bounds = partition_greedily(
        1
        + bisect_left(
            capacities,
            True,
            key=lambda capacity: partition_greedily(capacity)[-1] == bucket_bounds[-1],
        )
    )
    while len(shard_bounds) <= shards and (
        cut := _bisect_largest_shard(histogram, bucket_bounds, shard_bounds)
    ):
        shard_bounds = sorted([*shard_bounds, cut])
    return shard_bounds[1:-1]


def _bisect_largest_shard(
    histogram: list[PrefixRange], bucket_bounds: list[int], shard_bounds: list[int]
) -> int | None:
    """Return a split point near the middle of the largest splittable shard, if any, to fill an unused shard."""
    for start, end in sorted(
        pairwise(shard_bounds), key=lambda shard: shard[0] - shard[1]
    ):
        middle = (start + end) // 2
        index = bisect_right(bucket_bounds, middle) - 1
        candidates = (
            [middle]
            if histogram[index].groups > 1
            else bucket_bounds[index : index + 2]
        )
        if valid_cuts := [cut for cut in candidates if start < cut < end]:
            return min(valid_cuts, key=lambda cut: abs(cut - middle))
    return None


def _find_shard_boundaries(rows: DataFrame, shards: int) -> list[str]:
    """Return the starting digest prefix of each shard after the first."""
    groups = materialize(
        rows.groupBy("digest").agg(F.sum("size").alias("size")), "shard-groups"
    )
    histogram = _collect_prefix_ranges(groups, F.lit(DIGITS_PER_STEP))
    while True:
        bucket_bounds = [0, *accumulate(bucket.size for bucket in histogram)]
        bucket_index_by_cut = {
            cut: bisect_right(bucket_bounds, cut) - 1
            for cut in find_minimax_cuts(histogram, shards)
        }
        buckets_to_refine = {
            histogram[index]
            for cut, index in bucket_index_by_cut.items()
            if cut > bucket_bounds[index]
        }
        if not buckets_to_refine:
            return [histogram[index].prefix for index in bucket_index_by_cut.values()]
        histogram = sorted(
            {
                *histogram,
                *_collect_prefix_ranges(
                    groups, _refined_prefix_length(buckets_to_refine)
                ),
            }
            - buckets_to_refine
        )


def _refined_prefix_length(buckets: set[PrefixRange]) -> Column:
    """Build an expression giving the next prefix length for groups in `buckets`, and null for all other groups."""
    prefixes: dict[tuple[int, int], list[str]] = {}
    for prefix, _, num_groups in buckets:
        next_length = (
            DIGEST_DIGITS
            if num_groups <= LEAF_GROUPS
            else len(prefix) + DIGITS_PER_STEP
        )
        prefixes.setdefault((len(prefix), next_length), []).append(prefix)
    return F.coalesce(
        *(
            F.when(F.substring("digest", 1, length).isin(values), next_length)
            for (length, next_length), values in prefixes.items()
        )
    )


def _collect_prefix_ranges(
    groups: DataFrame, prefix_length: Column
) -> list[PrefixRange]:
    prefixed = groups.select(
        F.substring("digest", 1, prefix_length).alias("prefix"), "size"
    ).filter("prefix IS NOT NULL")
    return sorted(
        PrefixRange(*row)
        for row in prefixed.groupBy("prefix").agg(F.sum("size"), F.count("*")).collect()
    )


def _bisect_right(value: Column, bounds: list[str], base_index: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `bounds` less than or equal to `value`."""
    if not bounds:
        return F.lit(base_index)
    middle = len(bounds) // 2
    left_branch = F.when(
        value < bounds[middle], _bisect_right(value, bounds[:middle], base_index)
    )
    return left_branch.otherwise(
        _bisect_right(value, bounds[middle + 1 :], base_index + middle + 1)
    )


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard. Range partitioning keeps the sort parallel regardless of shard or group size."""
    sorted_rows = sharded.repartitionByRange("digest", "doc_id").sortWithinPartitions(
        "digest", "doc_id"
    )
    rows = materialize(
        sorted_rows.withColumn("serial", F.monotonically_increasing_id()).drop(
            "digest"
        ),
        "shard-order",
    )
    rows = rows.withColumn("part", F.shiftright("serial", _PARTITION_ID_SHIFT))
    running_count = F.sum("n").over(Window.partitionBy("shard").orderBy("part"))
    # Shards and partitions are ranges of the same sort order, so this has fewer than (shards + partitions) rows.
    slot_offsets = (
        rows.groupBy("shard", "part")
        .agg(F.count("*").alias("n"), F.min("serial").alias("first"))
        .select(
            "shard",
            "part",
            (running_count - F.col("n") - F.col("first")).alias("shift"),
        )
    )
    return rows.join(F.broadcast(slot_offsets), ["shard", "part"]).withColumn(
        "slot", F.expr("serial + shift")
    )
