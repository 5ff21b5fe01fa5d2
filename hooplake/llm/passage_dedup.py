"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of `min_bytes` bytes within one document. To find each window's first
occurrence, all identical windows must be co-located in one shard of bounded size:

1. A window's *anchor* is its minimizer, the fixed-length substring with the smallest hash, so identical
   windows have identical anchors. Windows whose anchor is unique in the corpus cannot be duplicates.
2. Each remaining anchor gets a shard key (the `owner` column) that identifies one of the text blocks
   containing it. Consecutive windows with the same key are shuffled together as one *passage*. Identical
   passages are deduplicated to the earliest beforehand, so thousands of copies cost the same as one.
3. Hot keys, which have too many distinct passages, are split: their passages are re-keyed by longer
   anchors and finally broken into single windows, which cannot overload a shard.
4. Each shard builds a suffix array over its passages. Adjacent suffixes with a common prefix of
   `min_bytes` bytes are identical windows, and all but the earliest are duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    counts_to_bounds,
    bounds_to_segment_ids,
    ragged_range,
    find_run_starts,
    slice_batches,
    hash_spans,
    to_text_buffer,
)
from hooplake.llm.corpus import (
    deduplicate_by_id,
    join_documents,
    let,
    materialize,
    text_or_empty,
)
from hooplake.llm.suffix_array import permuted_lcp, build_suffix_array
from hooplake.operators.skew import HotKeys

SHARD_BYTES = 1 << 20
# Maximum windows per text block or passage, and maximum passages per shard key before it is split.
BLOCK_WINDOWS = 4096
MAX_PASSAGES_PER_KEY = 256

_ANCHOR_SCHEMA = "doc_id bigint, start int, end int, anchor bigint, hits int"
_PASSAGE_SCHEMA = "doc_id bigint, start int, end int, owner bigint, text binary"
_RANGE_SCHEMA = "doc_id bigint, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, owner_passages: int = MAX_PASSAGES_PER_KEY
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that has an earlier occurrence.

    Occurrences are ordered by document ID, then start offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. Returns `doc_id`, `n_bytes`, the
    removed `spans` as maximal (`start`, `end`) byte ranges of the UTF-8 text, and the `kept` bytes, which
    may start or end mid-character. Nothing is removed from null, empty or shorter texts. See the package
    docstring for the handling of null and duplicate IDs, extra columns and empty input.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    docs = deduplicate_by_id(docs, "text").select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    )
    passages = materialize(_find_candidate_passages(docs, min_bytes), "passages")
    first_occurrences = _find_first_occurrences(passages, min_bytes, owner_passages)
    removed_spans = materialize(
        _get_spans_to_remove(
            passages.select("doc_id", "start", "end").union(first_occurrences),
            min_bytes,
        ),
        "spans",
    )
    spans = F.coalesce("spans", F.array().cast(removed_spans.schema["spans"].dataType))
    return join_documents(docs, removed_spans, "left").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(_remove_spans(F.col("text"), F.col("spans")))
        .alias("kept"),
    )


def _find_candidate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Group candidate duplicate windows into passages. `start` and `end` bound the windows' start offsets."""
    anchors = materialize(
        docs.mapInArrow(partial(_emit_anchor_rows, width=width), _ANCHOR_SCHEMA),
        "anchors",
    )
    block_hash = F.xxhash64("doc_id", F.expr(f"start div {BLOCK_WINDOWS}"))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("hits").alias("hits"), F.min(block_hash).alias("owner")
    )
    repeated_anchors = materialize(anchor_counts.filter("hits > 1"), "repeated-anchors")
    keyed_anchors = HotKeys(repeated_anchors, ["anchor"], "hits").join(
        anchors, repeated_anchors.drop("hits"), "doc_id"
    )
    ranges = F.sort_array(F.collect_list(F.struct("start", "end", "owner"))).alias(
        "ranges"
    )
    candidate_ranges = materialize(
        keyed_anchors.groupBy("doc_id").agg(ranges), "ranges"
    )
    return join_documents(docs, candidate_ranges).mapInArrow(
        partial(_build_passages, width=width), _PASSAGE_SCHEMA
    )


def _find_first_occurrences(
    passages: DataFrame, width: int, owner_passages: int
) -> DataFrame:
    """Return the ranges covering the first occurrence of each distinct window in `passages`."""
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = []
    for level, next_anchor_bytes in enumerate([width - width // 5, width, None]):
        earliest = F.min(F.struct("doc_id", "start", "end")).alias("place")
        deduplicated = materialize(
            passages.groupBy("owner", "text")
            .agg(earliest)
            .select("place.*", "owner", "text"),
            "shards",
        )
        key_counts = deduplicated.groupBy("owner").agg(F.count("*").alias("load"))
        hot_keys = materialize(
            key_counts.filter(
                (F.col("load") > owner_passages) & F.lit(next_anchor_bytes is not None)
            ),
            "heavy",
        )
        shards = deduplicated.join(hot_keys, "owner", "left_anti").repartition(
            num_partitions, F.xxhash64("owner")
        )
        search_fn = partial(_search_shards, width=width, single_anchors=level > 0)
        results.append(
            shards.sortWithinPartitions("owner").mapInArrow(search_fn, _RANGE_SCHEMA)
        )
        if hot_keys.isEmpty():
            break
        split_fn = partial(
            _split_by_anchor, width=width, anchor_bytes=next_anchor_bytes
        )
        skewed_passages = deduplicated.join(hot_keys, "owner", "left_semi").repartition(
            num_partitions, "doc_id", "start"
        )
        passages = skewed_passages.mapInArrow(split_fn, _PASSAGE_SCHEMA)
    return reduce(DataFrame.union, results)


def _get_spans_to_remove(ranges: DataFrame, width: int) -> DataFrame:
    """Compute the byte spans of duplicate windows from the union of passage and first-occurrence ranges.

    Passage ranges contain the first-occurrence ranges, so boundaries with an odd count delimit their difference.
    """

    def build_spans(offsets: Column) -> Column:
        starts = F.filter(
            offsets,
            lambda pos, i: (i % 2 == 0)
            & ((i == 0) | (pos >= F.get(offsets, i - 1) + width)),
        )
        ends = F.filter(
            offsets,
            lambda pos, i: (i % 2 == 1)
            & F.coalesce(F.get(offsets, i + 1) >= pos + width, F.lit(True)),
        )
        return F.arrays_zip(
            starts.alias("start"),
            F.transform(ends, lambda end: end + width - 1).alias("end"),
        )

    boundaries = ranges.select(
        "doc_id", F.explode(F.array("start", "end")).alias("edge")
    ).repartition("doc_id")
    unpaired_boundaries = (
        boundaries.groupBy("doc_id", "edge").count().filter("count % 2 = 1")
    )
    return unpaired_boundaries.groupBy("doc_id").agg(
        let(F.sort_array(F.collect_list("edge")), build_spans).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the byte ranges in `spans` removed. The string casts only reinterpret the bytes."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def find_anchor_runs(
    texts: TextBuffer, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor hash of each run of windows sharing an anchor occurrence."""
    data, bounds = texts
    num_candidates = width - anchor_bytes + 1
    chunk_size = SLICE_BYTES // 8
    anchor_positions = np.full(len(data) + 1, -1, np.int32)
    for pos in range(0, len(data) - width + 1, chunk_size):
        hashes = _hash_substrings(
            data[pos : pos + chunk_size + width - 1], anchor_bytes
        )
        minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        covered = 1
        while covered < num_candidates:
            shift = min(covered, num_candidates - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        anchor_positions[pos : pos + len(minimizers)] = pos + (
            minimizers & (1 << 31) - 1
        )
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    anchor_positions[
        np.repeat(bounds[1:] - tail_lengths, tail_lengths) + ragged_range(tail_lengths)
    ] = -1
    run_bounds = find_run_starts(anchor_positions)
    is_valid = anchor_positions[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    ends = run_bounds[1:][is_valid]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    pos = anchor_positions[starts].astype(np.int64)
    return (
        row_indices,
        starts - bounds[row_indices],
        ends - bounds[row_indices],
        hash_spans(data, pos, pos + anchor_bytes).view(np.int64),
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every substring of `length` bytes by prefix doubling."""
    hashes, covered = data.astype(np.uint32), 1
    while covered < length:
        shift = min(covered, length - covered)
        hashes = (
            hashes[:-shift] * np.uint32(pow(0x9E3779B1, shift, 1 << 32))
            + hashes[shift:]
        )
        covered = covered + shift
    return (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B)


def _emit_anchor_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor; `hits` counts the anchor's occurrences in the run."""
    for batch in slice_batches(batches):
        row_indices, starts, ends, anchors = find_anchor_runs(
            to_text_buffer(batch["text"]), width, anchor_bytes=-(-8 * width // 25)
        )
        run_bounds = np.append(find_run_starts(row_indices, anchors), len(row_indices))
        first, last = run_bounds[:-1], run_bounds[1:] - 1
        ranges = _build_range_columns(
            batch, row_indices[first], starts[first], ends[last]
        )
        yield pa.record_batch(
            {
                **ranges,
                "anchor": anchors[first],
                "hits": np.diff(run_bounds).astype(np.int32),
            }
        )


def _build_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent ranges with the same shard key into passages of up to `BLOCK_WINDOWS` windows."""
    for batch in slice_batches(batches):
        row_indices = batch["ranges"].value_parent_indices().to_numpy()
        starts, ends, keys = (
            field.to_numpy() for field in batch["ranges"].flatten().flatten()
        )
        cumulative_gaps = starts - counts_to_bounds(ends - starts)[:-1]
        run_bounds = np.append(
            find_run_starts(row_indices, keys, cumulative_gaps), len(row_indices)
        )
        passage_counts = -(
            -(ends[run_bounds[1:] - 1] - starts[run_bounds[:-1]]) // BLOCK_WINDOWS
        )
        first = np.repeat(run_bounds[:-1], passage_counts)
        last = np.repeat(run_bounds[1:] - 1, passage_counts)
        passage_starts = starts[first] + BLOCK_WINDOWS * ragged_range(passage_counts)
        passage_ends = np.minimum(passage_starts + BLOCK_WINDOWS, ends[last])
        text = _extract_window_bytes(
            to_text_buffer(batch["text"]),
            row_indices[first],
            passage_starts,
            passage_ends,
            width,
        )
        yield pa.record_batch(
            {
                **_build_range_columns(
                    batch, row_indices[first], passage_starts, passage_ends
                ),
                "owner": keys[first],
                "text": text,
            }
        )


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into single-anchor passages, using the anchor hash as the new shard key."""
    for batch in slice_batches(batches, SLICE_BYTES // 16):
        texts = to_text_buffer(batch["text"])
        row_indices, starts, ends, anchors = find_anchor_runs(
            texts, width, anchor_bytes
        )
        offsets = batch["start"].to_numpy()[row_indices]
        ranges = _build_range_columns(
            batch, row_indices, starts + offsets, ends + offsets
        )
        yield pa.record_batch(
            {
                **ranges,
                "owner": anchors,
                "text": _extract_window_bytes(texts, row_indices, starts, ends, width),
            }
        )


def _build_range_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _extract_window_bytes(
    texts: TextBuffer,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> pa.Array:
    raw_bytes = texts.data.tobytes()
    offsets = texts.bounds[row_indices]
    spans = zip(
        (offsets + starts).tolist(), (offsets + ends + width - 1).tolist(), strict=True
    )
    return pa.array([raw_bytes[start:end] for start, end in spans], pa.binary())


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, single_anchors: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the first-occurrence ranges of each shard. Passages must be sorted by `owner`."""
    for shard in _rebatch_on_key_boundaries(batches):
        if single_anchors:
            # Windows sharing one anchor occurrence are all distinct, so a key with one passage has no duplicates.
            key_counts = np.diff(
                find_run_starts(shard["owner"].to_numpy()), append=len(shard)
            )
            is_singleton = np.repeat(key_counts == 1, key_counts)
            yield shard.select(["doc_id", "start", "end"]).filter(is_singleton)
            shard = shard.filter(~is_singleton)
        if len(shard):
            yield _find_first_occurrences_in_shard(
                shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]), width
            )


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into shards of about `SHARD_BYTES`, splitting only where `owner` changes."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, SHARD_BYTES // 8):
        buffered.append(batch)
        if sum(part["text"].nbytes for part in buffered) >= SHARD_BYTES:
            shard = pa.concat_batches(buffered)
            split_index = int(find_run_starts(shard["owner"].to_numpy())[-1])
            buffered = [shard[split_index:]]
            yield shard[:split_index]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_first_occurrences_in_shard(
    shard: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    """Return the first-occurrence ranges of one shard. Passages must be sorted by `doc_id` and `start`."""
    data, bounds = to_text_buffer(shard["text"])
    row_indices = bounds_to_segment_ids(bounds).astype(np.int32)
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    # A suffix whose first `width` bytes cross a passage boundary is not a valid window.
    window_starts = np.where(
        suffix_array + width <= bounds[1:].astype(np.int32)[row_indices[suffix_array]],
        suffix_array,
        len(data),
    )
    first_occurrence_rows = np.full(len(data) + 1, -1, np.int32)
    earliest = np.minimum.reduceat(window_starts, group_starts)
    earliest = earliest[earliest < len(data)]
    first_occurrence_rows[earliest] = row_indices[earliest]
    run_bounds = find_run_starts(first_occurrence_rows)
    is_first = first_occurrence_rows[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_first]
    ends = run_bounds[1:][is_first]
    offsets = (shard["start"].to_numpy() - bounds[:-1])[row_indices[starts]]
    return pa.record_batch(
        _build_range_columns(
            shard, row_indices[starts], starts + offsets, ends + offsets
        )
    )
