"""Vectorized word tokenization and hashing over Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated text bytes: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte spans of words. The spans for text `i` are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Return a byte view of a string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slice_bounds(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `target_bytes` each. A single text is never split."""
    slice_ids = to_text_buffer(column).bounds[:-1] // target_bytes
    return pairwise([*find_run_starts(slice_ids).tolist(), len(column)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], target_bytes):
            yield batch[start:end]


def fold_case(texts: TextBuffer) -> TextBuffer:
    """Lowercase ASCII letters only."""
    is_upper = texts.data - np.uint8(ord("A")) < 26
    return TextBuffer(texts.data + is_upper.view(np.uint8) * np.uint8(32), texts.bounds)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def find_word_spans(
    texts: TextBuffer, word_mask: np.ndarray | None = None
) -> WordSpans:
    """Find the maximal runs of bytes selected by `word_mask` in each text. Splits on whitespace by default."""
    word_mask = non_whitespace_mask(texts.data) if word_mask is None else word_mask
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is the little-endian uint64 at byte offset `i`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    chunk_indices = ragged_range(tail_counts) + 1
    offsets = np.repeat(starts[long_spans], tail_counts) + 8 * chunk_indices
    tail_chunks = (
        chunks[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - offsets, 8)
        ]
    )
    hashes[long_spans] += segment_sums(
        mix64(tail_chunks - chunk_indices.astype(np.uint64) * _GOLDEN_GAMMA),
        counts_to_bounds(tail_counts),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(count)` for each count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`; empty segments sum to 0. `bounds` must extend to the end of `values`."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of 64-bit integers per segment."""
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(values.view(np.int64))
    )
