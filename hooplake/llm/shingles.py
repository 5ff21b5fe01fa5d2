"""Word shingling and an exact Jaccard similarity threshold check."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hooplake.llm.arrays import (
    counts_to_bounds,
    fold_case,
    to_list_array,
    bounds_to_segment_ids,
    ragged_range,
    segment_sums,
    slice_batches,
    hash_spans,
    to_text_buffer,
    hash_windows,
    find_word_spans,
)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus the per-text bounds.

    Words are split on whitespace and ASCII-lowercased. A non-blank text with fewer than `width` words is one shingle.
    """
    texts = fold_case(to_text_buffer(column))
    words = find_word_spans(texts)
    # Zero-pad each text so that its shingles do not cross into the next text.
    padded = np.zeros(len(words.starts) + len(column) * (width - 1), np.uint64)
    padded[
        np.arange(len(words.starts)) + bounds_to_segment_ids(words.bounds) * (width - 1)
    ] = hash_spans(texts.data, *words[:2])
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_starts = words.bounds[:-1] + np.arange(len(column)) * (width - 1)
    hashes = hash_windows(padded, width)[
        np.repeat(text_starts, counts) + ragged_range(counts)
    ]
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], counts_to_bounds(segment_sums(is_first, bounds))


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with its full set of hashed `shingles`."""
    schema = "doc_id bigint, shingles array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(
        partial(_shingle_batches, width=width), schema
    )


def meets_jaccard_threshold(
    intersection_size, left_size, right_size, threshold: Fraction
):
    """Return whether the Jaccard similarity of two sets is at least `threshold`. Accepts columns or arrays."""
    return (
        threshold.denominator + threshold.numerator
    ) * intersection_size >= threshold.numerator * (left_size + right_size)


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(*shingle_sets(batch["text"], width)),
            }
        )
