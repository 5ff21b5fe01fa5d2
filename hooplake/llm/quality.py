"""Quality filtering by classifying each line as content or boilerplate.

A conditional random field (CRF) scores each line from its features and the previous line's label,
and Viterbi decoding finds each document's most likely label sequence. Documents are filtered on the
fraction of their text that is in content lines.

There are no hand-labelled lines, so the CRF is trained with weak supervision. A line is labelled
boilerplate if its document is marked low quality or it recurs in several distinct texts, and content otherwise.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    WordSpans,
    counts_to_bounds,
    to_list_array,
    mix64,
    bounds_to_segment_ids,
    find_run_starts,
    segment_sums,
    slice_batches,
    hash_spans,
    to_text_buffer,
    hash_windows,
    find_word_spans,
)
from hooplake.llm.corpus import (
    deduplicate_by_id,
    sample_labelled_documents,
    materialize,
)
from hooplake.llm.crf import LinearChainCRF, fit_crf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_RECURRING_TEXTS = 5
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_LINES = 100_000

FEATURES = (
    "bias",
    "log_words",
    "few_words",
    "share_of_longest",
    "log_word_length",
    "symbols_per_word",
    "upper_share",
    "digit_share",
    "exclamations_per_word",
    "stutter_share",
    "repeat_share",
    "ends_sentence",
    "seen_before",
    "first_of_several",
    "last_of_several",
)

_ASSESSMENT_SCHEMA = """
    doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    boilerplate_lines array<bigint>, content_share double"""
_EXAMPLE_SCHEMA = (
    "doc_id bigint, line bigint, line_hash bigint, good boolean, features array<double>"
)


class LineFeatures(NamedTuple):
    """Counts and features of non-blank lines. The lines of text `i` are at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Train the CRF on up to `max_lines` lines from up to `max_docs` documents labelled in `labels.quality`.

    Line recurrence is counted across all of `docs`, including unlabelled documents. Only the sampled
    lines' features are collected to the driver. With no labels, the model classifies every line as content.
    """
    docs = deduplicate_by_id(docs, "text")
    examples = materialize(
        sample_labelled_documents(docs, labels, "quality", max_docs).mapInArrow(
            _build_training_examples, _EXAMPLE_SCHEMA
        ),
        "examples",
    )
    sample = (
        examples.orderBy(F.xxhash64("doc_id"), "doc_id", "line")
        .limit(max_lines)
        .toArrow()
    )
    is_boilerplate = ~sample["good"].to_numpy() | _flag_recurring_lines(
        docs, sample["line_hash"].to_numpy()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    bounds = np.append(find_run_starts(sample["doc_id"].to_numpy()), len(sample))
    return fit_crf(features, bounds, is_boilerplate.astype(np.int32))


def assess_quality(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.25
) -> DataFrame:
    """Return each document's zero-based `boilerplate_lines`, its `content_share` and a `kept` flag.

    `content_share` is the fraction of word characters in content lines, and must be at least
    `min_content_share` for the document to be kept. Also returns metrics for custom filters: `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in a repeated 5-gram). Texts without words, including null and empty texts,
    get all-zero metrics and are not kept. See the package docstring for the handling of null and
    duplicate IDs, extra columns and empty input.
    """
    assessed = deduplicate_by_id(docs, "text").mapInArrow(
        partial(_assess_batches, model=model), _ASSESSMENT_SCHEMA
    )
    return assessed.withColumn(
        "kept", (F.col("n_words") > 0) & (F.col("content_share") >= min_content_share)
    )


def _assess_batches(
    batches: Iterator[pa.RecordBatch], model: LinearChainCRF
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = extract_line_features(to_text_buffer(batch["text"]))
        is_boilerplate = model.viterbi(lines.features, lines.bounds).astype(bool)
        totals = {
            name: segment_sums(values, lines.bounds)
            for name, values in lines.counts.items()
        }
        content_chars = segment_sums(
            lines.counts["word_chars"] * ~is_boilerplate, lines.bounds
        )
        boilerplate_lines = to_list_array(
            lines.numbers[is_boilerplate],
            counts_to_bounds(segment_sums(is_boilerplate, lines.bounds)),
        )
        assessment = {
            "boilerplate_lines": boilerplate_lines,
            "content_share": content_chars / np.maximum(totals["word_chars"], 1),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **totals, **assessment})


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = extract_line_features(to_text_buffer(batch["text"]))
        docs = batch.select(["doc_id", "label"]).take(
            bounds_to_segment_ids(lines.bounds)
        )
        features = pa.FixedSizeListArray.from_arrays(
            lines.features.ravel(), len(FEATURES)
        ).cast(pa.list_(pa.float64()))
        yield pa.record_batch(
            [
                docs["doc_id"],
                lines.numbers,
                lines.hashes.view(np.int64),
                docs["label"],
                features,
            ],
            ["doc_id", "line", "line_hash", "good", "features"],
        )


def _flag_recurring_lines(docs: DataFrame, line_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the `line_hashes` that occur in at least `MIN_RECURRING_TEXTS` distinct texts."""
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    occurrences = texts.mapInArrow(
        partial(_find_line_occurrences, wanted=np.unique(line_hashes)),
        "line_hash bigint, text_hash bigint",
    )
    text_counts = occurrences.groupBy("line_hash").agg(
        F.count_distinct("text_hash").alias("texts")
    )
    return np.isin(
        line_hashes,
        text_counts.filter(F.col("texts") >= MIN_RECURRING_TEXTS)
        .toArrow()["line_hash"]
        .to_numpy(),
    )


def _find_line_occurrences(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * SLICE_BYTES):
        texts = to_text_buffer(batch["text"])
        line_bounds = _find_line_bounds(texts)
        starts, ends = line_bounds[:-1], line_bounds[1:]
        line_hashes = hash_spans(
            texts.data, starts, ends - (texts.data[ends - 1] == 10)
        ).view(np.int64)
        text_hashes = batch["text_hash"].take(
            bounds_to_segment_ids(np.searchsorted(starts, texts.bounds))
        )
        yield pa.record_batch(
            {"line_hash": line_hashes, "text_hash": text_hashes}
        ).filter(pc.is_in(line_hashes, pa.array(wanted)))


def _find_line_bounds(texts: TextBuffer) -> np.ndarray:
    """Return the start offset of each line, followed by the end offset of the last line."""
    return np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.bounds)


def extract_line_features(texts: TextBuffer) -> LineFeatures:
    """Compute the counts and `FEATURES` of every line that contains at least one word."""
    data, words = texts.data, find_word_spans(texts)
    line_bounds = _find_line_bounds(texts)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    ends -= data[ends - 1] == 10
    bounds = np.searchsorted(starts, texts.bounds)
    row_indices = bounds_to_segment_ids(bounds)
    word_bounds = np.append(word_offsets[nonblank_lines], len(words.starts))

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask), np.append(starts, len(data)))
        )

    line_hashes = hash_spans(data, starts, ends)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(line_hashes + mix64(row_indices.view(np.uint64)), return_index=True)[
            1
        ]
    ] = False
    word_hashes = hash_spans(data, words.starts, words.ends)
    n_words = np.diff(word_bounds)
    counts = {
        "n_words": n_words,
        "word_chars": segment_sums(words.ends - words.starts, word_bounds)
        - count_per_line(data & 0xC0 == 0x80),
        "n_symbols": count_per_line(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": is_duplicate,
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_hashes, words), word_bounds
        ),
    }

    n_chars = np.maximum(counts["word_chars"], 1)
    max_line_chars = np.zeros(len(bounds), np.int64)
    np.maximum.at(max_line_chars, row_indices, n_chars)
    repeats_previous_word = word_hashes == np.roll(word_hashes, 1)
    repeats_previous_word[word_bounds[:-1]] = False
    line_indices = np.arange(len(starts))
    is_multiline = np.diff(bounds)[row_indices] > 1
    features = {
        "bias": np.ones(len(starts)),
        "log_words": np.log(n_words) - 3,
        "few_words": n_words < 4,
        "share_of_longest": n_chars / max_line_chars[row_indices],
        "log_word_length": np.log(n_chars / n_words) - 1.5,
        "symbols_per_word": np.minimum(counts["n_symbols"] / n_words, 1),
        "upper_share": count_per_line(data - np.uint8(65) < 26) / n_chars,
        "digit_share": count_per_line(data - np.uint8(48) < 10) / n_chars,
        "exclamations_per_word": np.minimum(
            count_per_line(data == ord("!")) / n_words, 1
        ),
        "stutter_share": segment_sums(repeats_previous_word, word_bounds) / n_words,
        "repeat_share": counts["n_repeat_words"] / n_words,
        "ends_sentence": np.isin(
            data[words.ends[word_bounds[1:] - 1] - 1], list(b'.?"')
        ),
        "seen_before": is_duplicate,
        "first_of_several": is_multiline & (line_indices == bounds[row_indices]),
        "last_of_several": is_multiline & (line_indices == bounds[row_indices + 1] - 1),
    }
    line_numbers = (
        nonblank_lines - np.searchsorted(line_bounds, texts.bounds)[row_indices]
    )
    return LineFeatures(
        bounds,
        line_numbers,
        line_hashes,
        counts,
        np.column_stack([features[name] for name in FEATURES]),
    )


def _in_repeated_window(word_hashes: np.ndarray, words: WordSpans) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of size `REPEAT_WINDOW` that repeats within its text."""
    row_indices = bounds_to_segment_ids(words.bounds)
    ngram_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[valid_starts] + row_indices[valid_starts].view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(row_indices), bool)
    is_repeated[
        valid_starts[order[np.concatenate([duplicates, duplicates + 1])]][:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
