"""Tokenize documents into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hooplake.llm.arrays import (
    TextBuffer,
    counts_to_bounds,
    bounds_to_segment_ids,
    ragged_range,
    slice_batches,
    hash_spans,
    to_text_buffer,
    find_word_spans,
)
from hooplake.llm.corpus import deduplicate_by_id, text_or_empty

ID_BYTES = 4
# Each worker caches up to 2 ** CACHE_BITS words and CACHED_IDS token ids, using about 100 MB.
CACHE_BITS = 22
CACHED_IDS = 8_000_000

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `max_length`; the last may be shorter.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and its `ids`
    as little-endian uint32 values. The tokenizer file is read on the driver and broadcast.
    `by_word` caches token ids per word, which is several times faster. It produces the same ids if
    the tokenizer splits on whitespace, discards it, and never merges a letter with a following period
    or comma. It must be disabled for other tokenizers.

    A null or empty text yields one piece containing only `end_id`. See the package docstring for the
    handling of null and duplicate ids, extra columns and empty tables.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )
    tokenize = partial(
        _tokenize_batches,
        kit=tokenizer_state,
        max_length=max_length,
        end_id=end_id,
        by_word=by_word,
    )
    return (
        deduplicate_by_id(docs, "text")
        .select("doc_id", text_or_empty().alias("text"))
        .mapInArrow(tokenize, _PIECE_SCHEMA)
    )


class TextEncoder:
    """Encodes one text at a time, as batching would spawn threads alongside Spark tasks, each with its own cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text within them."""
        return self._each(texts.to_pylist())

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in texts]
        return np.concatenate(ids), counts_to_bounds(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word and calls the tokenizer only on cache misses.

    The cache is direct-mapped: the top bits of a word's 64-bit hash select a slot, which stores the hash
    and the location of the word's token ids in the pool.
    """

    def __init__(
        self,
        definition: str,
        cache_bits: int = CACHE_BITS,
        cached_ids: int = CACHED_IDS,
    ):
        super().__init__(definition)
        self._separator = self._ids(_SEPARATOR)
        self._shift = np.uint64(64 - cache_bits)
        self._limit = cached_ids
        self._slots = np.zeros(
            1 << cache_bits,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._pool = np.empty(cached_ids, "<u4")
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > self._limit:
            self._slots[:], self._used = 0, 0
        data, bounds = to_text_buffer(texts)
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        split_points = punctuation[
            (data[punctuation - 1] | 32) - np.uint8(ord("a")) < 26
        ]
        starts, ends, _ = find_word_spans(
            TextBuffer(data, np.concatenate([bounds, split_points]))
        )
        hashes = hash_spans(data, starts, ends)
        entries = self._slots.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        raw = data.tobytes()
        spans = zip(
            starts[misses[first_idx]].tolist(),
            ends[misses[first_idx]].tolist(),
            strict=True,
        )
        entries[misses] = self._learn(
            new_hashes, [raw[start:end].decode() for start, end in spans]
        )[inverse]

        word_bounds = counts_to_bounds(entries["count"])
        pool_idx = np.repeat(
            entries["start"] - word_bounds[:-1], entries["count"]
        ) + np.arange(word_bounds[-1])
        return self._pool.take(pool_idx), word_bounds[np.searchsorted(starts, bounds)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        entries = np.zeros(len(words), self._slots.dtype)
        entries["hash"] = hashes
        for offset in range(0, len(words), _WORDS_PER_CALL):
            chunk = slice(offset, offset + _WORDS_PER_CALL)
            ids, bounds = self._together(words[chunk])
            if self._used + len(ids) > len(self._pool):
                self._pool = np.resize(self._pool, (self._used + len(ids)) * 9 // 8)
            self._pool[self._used : self._used + len(ids)] = ids
            entries["start"][chunk], entries["count"][chunk] = self._used + bounds[
                :-1
            ], np.diff(bounds)
            self._used += len(ids)
        self._slots[hashes >> self._shift] = entries
        return entries

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode separator-joined words in one call, or one at a time if the separator is ambiguous."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_idx = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_idx) != len(words) - 1:
            return self._each(words)
        return np.delete(ids, separator_idx), np.append(
            0, np.append(separator_idx, len(ids)) - np.arange(len(words))
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    kit: Broadcast,
    max_length: int,
    end_id: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        # Workers reuse broadcast values across tasks, so an encoder stored there is reused too.
        if "encoder" not in kit.value:
            kit.value["encoder"] = (CachedWordEncoder if by_word else TextEncoder)(
                kit.value["definition"]
            )
        ids, bounds = kit.value["encoder"].encode(batch["text"])
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // max_length)
        row_idx = bounds_to_segment_ids(counts_to_bounds(piece_counts))
        piece_idx = ragged_range(piece_counts)
        lengths = np.minimum(doc_lengths[row_idx] - piece_idx * max_length, max_length)
        offsets = (ID_BYTES * counts_to_bounds(lengths)).astype(np.int32)
        values = np.insert(ids, bounds[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_idx),
                    [None, *map(pa.py_buffer, (offsets, values))],
                ),
            }
        )
