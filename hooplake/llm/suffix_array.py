"""Suffix array construction (SA-IS) and the permuted longest common prefix (PLCP) array for one shard.

SA-IS is by Nong, Zhang and Chan (2009), and the PLCP computation follows Kärkkäinen, Manzini and
Puglisi (2009). Induction passes are vectorized: each run of filled slots is processed in one NumPy step.
"""

import numpy as np

from hooplake.llm.arrays import (
    counts_to_bounds,
    sliding_uint64_view,
    ragged_range,
    find_run_starts,
)

_EMPTY_SLOT = -1
# Below this many slots, NumPy's per-call overhead makes a plain loop faster.
_SHORT_RUN_LENGTH = 96
_COMPARED_LIMBS = 4096


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `data`, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sais(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length in bytes of each suffix and its predecessor in `suffix_array`."""
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    # If the same byte precedes both suffixes, the LCP is reducible: one less than at the previous position.
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    starts = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])
    match_ends = np.zeros(size, np.int32)
    limbs, left_pos, right_pos = sliding_uint64_view(data), starts, prev_suffix[starts]
    while len(starts):
        # Widen the comparison window when only a few long matches remain.
        offsets = 8 * np.arange(1 + _COMPARED_LIMBS // len(starts))
        left_limbs, right_limbs = (
            limbs[np.minimum(pos[:, None] + offsets, size)]
            for pos in (left_pos, right_pos)
        )
        diff_bits = left_limbs ^ right_limbs
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.where(equal_bytes < 8, offsets + equal_bytes, 8 * len(offsets)).min(
            axis=1
        )
        step = np.minimum(step, size - np.maximum(left_pos, right_pos))
        match_ends[starts] = left_pos + step
        active = step == 8 * len(offsets)
        starts, left_pos, right_pos = (
            starts[active],
            (left_pos + step)[active],
            (right_pos + step)[active],
        )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sais(text: np.ndarray) -> np.ndarray:
    """Build a suffix array with SA-IS. `text` must have at least two symbols and end in a unique 0 sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = _rank_substrings(text, lms_positions[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(ranks):
        reduced_text = np.empty(
            len(ranks), np.int16 if ranks[-1] < 1 << 15 else np.int32
        )
        reduced_text[lms_order] = ranks
        lms_order = _sais(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    counts = lengths[pairs]
    positions = np.repeat(starts[pairs], counts) + ragged_range(counts)
    mismatches = (
        text[positions]
        != text[positions + np.repeat(starts[pairs + 1] - starts[pairs], counts)]
    )
    differs[np.repeat(pairs, counts)[mismatches]] = True
    return counts_to_bounds(differs)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) ones, which must be grouped by bucket."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.int32) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_bounds = counts_to_bounds(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for slots that the first pass skips.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY_SLOT))
    _append_to_buckets(
        slots, bucket_bounds[1::2].copy(), text[lms_suffixes], lms_suffixes
    )

    predecessor_buckets = np.empty_like(text)
    predecessor_buckets[0] = -1
    predecessor_buckets[1:] = np.where(is_s_type[:-1], -1, text[:-1])
    _induce_pass(slots, bucket_bounds[:-1:2].copy(), predecessor_buckets)
    slots[is_s_slot] = _EMPTY_SLOT
    slots[0] = len(text) - 1
    predecessor_buckets[1:] = np.where(is_s_type[:-1], text[:-1], -1)
    reversed_slots = slots[::-1].copy()
    _induce_pass(reversed_slots, len(text) - bucket_bounds[2::2], predecessor_buckets)
    return reversed_slots[::-1]


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `slots` once, appending each suffix's predecessor to its bucket unless the bucket is -1."""
    slots_view = slots.data
    heads_view = heads.data
    buckets_view = predecessor_buckets.data
    pos, lookahead = 0, _SHORT_RUN_LENGTH
    while pos < len(slots):
        window = slots[pos : pos + lookahead]
        min_index = int(window.argmin())
        run_length = min_index if window[min_index] == _EMPTY_SLOT else len(window)
        if run_length < _SHORT_RUN_LENGTH:
            run_length = 4 * _SHORT_RUN_LENGTH
            for suffix in slots_view[pos : pos + run_length]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    head = heads_view[bucket]
                    slots_view[head] = suffix - 1
                    heads_view[bucket] = head + 1
        else:
            buckets = predecessor_buckets.take(window[:run_length])
            active = (buckets >= 0).nonzero()[0]
            active = active[buckets[active].argsort(kind="stable")]
            _append_to_buckets(slots, heads, buckets[active], window[active] - 1)
        pos += run_length
        lookahead = 4 * run_length


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write `suffixes` at the heads of their `buckets` and advance the heads. Input must be grouped by bucket."""
    run_starts = find_run_starts(buckets)
    counts = np.empty_like(run_starts)
    counts[:-1], counts[-1:] = run_starts[1:], len(buckets)
    counts -= run_starts
    unique_buckets = buckets[run_starts]
    slots[
        (heads[unique_buckets] - run_starts).repeat(counts) + np.arange(len(buckets))
    ] = suffixes
    heads[unique_buckets] += counts
