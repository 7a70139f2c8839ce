"""Suffix and LCP arrays for a single shard of bytes, treated as zero-padded at the end."""

from __future__ import annotations

from collections import deque

import numpy as np

from formbook.llm.arrays import sliding_uint64_view, run_start_mask


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by at least their first ``depth`` bytes (Larsson and Sadakane, 2007).

    Uses prefix doubling. An initial sort groups suffixes by their first few bytes. Each later pass sorts
    only the groups that still have ties, by the rank of the suffix that starts just after the sorted prefix,
    which doubles the sorted prefix length.
    """
    size = len(data)
    index_bits = size.bit_length()
    prefix_length = (63 - index_bits) // 8
    keys = (sliding_uint64_view(data, ">")[:size] >> 64 - 8 * prefix_length).view(
        np.int64
    )
    suffix_order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    keys, suffixes = _sort_by_key(keys, slots, index_bits)
    while True:
        suffix_order[slots] = suffixes
        is_group_start = run_start_mask(keys)
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if prefix_length >= depth or not len(unsorted):
            return suffix_order
        group_ranks = np.maximum.accumulate((slots + 1) * is_group_start)
        ranks[suffixes] = group_ranks
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << index_bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        prefix_length *= 2


def compute_lcp_array(
    data: np.ndarray, suffix_order: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``max_length``.

    Kasai et al. (2001) scan the text and reuse each suffix's match, one byte shorter, for the next suffix.
    This vectorized version processes all such chains at once, fully comparing only the last suffix of each.
    """
    size = len(data)
    lanes = sliding_uint64_view(data)
    predecessors = np.full(size + 1, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    lcp = _count_leading_equal_bytes(lanes[:size], lanes[predecessors[:size]])

    long_matches = np.flatnonzero(lcp == 8)
    is_chain_end = (
        predecessors[long_matches + 1] != predecessors[long_matches] + 1
    ) | (np.diff(long_matches, append=-1) != 1)
    matching = chain_ends = long_matches[is_chain_end]
    for offset in range(8, max_length, 8):
        matched_bytes = _count_leading_equal_bytes(
            lanes[np.minimum(matching + offset, size)],
            lanes[np.minimum(predecessors[matching] + offset, size)],
        )
        lcp[matching] += matched_bytes
        matching = matching[matched_bytes == 8]
    chain_end_by_match = chain_ends[np.cumsum(is_chain_end) - is_chain_end]
    lcp[long_matches] = lcp[chain_end_by_match] + chain_end_by_match - long_matches
    lcp[suffix_order[:1]] = 0
    return np.minimum(lcp[suffix_order], max_length)


def merge_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys`` by merging its ascending runs with binary search. Expects few runs."""
    run_queue = deque(
        np.split(np.arange(len(keys)), np.flatnonzero(keys[1:] < keys[:-1]) + 1)
    )
    while len(run_queue) > 1:
        left = run_queue.popleft()
        right = run_queue.popleft()
        run_queue.append(
            np.insert(left, np.searchsorted(keys[left], keys[right]), right)
        )
    return run_queue[0]


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (key, suffix) pairs by key, packing each into one integer if it fits, which is much faster than argsort."""
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        packed = keys << index_bits | suffixes
        packed.sort()
        return packed >> index_bits, packed & (1 << index_bits) - 1
    order = np.argsort(keys, kind="stable")
    return keys[order], suffixes[order]


def _count_leading_equal_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching leading bytes (0 to 8) in each pair of little-endian 64-bit lanes."""
    difference = left ^ right
    return (np.bitwise_count(~difference & difference - 1) >> 3).astype(np.int32)
