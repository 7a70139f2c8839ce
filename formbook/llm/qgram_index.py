"""Approximate passage matching with a q-gram count filter and banded alignment.

By the q-gram lemma, if a text contains a segment of m characters with at most k edits, they share at least
m + 1 - q(k + 1) q-grams (Jokinen and Ukkonen, 1991), which lie on k + 1 adjacent diagonals. Counting shared
q-grams in overlapping diagonal bands therefore filters out almost all of a text with no false negatives.
The remaining candidates are verified by banded alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
    iter_batch_slices,
    segment_sum,
)
from formbook.llm.hashing import rolling_hashes
from formbook.llm.texts import SPACE, casefold_code_points

_CHARACTERS_AT_ONCE = 2**20
# Each q-gram hit expands to one entry per segment that contains it, about fifty in total.
_HITS_AT_ONCE = 2**16
_BAND_BITS = 32


class MatchTolerance(NamedTuple):
    """Match criteria: ``segment`` consecutive characters of a passage, with at most ``edits`` edits.

    Segments start every ``stride`` characters, and the last one is aligned to the end of the passage.
    A passage shorter than ``segment`` is a single segment with a proportionally smaller edit budget.
    Passages under ``min_length`` are too short to match reliably and are ignored. Lengths are measured
    after :func:`normalize`. ``q`` affects only performance.
    """

    segment: int = 60
    edits: int = 5
    stride: int = 1
    min_length: int = 30
    q: int = 9

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edits // self.segment

    def longest_safe_q(self) -> int:
        """Return ``q``, reduced if needed so the lemma guarantees a shared q-gram at every segment length."""
        lengths = np.arange(min(self.min_length, self.segment), self.segment + 1)
        return int(min(self.q, *lengths // (self.budgets(lengths) + 1)))


def normalize(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and offsets, with alphanumeric runs separated by a single space."""
    codes, offsets, in_word = casefold_code_points(f"{string} " for string in strings)
    keep_mask = in_word | np.roll(in_word, 1)
    codes = np.where(in_word, codes, SPACE)[keep_mask]
    offsets = lengths_to_offsets(segment_sum(keep_mask, offsets))
    non_empty = np.diff(offsets) > 0
    return np.delete(codes, offsets[1:][non_empty] - 1), offsets - lengths_to_offsets(
        non_empty
    )


class PassageIndex:
    """An inverted q-gram index over passage segments."""

    def __init__(self, passages: Sequence[str], tolerance: MatchTolerance):
        if not (
            0 <= tolerance.edits < tolerance.segment
            and min(tolerance.stride, tolerance.min_length) > 0
        ):
            raise ValueError(
                "lengths must be positive, and a segment longer than its edit budget"
            )
        self._tolerance = tolerance
        self._q = tolerance.longest_safe_q()
        self._step = tolerance.edits + 1
        self._codes, offsets = normalize(passages)
        lengths = np.diff(offsets) * (np.diff(offsets) >= tolerance.min_length)

        last_starts = np.maximum(lengths - tolerance.segment, 0)
        segment_counts = (lengths > 0) + -(-last_starts // tolerance.stride)
        self._passage = parent_indices(segment_counts)
        relative_starts = tolerance.stride * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        self._starts = offsets[self._passage] + np.minimum(
            relative_starts, last_starts[self._passage]
        )
        self._lengths = np.minimum(lengths, tolerance.segment)[self._passage]
        self._budgets = tolerance.budgets(self._lengths)
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        # Downcast to save memory: there is about one segment per character, and the index is copied to every task.
        self._passage, self._starts = self._passage.astype(
            np.int32
        ), self._starts.astype(np.int32)
        min_dtype = np.min_scalar_type(tolerance.segment)
        self._lengths, self._budgets, self._needed = np.array(
            [self._lengths, self._budgets, self._needed], min_dtype
        )

        positions = concat_ranges(offsets[:-1], np.maximum(lengths - self._q + 1, 0))
        hashes = rolling_hashes(self._codes, self._q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._places = positions[order].astype(np.int32)
        self._slot_bits = min(22, len(positions).bit_length() + 5)
        slots = (hashes >> 64 - self._slot_bits).astype(np.int64)
        self._slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._checks = (hashes[order] >> 24).astype(np.uint16)

    def search(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, passage index and minimum edit distance of each pair with a verified segment match."""
        max_span = self._tolerance.segment + self._tolerance.edits
        chunks_by_string = [
            list(_split_with_overlap(string, max_span)) for string in strings
        ]
        chunks = list(chain.from_iterable(chunks_by_string))
        string_ids = parent_indices(np.fromiter(map(len, chunks_by_string), np.int64))
        best_matches = np.zeros((3, 0), np.int64)
        for batch in iter_batch_slices(
            lengths_to_offsets(np.fromiter(map(len, chunks), np.int64)),
            _CHARACTERS_AT_ONCE,
        ):
            for chunk_ids, passage_ids, distances in self._matches(chunks[batch]):
                matches = np.append(
                    best_matches,
                    [string_ids[batch][chunk_ids], passage_ids, distances],
                    axis=1,
                )
                matches = matches[:, np.lexsort(matches[::-1])]
                best_matches = matches[:, run_start_mask(*matches[:2])]
        return tuple(best_matches)

    def _matches(self, strings: Sequence[str]) -> Iterator[np.ndarray]:
        codes, offsets = normalize(strings)
        # Pad each string with enough zeros, which never match, that no alignment can span two strings.
        pad_width = 8 * self._step
        text = np.insert(codes, np.repeat(offsets, pad_width), 0)
        boundaries = offsets + pad_width * np.arange(len(offsets)) + pad_width // 2

        for segments, diagonals in self._candidates(text):
            distances = self._align(text, segments, diagonals)
            midpoints = (
                diagonals
                + self._step
                + self._starts[segments]
                + self._lengths[segments] // 2
            )
            matches = np.stack(
                [
                    np.searchsorted(boundaries, midpoints) - 1,
                    self._passage[segments],
                    distances,
                ]
            )
            yield matches[:, distances <= self._budgets[segments]]

    def _candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment indices and lowest diagonals of the bands that pass the q-gram count filter."""
        max_span = self._tolerance.segment + self._tolerance.edits
        hashes = rolling_hashes(text, self._q)
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        positions = np.flatnonzero((np.diff(self._slot_starts) > 0)[slots])
        posting_starts = self._slot_starts[slots[positions]]
        counts = self._slot_starts[slots[positions] + 1] - posting_starts
        for batch in iter_batch_slices(lengths_to_offsets(counts), _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + max_span),
            )
            postings = concat_ranges(posting_starts[batch], counts[batch])
            hit_positions = np.repeat(positions[batch], counts[batch])
            is_match = self._checks[postings] == (hashes[hit_positions] >> 24).astype(
                np.uint16
            )
            yield self._full_bands(
                hit_positions[is_match],
                self._places[postings[is_match]].astype(np.int64),
            )

    def _full_bands(
        self, text_positions: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the count filter to q-gram hits at ``text_positions`` in the text and ``places`` in the passages.

        A band is two adjacent strips of ``edits + 1`` diagonals, so every match lies entirely within some band.
        """
        diagonal_offset = (len(self._codes) // self._step + 2) * self._step
        strips = (text_positions - places + diagonal_offset) // self._step
        # Prefilter on per-passage counts, which are cheaper and are an upper bound on per-segment counts.
        first_segments = np.searchsorted(self._starts + self._lengths, places + self._q)
        strip_keys = (
            self._passage[first_segments].astype(np.int64) << _BAND_BITS | strips
        )
        strip_keys, inverse, counts = np.unique(
            strip_keys, return_inverse=True, return_counts=True
        )
        prev_counts, next_counts = (
            np.roll(counts, shift) * (np.roll(strip_keys, shift) == strip_keys - shift)
            for shift in (1, -1)
        )
        is_candidate = (
            counts + np.maximum(prev_counts, next_counts) >= self._needed.min()
        )[inverse]
        places = places[is_candidate]
        strips = strips[is_candidate]
        first_segments = first_segments[is_candidate]

        segments_per_hit = (
            np.searchsorted(self._starts, places, "right") - first_segments
        )
        strip_keys = concat_ranges(
            first_segments, segments_per_hit
        ) << _BAND_BITS | np.repeat(strips, segments_per_hit)
        band_keys = np.sort(np.append(strip_keys, strip_keys - 1))
        starts, hit_counts = runs(band_keys)
        segments, strips = np.divmod(band_keys[starts], 1 << _BAND_BITS)
        meets_threshold = hit_counts >= self._needed[segments]
        return (
            segments[meets_threshold],
            strips[meets_threshold] * self._step - diagonal_offset,
        )

    def _align(
        self, text: np.ndarray, segments: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return each segment's banded edit distance to the text, or a value above its budget if it does not match."""
        band = np.arange(2 * self._step)[:, None]
        distances = np.full(len(segments), self._tolerance.edits + 1)
        active = np.arange(len(segments))
        costs = np.zeros((len(band), len(segments)), np.int32)
        for row in range(self._tolerance.segment):
            positions = self._starts[segments[active]] + row
            deletion_costs = costs[1:] + 1
            costs += (
                text.take(positions + diagonals[active] + band, mode="clip")
                != self._codes[positions]
            )
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band) + band

            min_costs = costs.min(axis=0)
            is_done = self._lengths[segments[active]] == row + 1
            distances[active[is_done]] = min_costs[is_done]
            still_active = ~is_done & (min_costs <= self._budgets[segments[active]])
            active = active[still_active]
            costs = costs[:, still_active]
        return distances


def _split_with_overlap(string: str, max_span: int) -> Iterator[str]:
    """Split a long string into overlapping chunks so that every ``max_span`` normalized characters fit in some chunk."""
    start = 0
    while len(string) - start > _CHARACTERS_AT_ONCE:
        overlap_pattern = re.compile(rf"([\W_]*+)(?:[^\W_][\W_]*+){{0,{max_span + 1}}}")
        overlap = overlap_pattern.match(string, start + _CHARACTERS_AT_ONCE)
        yield string[start : overlap.end()]
        start = overlap.end(1)
    yield string[start:]
