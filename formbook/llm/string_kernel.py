"""The gap-weighted subsequence kernel of Lodhi et al. (2002), computed between words and a set of landmarks.

Two strings are similar if they share subsequences: characters in the same order, but not necessarily
contiguous. An occurrence's weight decays with every skipped character, so an insertion weakens a match
without breaking it. Occurrences that skip more than a few characters are excluded, which keeps the kernel
positive semi-definite and its cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    runs,
    iter_batch_slices,
)
from formbook.llm.hashing import mix

_SLOT_BITS = 17
_CHARACTERS_AT_ONCE = 16_384
_ROUNDING_SAFETY_FACTOR = 1.0001


class CodePointBatch(NamedTuple):
    """A batch of strings stored as a flat array of code points. String ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: CodePointBatch | Sequence[str]) -> CodePointBatch:
        if isinstance(strings, cls):
            return strings
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32),
            lengths_to_offsets(lengths),
        )

    def part(self, rows: slice) -> CodePointBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return CodePointBatch(
            self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


class SubsequenceKernel(NamedTuple):
    """A kernel over shared subsequences of ``length`` characters, normalised and raised to the power ``degree``."""

    length: int = 4
    most_skipped: int = 2
    decay: float = 0.7
    degree: int = 2

    def shapes(self) -> Iterator[tuple[tuple[int, ...], float]]:
        """Yield each gap pattern, as offsets from its first character, together with its weight."""
        for offsets in combinations(
            range(1, self.length + self.most_skipped), self.length - 1
        ):
            yield (0, *offsets), self.decay ** (offsets[-1] + 1 - self.length)

    def occurrences(
        self, strings: CodePointBatch, slot_mask: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each subsequence's hash, weight and string index, optionally limited to the slots in ``slot_mask``.

        Each string's squared weights sum to 1 before filtering. Input is processed in chunks of a few thousand
        characters, regardless of string length.
        """
        norms = self._norms(strings)
        for string_ids, by_pattern in self._hashes(strings):
            results = []
            for hashes, weight, in_bounds in by_pattern:
                positions = np.flatnonzero(
                    in_bounds
                    if slot_mask is None
                    else in_bounds
                    & _take_unchecked(slot_mask, hashes >> 32 - _SLOT_BITS)
                )
                parent_ids = _take_unchecked(string_ids, positions)
                results.append(
                    (
                        _take_unchecked(hashes, positions),
                        _take_unchecked(weight / norms, parent_ids),
                        parent_ids,
                    )
                )
            yield tuple(map(np.concatenate, zip(*results)))

    def weighted_sums(
        self, strings: CodePointBatch, slot_values: np.ndarray
    ) -> np.ndarray:
        """Return each string's weighted sum of ``slot_values`` over the hash slots of its subsequences."""
        sums = np.zeros(len(strings.offsets) - 1)
        for string_ids, by_pattern in self._hashes(strings):
            terms = (
                _take_unchecked(slot_values, hashes >> 32 - _SLOT_BITS)
                * in_bounds
                * weight
                for hashes, weight, in_bounds in by_pattern
            )
            sums += np.bincount(string_ids, reduce(np.add, terms), len(sums))
        return sums / self._norms(strings)

    def _norms(self, strings: CodePointBatch) -> np.ndarray:
        patterns, weights = zip(*self.shapes())
        last_offsets = np.array(patterns)[:, -1:]
        weights = np.array(weights, np.float32)
        squared_norms = (
            np.maximum(np.diff(strings.offsets) - last_offsets, 0)
            * weights[:, None] ** 2
        ).sum(axis=0)
        return np.maximum(np.sqrt(squared_norms).astype(np.float32), 1)

    def _hashes(
        self, strings: CodePointBatch
    ) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, float, np.ndarray]]]]:
        """Hash the subsequences starting at every character, one chunk at a time.

        Yields each character's string index and, per gap pattern, the hashes, the weight and an in-bounds mask.
        """
        offsets = strings.offsets
        padding = np.zeros(self.length + self.most_skipped, np.uint32)
        for start in range(0, max(1, offsets[-1]), _CHARACTERS_AT_ONCE):
            end = start + _CHARACTERS_AT_ONCE
            codes = np.append(strings.codes[start : end + len(padding)], padding)
            positional_hashes = [
                mix(codes + (position << 24)).astype(np.uint32)
                for position in range(self.length)
            ]
            string_ids = parent_indices(np.diff(np.clip(offsets, start, end)))
            remaining = _take_unchecked(offsets[1:], string_ids) - np.arange(
                start, start + len(string_ids)
            )
            in_bounds = {
                last_offset: remaining > last_offset
                for last_offset in range(self.length - 1, len(padding))
            }
            by_pattern = []
            for pattern, weight in self.shapes():
                hashes = reduce(
                    np.add,
                    (
                        positional_hashes[position][offset : offset + len(string_ids)]
                        for position, offset in enumerate(pattern)
                    ),
                )
                by_pattern.append((hashes, np.float32(weight), in_bounds[pattern[-1]]))
            yield string_ids, by_pattern


class LandmarkIndex:
    """An inverted index from subsequences to the landmark strings that contain them.

    Subsequences with posting lists of similar length form a group, numbered from 1. Each group stores its landmarks
    and weights as matrices with one column per subsequence, padded with zero weights, so a lookup is a single gather.
    """

    def __init__(self, strings: Sequence[str], kernel: SubsequenceKernel):
        self.strings, self._kernel = list(strings), kernel
        hashes, weights, string_ids = map(
            np.hstack, zip(*kernel.occurrences(CodePointBatch.of(self.strings)))
        )
        pairs, inverse = np.unique(
            hashes.astype(np.int64) << 24 | string_ids, return_inverse=True
        )
        landmarks = pairs & (1 << 24) - 1
        weights = np.bincount(inverse, weights)
        starts, counts = runs(pairs >> 24)
        self._hashes = (pairs[starts] >> 24).astype(np.uint32)
        size_classes, groups = np.unique(
            np.ceil(3 * np.log2(counts)), return_inverse=True
        )
        self._groups = groups.astype(np.uint8) + 1
        self._places = np.zeros_like(starts)
        self._postings = []
        for group in range(len(size_classes)):
            members = np.flatnonzero(groups == group)
            self._places[members] = np.arange(len(members))
            ranks = np.arange(counts[members].max())[:, None]
            is_valid = ranks < counts[members]
            postings = starts[members] + ranks * is_valid
            self._postings.append((landmarks[postings], weights[postings] * is_valid))
        slot_counts = np.bincount(
            self._hashes >> 32 - _SLOT_BITS, minlength=1 << _SLOT_BITS
        )
        self._occupied = slot_counts > 0
        self._slot_starts = lengths_to_offsets(slot_counts).astype(np.int32)

    def similarities(
        self, strings: CodePointBatch | Sequence[str]
    ) -> Iterator[np.ndarray]:
        """Yield the kernel matrix (strings by landmarks) in batches of about a thousand rows."""
        strings = CodePointBatch.of(strings)
        yield np.zeros((0, len(self.strings)))
        for batch in iter_batch_slices(strings.offsets, _CHARACTERS_AT_ONCE):
            # Store each landmark's values contiguously so frequently matched landmarks stay in the CPU cache.
            products = np.zeros((len(self.strings), batch.stop - batch.start))
            for occurrences in self._kernel.occurrences(
                strings.part(batch), self._occupied
            ):
                self._add_products(products, *occurrences)
            products **= self._kernel.degree
            yield products.T

    def ceilings(self, strings: CodePointBatch, weights: np.ndarray) -> np.ndarray:
        """Return upper bounds on ``similarities @ weights``, using one lookup per subsequence.

        With negative weights dropped, that sum is a power of a norm of the string's inner products with the
        landmarks. By Minkowski's inequality, this norm is at most the sum of the per-subsequence norms.
        """
        powers = np.zeros(len(self._hashes))
        slot_bounds = np.zeros(1 << _SLOT_BITS, np.float32)
        degree = self._kernel.degree
        positive_weights = np.maximum(weights, 0)
        for group, (landmarks, posting_weights) in enumerate(self._postings, 1):
            powers[self._groups == group] = (
                positive_weights[landmarks] * posting_weights**degree
            ).sum(axis=0)
        norms = (powers ** (1 / degree) * _ROUNDING_SAFETY_FACTOR).astype(np.float32)
        np.maximum.at(slot_bounds, self._hashes >> 32 - _SLOT_BITS, norms)
        sums = np.zeros(len(strings.offsets) - 1)
        for batch in iter_batch_slices(strings.offsets, _CHARACTERS_AT_ONCE):
            sums[batch] = self._kernel.weighted_sums(strings.part(batch), slot_bounds)
        return sums**degree

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection from similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(self.similarities(self.strings)))
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _add_products(
        self,
        sums: np.ndarray,
        hashes: np.ndarray,
        weights: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Accumulate the weight products of shared subsequences into ``sums``, which has one row per landmark."""
        entries = _take_unchecked(self._slot_starts, hashes >> 32 - _SLOT_BITS).astype(
            np.intp
        )
        collisions = np.flatnonzero(_take_unchecked(self._hashes, entries) < hashes)
        entries[collisions] = np.searchsorted(self._hashes[:-1], hashes[collisions])
        groups = _take_unchecked(self._groups, entries) * (
            _take_unchecked(self._hashes, entries) == hashes
        )
        order = np.argsort(groups, kind="stable")
        ends = np.searchsorted(
            _take_unchecked(groups, order),
            np.arange(len(self._postings) + 1, dtype=np.uint8),
            "right",
        )
        cols = _take_unchecked(self._places, _take_unchecked(entries, order))
        string_ids = _take_unchecked(string_ids, order)
        weights = _take_unchecked(weights, order).astype(float)
        for (landmarks, posting_weights), group_slice in zip(
            self._postings, map(slice, ends, ends[1:])
        ):
            flat_indices = _take_unchecked(landmarks * sums.shape[1], cols[group_slice])
            products = _take_unchecked(posting_weights, cols[group_slice])
            flat_indices += string_ids[group_slice]
            products *= weights[group_slice]
            # View as built-in dtypes: an unpickled array has its own dtype copy, which makes add.at much slower.
            np.add.at(
                sums.ravel(),
                flat_indices.ravel().view(np.int64),
                products.ravel().view(np.float64),
            )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` using NumPy's fastest path. The indices must be in bounds."""
    return values.take(indices, axis=-1, mode="wrap")
