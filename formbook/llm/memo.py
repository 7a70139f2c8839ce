"""Memoization of expensive computations, so they run once per distinct word instead of once per occurrence."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.arrays import to_binary_array, to_list_array
from formbook.llm.texts import SPACE, TextBatch, is_space

MEMO_BLOCK_BYTES = 4 * 2**20

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters (U+0085 to U+3000).
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# An ASCII letter or digit followed by a visible ASCII character of another class. No pre-token crosses this boundary.
_PRETOKEN_END_PATTERN = re.compile(rb"[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])")
_LONG_CHUNK_BYTES = 4_096


class MemoizedFunction:
    """Wraps a vectorized string function and caches its result per distinct string, up to ``max_bytes`` in total."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        slots = np.full(len(distinct) + 1, -1)
        slots[pc.index_in(self._keys, distinct).fill_null(len(distinct)).to_numpy()] = (
            np.arange(len(self._keys))
        )
        misses = np.flatnonzero(slots[:-1] < 0)
        slots[misses] = len(self._keys) + np.arange(len(misses))

        new_keys = distinct.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        if self._keys.nbytes + new_keys.nbytes + values.nbytes <= self._max_bytes:
            self._keys, self._values = pa.concat_arrays([self._keys, new_keys]), values
        return values.take(slots[encoded.indices.to_numpy()])


def chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, from 0 to ``len(data)``, where whitespace follows non-whitespace.

    Splitting or concatenating text at these boundaries preserves its tokenization, provided the split
    pattern has no lookbehind and never matches across a boundary.
    """
    candidates = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > SPACE)) + 2
    after_unicode_space = (data[candidates - 1] >= 0x80) & np.isin(
        data[candidates - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~after_unicode_space]] = True
    return is_boundary


def encode_by_chunk(
    texts: TextBatch, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each chunk (a word with its leading whitespace) and concatenate the token ids per text."""
    is_boundary = chunk_boundary_mask(texts.data)
    is_boundary[texts.offsets] = True
    is_boundary[
        list(_find_long_chunk_splits(texts.data, np.flatnonzero(is_boundary)))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    token_ids = encode(to_binary_array(texts.data, boundaries))
    return to_list_array(
        token_ids.values,
        token_ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
    )


def _find_long_chunk_splits(data: np.ndarray, boundaries: np.ndarray) -> Iterator[int]:
    """Yield additional split offsets within oversized chunks.

    Minified code and encoded files can contain megabytes without whitespace, too much to encode at once.
    """
    view = memoryview(data)
    for chunk_idx in np.flatnonzero(np.diff(boundaries) > _LONG_CHUNK_BYTES):
        start, end = boundaries[chunk_idx : chunk_idx + 2]
        while match := _PRETOKEN_END_PATTERN.search(
            view, start + _LONG_CHUNK_BYTES, end
        ):
            start = match.end()
            yield start
