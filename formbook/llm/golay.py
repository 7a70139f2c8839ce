"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word's keys are the indices of the codewords within distance 4: its nearest codeword and, if that is at
distance exactly 3, five more. These are the codewords that the word and its one-bit neighbours decode to, so

- words within distance 2 share a key, that of an intermediate word;
- words within distance 1 each have the other's nearest codeword among their keys.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_KEYS = 6
NO_KEY = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayCode:
    def __init__(self) -> None:
        """Build the syndrome table for error patterns of up to four bits, in ascending order of Hamming weight."""
        error_positions = (
            positions
            for weight in range(5)
            for positions in combinations(range(WORD_BITS), weight)
        )
        patterns = np.array(
            [
                sum(1 << position for position in positions)
                for positions in error_positions
            ]
        )
        self._errors = np.full((1 << _CHECK_BITS, MAX_KEYS), NO_KEY)
        pattern_counts = np.zeros(1 << _CHECK_BITS, int)
        for pattern, syndrome in zip(patterns, _syndromes(patterns)):
            self._errors[syndrome, pattern_counts[syndrome]] = pattern
            pattern_counts[syndrome] += 1

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return a row of codeword indices for each word, nearest first and padded with ``NO_KEY``."""
        errors = self._errors[_syndromes(words)]
        return np.where(
            errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS
        )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
