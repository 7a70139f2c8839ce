"""A bit-level text model based on logistic context mixing (Mahoney, 2005).

- Six predictors count the zeros and ones that follow each context: the previous 0 to 5 bytes plus the bit
  prefix of the current byte. Exact counts are kept for every context in the training text.
- A mixer computes a weighted sum of their log odds. A gate selects the weights based on the longest
  observed context, its count, and the bit position within the byte.
- An adaptive probability map (APM) refines the mixed log odds, conditioned on the bit prefix.

The mixer and APM are trained online in mini-batches. An n-gram is a byte and the five preceding bytes,
packed into one big-endian integer; the prediction for a byte depends only on its n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np

from formbook.llm.arrays import sliding_uint64_view, lengths_to_offsets
from formbook.llm.learning import sigmoid
from formbook.llm.texts import BLOCK_BYTES, TextBatch

ORDERS = 6
END = ord("\n")

_PSEUDO_COUNT = 0.2
_CONFIDENCE_THRESHOLDS = (2, 4, 16, 128)
_NUM_GATES = (ORDERS + 1) * (len(_CONFIDENCE_THRESHOLDS) + 1) * 8
_MAP_LOGIT_LIMIT = 12
_MAP_KNOTS = 2 * _MAP_LOGIT_LIMIT + 2
_GRAMS_AT_ONCE = 2 * BLOCK_BYTES
_GRAMS_PER_STEP = 1_024
_GRAMS_PER_LOOKUP = 16 * _GRAMS_PER_STEP
_PRIOR_CURVATURE = 30.0
_MAX_STEP_SIZE = 0.25
_BIT_POSITIONS = np.arange(8)


def extract_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and offsets of the normalised texts: lowercased, single-spaced and terminated by ``END``.

    A very long text is split across several batches.
    """
    normalized = texts.lower_ascii().words().joined()
    data = np.insert(normalized.data, normalized.offsets[1:], END)
    offsets = normalized.offsets + np.arange(texts.count + 1)
    windows = sliding_uint64_view(np.append(np.zeros(ORDERS - 1, np.uint8), data), ">")[
        : len(data)
    ]
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        ngrams = windows[start : start + _GRAMS_AT_ONCE] >> 64 - 8 * ORDERS
        for position in range(ORDERS - 1):
            indices = offsets[:-1][np.diff(offsets) > position] + position - start
            ngrams[indices[(indices >= 0) & (indices < len(ngrams))]] &= (
                256 ** (position + 1) - 1
            )
        yield ngrams.view(np.int64), np.clip(offsets - start, 0, len(ngrams))


def suffix_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's last byte and ``order`` context bytes, prefixed with a marker bit that encodes the length."""
    marker = 256 ** (order + 1)
    return ngrams & marker - 1 | marker


class CountTable(Protocol):
    def bit_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones, each indexed by order, n-gram and bit position in the last byte."""


class SuffixCounts:
    """In-memory count table. Keys with the same bit prefix sort contiguously, so each bit count is a range sum."""

    def __init__(self, suffixes: np.ndarray, counts: np.ndarray):
        order = np.argsort(suffixes)
        self._suffixes = suffixes[order]
        self._before = lengths_to_offsets(counts[order])

    def bit_counts(self, ngrams: np.ndarray) -> np.ndarray:
        counts = np.empty((2, ORDERS, len(ngrams), 8))
        for order in range(ORDERS):
            keys, inverse = np.unique(suffix_keys(ngrams, order), return_inverse=True)
            low = self._below(keys & ~0xFF)
            high = self._below((keys | 0xFF) + 1)
            key_counts = np.empty((2, len(keys), 8))
            for position in range(8):
                bit = 0x80 >> position
                middle = self._below(keys & -bit | bit)
                is_one = keys & bit > 0
                key_counts[0, :, position], key_counts[1, :, position] = (
                    middle - low,
                    high - middle,
                )
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
            counts[:, order] = key_counts.take(inverse, axis=1)
        return counts

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self._suffixes, keys)]


class MixerInputs(NamedTuple):
    """Predictor log odds, gate indices, bit prefixes and target bits for one mini-batch."""

    log_odds: np.ndarray
    gates: np.ndarray
    so_far: np.ndarray
    bits: np.ndarray


class ContextMixer(NamedTuple):
    table: CountTable
    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls, table: CountTable) -> ContextMixer:
        """Initialise each gate with most weight on the longest observed context and the rest on the next shorter one."""
        max_order = np.arange(_NUM_GATES)[:, None] // (_NUM_GATES // (ORDERS + 1)) - 1
        weights = 0.7 * (np.arange(ORDERS) == max_order) + 0.3 * (
            np.arange(ORDERS) == max_order - 1
        )
        return cls(table, weights, np.zeros(256 * _MAP_KNOTS))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Probabilities sum to 1 over all 256 byte values."""
        lengths = np.empty(len(ngrams))
        for batch_slice, inputs in self.consult(ngrams):
            refined_logits = self.refine(self.mix(inputs), inputs)[0]
            nats = np.logaddexp(0, refined_logits * (1 - 2 * inputs.bits))
            lengths[batch_slice] = nats.reshape(-1, 8).sum(axis=1) / np.log(2)
        return lengths

    def consult(
        self, ngrams: np.ndarray, counted: bool = False
    ) -> Iterator[tuple[slice, MixerInputs]]:
        """Yield the slice and mixer inputs for each mini-batch of n-grams.

        If ``counted`` is set, each bit's own occurrence is subtracted from the counts (leave-one-out).
        """
        for start in range(0, len(ngrams), _GRAMS_PER_LOOKUP):
            counts = self.table.bit_counts(ngrams[start : start + _GRAMS_PER_LOOKUP])
            for offset in range(0, counts.shape[2], _GRAMS_PER_STEP):
                batch_slice = slice(start + offset, start + offset + _GRAMS_PER_STEP)
                zeros, ones = counts[:, :, offset : offset + _GRAMS_PER_STEP].reshape(
                    2, ORDERS, -1
                )
                yield batch_slice, self._evidence(
                    ngrams[batch_slice], zeros, ones, counted
                )

    @staticmethod
    def _evidence(
        ngrams: np.ndarray, zeros: np.ndarray, ones: np.ndarray, counted: bool
    ) -> MixerInputs:
        with_marker = (ngrams & 0xFF | 0x100)[:, None]
        prefixes = (with_marker >> 8 - _BIT_POSITIONS).ravel()
        bits = (with_marker >> 7 - _BIT_POSITIONS & 1).ravel()
        if counted:
            zeros = np.maximum(zeros - (bits == 0), 0)
            ones = np.maximum(ones - (bits == 1), 0)
        totals = zeros + ones
        depth = (
            ((totals > 0) * np.arange(1, ORDERS + 1, dtype=np.int8)[:, None])
            .max(axis=0)
            .astype(np.int64)
        )
        context_counts = totals[depth - 1, np.arange(len(bits))]
        confidence = sum(
            context_counts >= threshold for threshold in _CONFIDENCE_THRESHOLDS
        )
        gates = (depth * (len(_CONFIDENCE_THRESHOLDS) + 1) + confidence) * 8 + np.tile(
            _BIT_POSITIONS, len(ngrams)
        )
        return MixerInputs(
            np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)),
            gates,
            prefixes,
            bits,
        )

    def mix(self, inputs: MixerInputs) -> np.ndarray:
        return sum(
            weights[inputs.gates] * log_odds
            for weights, log_odds in zip(self.weights.T, inputs.log_odds)
        )

    def refine(
        self, logits: np.ndarray, inputs: MixerInputs
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM and return the refined log odds, lower knot indices and interpolation fractions."""
        position = (
            np.clip(logits, -_MAP_LOGIT_LIMIT, _MAP_LOGIT_LIMIT) + _MAP_LOGIT_LIMIT
        )
        lower = position.astype(np.int64)
        knots = inputs.so_far * _MAP_KNOTS + lower
        fraction = position - lower
        return (
            logits
            + (1 - fraction) * self.refinements[knots]
            + fraction * self.refinements[knots + 1],
            knots,
            fraction,
        )


class OnlineLearner:
    """Trains a mixer with online Newton steps, which shrink as the loss curvature accumulates."""

    def __init__(self, table: CountTable):
        self.model = ContextMixer.untrained(table)
        self.gate_curvature = np.tile(
            _PRIOR_CURVATURE * np.eye(ORDERS), (_NUM_GATES, 1, 1)
        )
        self.map_curvature = np.full(len(self.model.refinements), _PRIOR_CURVATURE)

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Update the model on n-grams from the training text, weighted by their occurrence ``counts``."""
        for batch_slice, inputs in self.model.consult(ngrams, counted=True):
            logits = self.model.mix(inputs)
            sample_weights = np.repeat(counts[batch_slice], 8)
            self._adjust_map(inputs, logits, sample_weights)
            self._adjust_weights(inputs, sigmoid(logits), sample_weights)

    def _adjust_weights(
        self, inputs: MixerInputs, probs: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        def sum_by_gate(rows: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(inputs.gates, row, _NUM_GATES) for row in rows]
            )

        weighted = sample_weights * probs * (1 - probs) * inputs.log_odds
        self.gate_curvature += np.stack(
            [sum_by_gate(weighted * row) for row in inputs.log_odds], axis=1
        )
        gradient = sum_by_gate(sample_weights * (probs - inputs.bits) * inputs.log_odds)
        step = np.linalg.solve(self.gate_curvature, gradient[:, :, None])[:, :, 0]
        self.model.weights[:] -= step / np.maximum(
            1, np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP_SIZE
        )

    def _adjust_map(
        self, inputs: MixerInputs, logits: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        refined_logits, knots, fraction = self.model.refine(logits, inputs)
        probs = sigmoid(refined_logits)
        size = len(self.map_curvature)

        def sum_by_knot(values: np.ndarray) -> np.ndarray:
            return np.bincount(knots, values * (1 - fraction), size) + np.bincount(
                knots + 1, values * fraction, size
            )

        self.map_curvature += sum_by_knot(sample_weights * probs * (1 - probs))
        step = sum_by_knot(sample_weights * (probs - inputs.bits)) / self.map_curvature
        self.model.refinements[:] -= np.clip(step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE)
