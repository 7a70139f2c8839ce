"""Vectorized 64-bit hashing of byte ranges and integer sequences."""

from __future__ import annotations

import numpy as np
import xxhash

from formbook.llm.arrays import sliding_uint64_view

SPARK_SEED = 42

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
_MAX_VECTORIZED_BYTES = 512
_RANGES_PER_BATCH = 16_384


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 33
    values *= _PRIME_2
    values ^= values >> 29
    values *= _PRIME_3
    values ^= values >> 32
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining its two (possibly overlapping) halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix(hashes[:-step] * _PRIME_1 + hashes[step:])
        span += step
    return hashes


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a fast linear hash of each sliding window of ``width`` symbols. Only the high bits are well mixed."""
    hashes = symbols.astype(np.uint64) * _PRIME_1
    span = 1
    multiplier = _PRIME_2
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span = span + step
        multiplier = multiplier * _PRIME_3 % 2**64
    return hashes


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SPARK_SEED
) -> np.ndarray:
    """Compute XXH64 of each ``data[start:end]``. The default seed matches Spark's ``xxhash64`` bit for bit."""
    lanes = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    long_indices = np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES)
    lengths[long_indices] = 0
    for batch_start in range(0, len(starts), _RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        hashes[batch] = _vectorized_xxh64(lanes, starts[batch], lengths[batch], seed)
    hashes[long_indices] = [
        xxhash.xxh64_intdigest(data[starts[i] : ends[i]], seed) for i in long_indices
    ]
    return hashes


def _vectorized_xxh64(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _PRIME_5) % 2**64, np.uint64)
    striped = np.flatnonzero(lengths >= _STRIPE_BYTES)
    if len(striped):
        state[striped] = _consume_stripes(
            lanes, starts[striped], lengths[striped] // _STRIPE_BYTES, seed
        )
    state += lengths.astype(np.uint64)

    remainder = lengths & (_STRIPE_BYTES - 1)
    remainder_start = starts + lengths - remainder
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(remainder >= offset + 8)
        state[idx] = (
            _rotate_left(
                state[idx] ^ _xxh64_round(0, lanes[remainder_start[idx] + offset]), 27
            )
            * _PRIME_1
            + _PRIME_4
        )

    tail = lanes[remainder_start + (remainder & ~7)]
    idx = np.flatnonzero(remainder & 4)
    state[idx] = (
        _rotate_left(state[idx] ^ (tail[idx] & 0xFFFFFFFF) * _PRIME_1, 23) * _PRIME_2
        + _PRIME_3
    )
    tail[idx] >>= 32
    for byte in range(3):
        idx = np.flatnonzero(remainder & 3 > byte)
        state[idx] = (
            _rotate_left(state[idx] ^ (tail[idx] >> 8 * byte & 0xFF) * _PRIME_5, 11)
            * _PRIME_1
        )
    return mix(state)


def _consume_stripes(
    lanes: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray, seed: int
) -> np.ndarray:
    initial = [
        (seed + offset) % 2**64
        for offset in (_PRIME_1 + _PRIME_2, _PRIME_2, 0, -_PRIME_1)
    ]
    accumulators = np.repeat(np.array(initial, np.uint64)[:, None], len(starts), axis=1)
    for stripe in range(stripe_counts.max()):
        idx = np.flatnonzero(stripe_counts > stripe)
        lane_offsets = (
            starts[idx]
            + stripe * _STRIPE_BYTES
            + np.arange(0, _STRIPE_BYTES, 8)[:, None]
        )
        accumulators[:, idx] = _xxh64_round(accumulators[:, idx], lanes[lane_offsets])
    state = sum(
        _rotate_left(acc, bits) for acc, bits in zip(accumulators, (1, 7, 12, 18))
    )
    for acc in accumulators:
        state = (state ^ _xxh64_round(0, acc)) * _PRIME_1 + _PRIME_4
    return state


def _xxh64_round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * _PRIME_2, 31) * _PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
