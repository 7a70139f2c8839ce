"""Byte-pair merging with a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits,
so the root identifies the leftmost lowest-rank pair. Merging a pair updates three leaves: those of its two
tokens and that of the preceding live token. A piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from formbook.llm.arrays import lengths_to_offsets, to_list_array
from formbook.llm.texts import TextBatch

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_RANK = 2**30
_NO_PAIR = _NO_RANK << _POSITION_BITS
_TOMBSTONE = -1
_LEAVES_PER_BATCH = 2**16
_MIN_VECTORIZED_BATCH_SIZE = 12


class MinSegmentTrees:
    """A batch of min segment trees with vectorized queries and updates. All have the same power-of-two leaf count."""

    def __init__(self, leaves: np.ndarray):
        self.width = leaves.shape[1]
        levels = [leaves]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self.nodes = np.concatenate([levels[0], *levels], axis=1).ravel()

    def minimum(self, tree_indices: np.ndarray) -> np.ndarray:
        return self.nodes[2 * self.width * tree_indices + 1]

    def update(
        self,
        tree_indices: np.ndarray,
        leaf_indices: np.ndarray,
        values: np.ndarray | int,
    ) -> None:
        base = 2 * self.width * tree_indices
        node = leaf_indices + self.width
        self.nodes[base + node] = values
        for _ in range(self.width.bit_length() - 1):
            values = np.minimum(values, self.nodes[base + (node ^ 1)])
            node >>= 1
            self.nodes[base + node] = values


class PairMerger:
    """Merges adjacent tokens, lowest rank first, until no pair forms a token in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing:
            raise ValueError(
                f"a byte-level vocabulary needs every single byte, but lacks {len(missing)} of them"
            )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), _NO_RANK])

    def merge(self, pieces: TextBatch) -> pa.Array:
        """Return the token ids of each piece. Pieces of similar length are batched, with one merge each per step."""
        tokens = self._byte_ids[pieces.data]
        lengths = pieces.lengths
        # Pad each piece with at least one extra leaf so that its last token has a right neighbour.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]):
            bucket = np.flatnonzero(heights == height)
            positions = np.arange(2 ** int(height))
            for batch in np.array_split(
                bucket,
                min(len(bucket), 1 + len(bucket) * len(positions) // _LEAVES_PER_BATCH),
            ):
                is_token = positions < lengths[batch, None]
                token_indices = (pieces.offsets[batch, None] + positions)[is_token]
                padded_tokens = np.full(is_token.shape, _TOMBSTONE)
                padded_tokens[is_token] = tokens[token_indices]
                self._merge_rows(padded_tokens)
                tokens[token_indices] = padded_tokens[is_token]
        is_live = tokens != _TOMBSTONE
        return to_list_array(
            tokens[is_live].astype(np.int32),
            lengths_to_offsets(is_live)[pieces.offsets],
        )

    def _merge_rows(self, padded_tokens: np.ndarray) -> None:
        n_rows, width = padded_tokens.shape
        tokens = padded_tokens.reshape(-1)
        positions = np.tile(np.arange(width), n_rows)
        prev_pos = (positions - 1) % width
        next_pos = positions + 1
        trees = MinSegmentTrees(
            self._leaves(tokens, np.roll(tokens, -1), positions).reshape(
                padded_tokens.shape
            )
        )
        active_rows = np.arange(n_rows)
        while len(active_rows) >= _MIN_VECTORIZED_BATCH_SIZE:
            best_pairs = trees.minimum(active_rows)
            active_rows = active_rows[best_pairs < _NO_PAIR]
            best_pairs = best_pairs[best_pairs < _NO_PAIR]
            base = active_rows * width
            pos = best_pairs & _POSITION_MASK
            merged_ids = best_pairs >> _POSITION_BITS
            left = prev_pos[base + pos]
            removed = next_pos[base + pos]
            right = next_pos[base + removed]
            tokens[base + pos], tokens[base + removed] = merged_ids, _TOMBSTONE
            next_pos[base + pos], prev_pos[base + right] = right, pos
            trees.update(active_rows, removed, _NO_PAIR)
            trees.update(
                active_rows, pos, self._leaves(merged_ids, tokens[base + right], pos)
            )
            trees.update(
                active_rows, left, self._leaves(tokens[base + left], merged_ids, left)
            )
        for row in active_rows:
            self._finish(
                *(
                    memoryview(arr.reshape(n_rows, -1)[row])
                    for arr in (tokens, prev_pos, next_pos, trees.nodes)
                )
            )

    def _finish(
        self,
        tokens: memoryview,
        prev_pos: memoryview,
        next_pos: memoryview,
        nodes: memoryview,
    ) -> None:
        """Finish merging one piece with a scalar loop, once too few pieces remain to benefit from vectorization."""

        def update_leaf(pos: int, left_id: int, right_id: int) -> None:
            node = len(tokens) + pos
            value = (
                self._ranks.get(left_id << 32 | right_id, _NO_RANK) << _POSITION_BITS
                | pos
            )
            while node and nodes[node] != value:
                nodes[node] = value
                value = min(value, nodes[node ^ 1])
                node >>= 1

        while nodes[1] < _NO_PAIR:
            merged_id, pos = divmod(nodes[1], _POSITION_MASK + 1)
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            tokens[pos], tokens[removed] = merged_id, _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            update_leaf(removed, _TOMBSTONE, _TOMBSTONE)
            update_leaf(pos, merged_id, tokens[right])
            update_leaf(left, tokens[left], merged_id)

    def _leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._pair_ranks[self._pairs.get_indexer(left_ids << 32 | right_ids)]
            << _POSITION_BITS
            | positions
        )
