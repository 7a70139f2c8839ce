"""Byte-level BPE encoding and decoding using a token rank table. Neither requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    segment_sum,
    to_binary_array,
    to_list_array,
)
from formbook.llm.frames import Columns, with_computed_columns, sanitize_text
from formbook.llm.memo import MEMO_BLOCK_BYTES, MemoizedFunction, encode_by_chunk
from formbook.llm.pair_merging import PairMerger
from formbook.llm.texts import TextBatch

# The pre-tokenisation pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """BPE token ranks and a split pattern whose matches are encoded separately. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self._merger = PairMerger(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each string as token ids. Matches that are already in the vocabulary skip BPE merging."""
        matches = list(
            map(
                regex.compile(self.pattern).findall,
                strings.cast(pa.large_string()).to_numpy(False),
            )
        )
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        merged = self._merger.merge(TextBatch.of(pieces.dictionary.filter(~in_vocab)))
        ids = pa.concat_arrays(
            [
                merged,
                to_list_array(vocab_ids.drop_null(), np.arange(in_vocab.sum() + 1)),
            ]
        )
        positions = (
            np.where(in_vocab, len(merged) + np.cumsum(in_vocab), np.cumsum(~in_vocab))
            - 1
        )
        ids = ids.take(positions[pieces.indices.to_numpy()])
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
            ],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if any id is null or out of vocabulary."""
        ids, lengths = from_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, offsets = from_binary_array(tokens)
        decoded = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
        if not tokens.null_count:
            return decoded
        unknown_counts = segment_sum(
            tokens.is_null().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )
        return pc.if_else(unknown_counts == 0, decoded, None)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` as an integer array or, if ``packed`` is set, as little-endian uint32 binary.

    ``round_trip`` also decodes the ids in the same pass and adds the bytes as ``decoded``. Null and empty
    texts produce no ids. Invalid UTF-8 is encoded as U+FFFD. Each row is encoded independently.
    """

    def encode_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_encode = MemoizedFunction(vocabulary.encode)
        for block in blocks:
            if vocabulary.pattern == SPLIT_PATTERN:
                ids = encode_by_chunk(TextBatch.of(block["text"]), cached_encode)
            else:
                ids = vocabulary.encode(block["text"])
            yield {
                "token_ids": pack_ids(ids) if packed else ids,
                "decoded": round_trip and vocabulary.decode(ids),
            }

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}" + (
        ", decoded binary" if round_trip else ""
    )
    return with_computed_columns(
        docs,
        encode_partition,
        output_schema,
        MEMO_BLOCK_BYTES,
        text=sanitize_text(text_column),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids from :func:`encode` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list with a null, unknown or truncated id decodes to null.
    """

    def decode_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            ids = block["ids"]
            yield {
                "decoded": vocabulary.decode(
                    ids if pa.types.is_list(ids.type) else unpack_ids(ids)
                )
            }

    return with_computed_columns(
        df, decode_partition, "decoded binary", ids=F.col(ids_column)
    )


def pack_ids(id_lists: pa.Array) -> pa.Array:
    ids, lengths = from_list_array(id_lists)
    return to_binary_array(
        ids.to_numpy().astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
    )


def unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = from_binary_array(packed)
    # Pad truncated ids with 0xFF so they become negative and are treated as unknown.
    pad_lengths = -np.diff(offsets) % 4
    data = np.insert(data, np.repeat(offsets[1:], pad_lengths), 0xFF)
    return to_list_array(
        data.view("<i4"), (offsets + lengths_to_offsets(pad_lengths)) // 4
    )
