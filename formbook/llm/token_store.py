"""Read and write a tokenized corpus as ORC files sorted by document id.

Each row holds a document's id and its list of token ids. ORC run-length encodes the token ids, list lengths
and document ids. Stripes can be read in parallel, and reads filtered by document id skip files, stripes
and row groups using min/max statistics and Bloom filters.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from formbook.llm.frames import (
    Columns,
    with_computed_columns,
    store,
    utf8_bytes,
    sanitize_text,
)
from formbook.llm.memo import (
    MEMO_BLOCK_BYTES,
    MemoizedFunction,
    chunk_boundary_mask,
    encode_by_chunk,
)
from formbook.llm.texts import TextBatch
from formbook.operators.ordering import running_sums

SCHEMA = "doc_id long, token_ids array<int>"

_CHUNKS_PER_CALL = 256
_MIN_TEXT_BYTES_PER_FILE = 2**20


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding the text with a ``tokenizers`` file, appending ``end_id`` if given.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text. A null
    or empty text produces only the end id. The tokenizer file is needed only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    use_chunk_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json, use_chunk_cache)
            token_ids, lengths = from_list_array(encode(batch["text"]))
            if end_id is not None:
                token_ids = np.insert(token_ids.to_numpy(), np.cumsum(lengths), end_id)
                lengths = lengths + 1
            yield {"token_ids": to_list_array(token_ids, lengths_to_offsets(lengths))}

    return with_computed_columns(
        docs,
        tokenize_batches,
        "token_ids array<int>",
        MEMO_BLOCK_BYTES,
        text=sanitize_text(text_column),
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int | None = None,
    text_bytes_per_file: int = 64 * 2**20,
    stripe_bytes: int = 16 * 2**20,
    row_index_stride: int = 1_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize ``docs`` and write them to the new directory ``path``, sorted by id across and within files.

    Null ids sort first, and duplicate rows are preserved. The shuffle happens before tokenization because
    texts are smaller than their token ids.
    """
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    text_bytes = texts_df.agg(F.sum(F.length(utf8_bytes("text")))).first()[0] or 0
    min_files = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        1 + text_bytes // _MIN_TEXT_BYTES_PER_FILE,
    )
    num_files = max(min_files, 1 + text_bytes // text_bytes_per_file)
    # The text hash breaks ties between rows with the same id and lets range partitioning split them.
    sort_keys = ["doc_id", F.hash("text")]
    sorted_df = texts_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokenize(sorted_df, tokenizer_file, end_id).select(
        "doc_id", "token_ids"
    ).write.options(**options).orc(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id`` and ``token_ids``. Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def index_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Scan all token ids and compute each document's offset in the global token stream.

    ``start`` is the total token count of all preceding documents. ``ids_crc32`` is the checksum of the
    document's ``n_tokens`` token ids as little-endian unsigned 32-bit integers.
    """

    def compute_token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_ids, lengths = from_list_array(batch["ids"])
            token_ids_by_doc = np.split(
                token_ids.to_numpy().view("<u4"), np.cumsum(lengths)[:-1]
            )
            yield {
                "n_tokens": lengths,
                "ids_crc32": np.fromiter(map(zlib.crc32, token_ids_by_doc), np.int64),
            }

    row_position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    tokens_df = read_token_store(spark, path).withColumn("place", row_position)
    stats_df = with_computed_columns(
        tokens_df,
        compute_token_stats,
        "n_tokens long, ids_crc32 long",
        ids=F.col("token_ids"),
    ).drop("token_ids")
    totals_df = running_sums(
        store(stats_df, "token-counts"),
        [],
        ["doc_id", "place"],
        {"end": F.col("n_tokens")},
    )
    return totals_df.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes a chunk independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_word_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
            or has_word_markers
        )
        and all(token["special"] for token in config["added_tokens"])
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


def _build_encoder(
    tokenizer_json: str, use_chunk_cache: bool
) -> Callable[[pa.Array], pa.Array]:
    # Each task has one core, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    if not use_chunk_cache:
        return encode_texts

    # Byte-level tokens have one character per byte, so token lengths determine where each chunk's ids end.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(strings: pa.Array) -> pa.Array:
        """Encode chunks, concatenating them where safe because the tokenizer is fastest on continuous text."""
        chunks, token_ids = TextBatch.of(strings), []
        is_split_point = ~chunk_boundary_mask(chunks.data)[chunks.offsets]
        is_split_point[::_CHUNKS_PER_CALL] = True
        for text in (
            to_binary_array(chunks.data, chunks.offsets[is_split_point])
            .cast(pa.large_string())
            .to_pylist()
        ):
            token_ids.append(
                np.array(
                    tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    np.int32,
                )
            )
        token_ids = np.concatenate([np.zeros(0, np.int32), *token_ids])
        return to_list_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(token_lengths[token_ids]), chunks.offsets
            ),
        )

    cached_encoder = MemoizedFunction(encode_chunks)
    return lambda texts: encode_by_chunk(TextBatch.of(texts), cached_encoder)
