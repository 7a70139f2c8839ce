"""Remove every long byte string that occurs more than once, using suffix arrays.

1. Split the corpus into 1 MiB shards. Each shard's suffix and LCP arrays identify the duplicate windows
   within that shard.
2. Assign each window an anchor (minimizer): the start of its 32-byte substring with the smallest hash.
   Identical windows always have identical anchors. A shard emits only the suffixes that start at anchors,
   about 1%, in suffix-array order. Each carries a piece: the text of the windows anchored there.
3. In each partition, merge the sorted suffixes from all shards by binary search to group equal anchors.
   Identical pieces are duplicates in full. Pieces that share only the anchor form a new shard, whose suffix
   array identifies their duplicate windows.

Shards are never compared pairwise, so the work scales linearly with corpus size. A hot anchor, one with many
distinct pieces (such as a boilerplate phrase), would skew its partition. Its windows are instead shuffled
individually as SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    interval_mask,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_duplicate_indices,
    runs,
    iter_batch_slices,
    segment_sum,
    to_binary_array,
)
from formbook.llm.exchange import (
    ROUTE_COLUMN,
    rebatch,
    shuffle_records,
    partition_count,
)
from formbook.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    with_computed_columns,
    join_by_document,
    sort_by_document_key,
    select_keyed_texts,
    map_blocks,
    numbers,
    store,
    temp_column_name,
    utf8_bytes,
)
from formbook.llm.hashing import mix, rolling_hashes, xxh64
from formbook.llm.suffix_array import compute_lcp_array, merge_sorted_runs, suffix_array
from formbook.llm.texts import BLOCK_BYTES, TextBatch

_ANCHOR_BYTES = 32
_POSITION_BITS = 24
_TEXT_BYTES_PER_PARTITION = 8 * 2**20
_PIECE_BYTES_PER_BATCH = 32 * 2**20
_SAMPLES_PER_HOT_ANCHOR = 32
_HOT_ANCHOR_SLOT_BITS = 26
_PASSING = -1
_SPAN_SCHEMA = "doc long, tag int, position int, windows int"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, repeated tinyint, lead int, body binary"


class _Shard(NamedTuple):
    """A batch of whole texts, or a slice of one long text starting at byte offset ``origin``."""

    keys: pa.RecordBatch
    texts: TextBatch
    origin: np.ndarray

    def spans(
        self, starts: np.ndarray, window_counts: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Convert runs of windows from shard offsets to document keys and positions."""
        text_indices = np.searchsorted(self.texts.offsets, starts, "right") - 1
        positions = (
            starts - self.texts.offsets[text_indices] + self.origin[text_indices]
        )
        key_columns = {
            name: self.keys[name].take(text_indices) for name in DOCUMENT_KEY
        }
        return {**key_columns, "position": positions, "windows": window_counts}


class _Pieces(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    firsts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


class _SparseHashBitmap(NamedTuple):
    """A bitmap over the high bits of hashes, stored as its nonzero words (about a million at most) and their indices."""

    numbers: np.ndarray
    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, bit_indices = np.divmod(
            (hashes >> 64 - _HOT_ANCHOR_SLOT_BITS).astype(np.int64), 64
        )
        positions = np.searchsorted(self.numbers, word_indices)
        return (self.numbers[positions] == word_indices) & (
            self.words[positions] >> bit_indices & 1 == 1
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    crowd: int = 4_096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings, adding ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs elsewhere, in the same
    text or another. All occurrences are removed, including the first. Substrings are matched against the
    original input, and removals may split a multibyte character. ``n_spans`` counts the maximal removed runs.
    Anchors with more than about ``crowd`` distinct pieces are split to avoid skew; this does not affect results.

    Null texts are treated as empty. Duplicate rows count as repeats of each other. Rows with a null id are
    excluded from matching.
    """
    repeats_column = temp_column_name()

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            spans, span_counts = from_list_array(batch["repeats"])
            starts = (
                np.repeat(texts.offsets[:-1], span_counts)
                + spans.field("position").to_numpy()
            )
            removal_mask = interval_mask(
                len(texts.data),
                starts,
                starts + spans.field("windows").to_numpy() + min_bytes - 1,
            )
            deduped_texts = texts.without(removal_mask)
            yield {
                "n_bytes": texts.lengths,
                "n_removed": texts.lengths - deduped_texts.lengths,
                "n_spans": texts.split(~removal_mask).per_text,
                "kept_bytes": deduped_texts.to_arrow(),
            }

    repeats_df = store(
        find_repeated_bytes(docs, min_bytes, crowd, id_column, text_column),
        "repeated-bytes",
    )
    joined_df = join_by_document(
        docs, repeats_df, repeats_column, id_column, text_column
    )
    added_schema = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    return with_computed_columns(
        joined_df,
        deduplicate_batches,
        added_schema,
        text=utf8_bytes(text_column),
        repeats=F.col(repeats_column),
    ).drop(repeats_column)


def find_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    crowd: int = 4_096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return runs of ``windows`` duplicate substrings starting at byte ``position`` of ``doc``. Runs may overlap."""
    if not 1 <= min_bytes <= BLOCK_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {BLOCK_BYTES}")
    texts_df = select_keyed_texts(docs, id_column, text_column)
    (text_bytes,) = texts_df.agg(F.sum(F.length("text"))).first()
    num_partitions = partition_count(
        texts_df, text_bytes or 0, _TEXT_BYTES_PER_PARTITION
    )
    hot_anchors = _find_hot_anchors(texts_df, min_bytes, crowd)

    def emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches, min_bytes):
            for hashes, pieces in _emit_shuffle_records(shard, min_bytes, hot_anchors):
                yield {ROUTE_COLUMN: hashes % num_partitions, **pieces}

    def merge_by_anchor(pieces: pa.RecordBatch) -> pa.RecordBatch:
        return pieces.take(merge_sorted_runs(_anchor_bytes(pieces, min_bytes)))

    shuffled_pieces = shuffle_records(
        sort_by_document_key(texts_df),
        emit_pieces,
        _PIECE_SCHEMA,
        num_partitions,
        merge_by_anchor,
    )
    return shuffled_pieces.map(
        lambda batches: _find_repeats_across_shards(batches, min_bytes), _SPAN_SCHEMA
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[_Shard]:
    """Yield shards. An oversized batch holds a single text, split with overlap so each window is in exactly one shard."""
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        for start in range(0, len(texts.data) - window_size + 1, BLOCK_BYTES):
            yield _Shard(
                batch,
                texts.between(start, start + BLOCK_BYTES + window_size - 1),
                np.full(texts.count, start),
            )


def _find_repeats_within_shard(
    texts: TextBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array, a mask of repeated windows, and the same mask without first occurrences."""
    suffix_order = suffix_array(texts.data, window_size)
    matches_previous = (
        compute_lcp_array(texts.data, suffix_order, window_size) == window_size
    )
    match_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    is_window_start = _window_start_mask(texts, window_size)[
        suffix_order[match_indices]
    ]
    positions = suffix_order[match_indices[is_window_start]]
    group_ids = np.cumsum(~matches_previous[match_indices])[is_window_start]
    group_starts, group_sizes = runs(group_ids)
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[positions[np.repeat(group_sizes > 1, group_sizes)]] = True
    is_later_occurrence = is_repeated.copy()
    is_later_occurrence[np.minimum.reduceat(positions, group_starts)] = False
    return suffix_order, is_repeated, is_later_occurrence


def _window_start_mask(texts: TextBatch, window_size: int) -> np.ndarray:
    return interval_mask(
        len(texts.data),
        texts.offsets[:-1],
        np.maximum(texts.offsets[:-1], texts.offsets[1:] - window_size + 1),
    )


def _split_by_anchor(texts: TextBatch, window_size: int) -> _Pieces:
    anchor_size = min(_ANCHOR_BYTES, window_size)
    hashes = rolling_hashes(texts.data, anchor_size)
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS
    span = 1
    num_candidates = window_size - anchor_size + 1
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    window_starts = np.flatnonzero(_window_start_mask(texts, window_size))
    run_starts, window_counts = runs(minimizers[window_starts])
    anchors = (
        minimizers[window_starts[run_starts]] & (1 << _POSITION_BITS) - 1
    ).astype(np.int64)
    return _Pieces(
        window_starts[run_starts], window_counts, anchors, mix(hashes[anchors])
    )


def _find_hot_anchors(
    texts_df: DataFrame, window_size: int, crowd: int
) -> _SparseHashBitmap:
    """Detect hot anchors from a sample of documents. False positives affect only performance."""

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches, window_size):
            pieces = _split_by_anchor(shard.texts, window_size)
            body_hashes = xxh64(
                shard.texts.data,
                pieces.firsts,
                pieces.firsts + pieces.windows + window_size - 1,
            )
            yield {
                "anchor": pieces.hashes.view(np.int64),
                "body": body_hashes.view(np.int64),
            }

    sample_df = texts_df.where(
        F.pmod(F.xxhash64("doc"), F.lit(max(1, crowd // _SAMPLES_PER_HOT_ANCHOR))) == 0
    )
    bitmap_df = (
        map_blocks(sample_df, hash_pieces, "anchor long, body long")
        .groupBy("anchor")
        .agg(F.count_distinct("body").alias("pieces"))
        .where(F.col("pieces") >= min(crowd, _SAMPLES_PER_HOT_ANCHOR))
        .select(
            F.shiftrightunsigned("anchor", 64 - _HOT_ANCHOR_SLOT_BITS).alias("slot")
        )
        .groupBy(F.expr("slot DIV 64 AS word"))
        .agg(F.expr("BIT_OR(SHIFTLEFT(1L, INT(slot % 64))) AS bits"))
    )
    word_indices, bits = numbers(bitmap_df.toArrow().sort_by("word"), "word", "bits")
    return _SparseHashBitmap(
        np.append(word_indices, 1 << _HOT_ANCHOR_SLOT_BITS), np.append(bits, 0)
    )


def _emit_shuffle_records(
    shard: _Shard, window_size: int, hot_anchors: _SparseHashBitmap
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield a shard's records as three sorted runs, each with its partitioning hashes."""
    data = shard.texts.data
    suffix_order, is_repeated, is_later_occurrence = _find_repeats_within_shard(
        shard.texts, window_size
    )
    pieces = _split_by_anchor(shard.texts, window_size)

    def build_records(
        starts: np.ndarray,
        window_counts: np.ndarray,
        bodies: pa.Array,
        anchor_offsets=0,
        is_known_repeat=False,
    ) -> Columns:
        zeros = np.zeros(len(starts), np.int64)
        return {
            **shard.spans(starts, window_counts),
            "repeated": zeros + is_known_repeat,
            "lead": zeros + anchor_offsets,
            "body": bodies,
        }

    # Duplicates within the shard are already confirmed, so they pass straight through to the result.
    local_repeats = shard.texts.split(~is_repeated)
    placeholders = pa.repeat(
        pa.scalar(bytes(_ANCHOR_BYTES), pa.large_binary()), len(local_repeats.starts)
    )
    yield mix(local_repeats.starts), build_records(
        local_repeats.starts,
        local_repeats.ends - local_repeats.starts,
        placeholders,
        anchor_offsets=_PASSING,
        is_known_repeat=True,
    )

    is_hot = hot_anchors.may_hold(pieces.hashes) & (window_size > _ANCHOR_BYTES)
    cumulative_duplicates = lengths_to_offsets(is_later_occurrence)
    has_first_occurrence = (
        cumulative_duplicates[pieces.firsts + pieces.windows]
        - cumulative_duplicates[pieces.firsts]
        < pieces.windows
    )
    should_emit = np.zeros(len(data), bool)
    should_emit[pieces.anchors[has_first_occurrence & ~is_hot]] = True
    piece_order = np.searchsorted(
        pieces.anchors, suffix_order[should_emit[suffix_order]]
    )
    output_pieces = _Pieces(*(column[piece_order] for column in pieces))
    lengths = output_pieces.windows + window_size - 1
    padded_windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(2 * window_size, np.uint8)), 2 * window_size
    )
    bodies = to_binary_array(
        padded_windows[output_pieces.firsts][
            np.arange(2 * window_size) < lengths[:, None]
        ],
        lengths_to_offsets(lengths),
    )
    yield output_pieces.hashes, build_records(
        output_pieces.firsts,
        output_pieces.windows,
        bodies,
        anchor_offsets=output_pieces.anchors - output_pieces.firsts,
    )

    hot_starts = concat_ranges(pieces.firsts[is_hot], pieces.windows[is_hot])
    hot_starts, buffer = hot_starts[~is_later_occurrence[hot_starts]], memoryview(data)
    digests = np.array(
        [
            hashlib.sha256(buffer[start : start + window_size]).digest()
            for start in hot_starts.tolist()
        ],
        "S32",
    )
    digest_order = np.argsort(digests)
    hot_starts, digests = hot_starts[digest_order], digests[digest_order]
    bodies = to_binary_array(digests.view(np.uint8), 32 * np.arange(len(digests) + 1))
    yield digests.view(np.uint64)[::4], build_records(
        hot_starts, np.ones(len(hot_starts), np.int64), bodies
    )


def _anchor_bytes(pieces: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return each piece's anchor bytes as a fixed-width string."""
    bodies = TextBatch.of(pieces["body"])
    anchor_size = min(_ANCHOR_BYTES, window_size)
    substrings = np.ndarray(
        max(0, len(bodies.data) - anchor_size + 1),
        f"S{anchor_size}",
        bodies.data,
        strides=(1,),
    )
    return substrings[bodies.offsets[:-1] + np.maximum(pieces["lead"].to_numpy(), 0)]


def _find_repeats_across_shards(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[Columns]:
    """Yield a partition's repeated spans, deduplicating incrementally so only distinct pieces stay in memory."""
    distinct_batches = []
    for batch in rebatch(batches, _PIECE_BYTES_PER_BATCH):
        is_passthrough = batch["lead"].to_numpy() == _PASSING
        yield batch.filter(is_passthrough)
        pieces = pa.concat_batches([*distinct_batches, batch.filter(~is_passthrough)])
        order, group_sizes = _merge_anchors(pieces, window_size)
        candidates = order[np.repeat(group_sizes > 1, group_sizes)]
        body_ids = (
            pieces["body"].take(candidates).dictionary_encode().indices.to_numpy()
        )
        _, first_indices, counts = np.unique(
            body_ids, return_index=True, return_counts=True
        )
        yield pieces.drop_columns("body").take(candidates[counts[body_ids] > 1])

        is_repeated = pieces["repeated"].to_numpy().copy()
        keep_mask = np.ones(len(pieces), bool)
        is_repeated[candidates[first_indices[counts > 1]]] = True
        keep_mask[np.delete(candidates, first_indices)] = False
        pieces = pieces.set_column(
            pieces.schema.get_field_index("repeated"), "repeated", pa.array(is_repeated)
        )
        distinct_batches = [pieces.take(order[keep_mask[order]])]
    for pieces in distinct_batches:
        yield from _find_repeats_in_distinct_pieces(
            pieces.filter(_has_matching_anchor_context(pieces, window_size)),
            window_size,
        )


def _merge_anchors(
    pieces: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the pieces by anchor, and the size of each anchor group."""
    anchors = _anchor_bytes(pieces, window_size)
    order = merge_sorted_runs(anchors)
    return order, runs(anchors[order])[1]


def _has_matching_anchor_context(
    pieces: pa.RecordBatch, window_size: int
) -> np.ndarray:
    """Return a mask of the pieces whose context on either side of the anchor matches another piece's.

    At least half of a window's non-anchor bytes lie on one side of the anchor, so a piece containing a
    duplicate window must share that much context.
    """
    bodies = TextBatch.of(pieces["body"])
    anchor_size = min(_ANCHOR_BYTES, window_size)
    anchors = bodies.offsets[:-1] + pieces["lead"].to_numpy()
    context_size = (window_size - anchor_size) // 2
    _, group_sizes = runs(_anchor_bytes(pieces, window_size))
    has_match = np.zeros(len(pieces), bool)
    for starts in (anchors - context_size, anchors):
        ends = starts + anchor_size + context_size
        in_bounds = (starts >= bodies.offsets[:-1]) & (ends <= bodies.offsets[1:])
        candidates = np.flatnonzero(in_bounds & np.repeat(group_sizes > 1, group_sizes))
        has_match[
            candidates[
                find_duplicate_indices(
                    xxh64(bodies.data, starts[candidates], ends[candidates])
                )
            ]
        ] = True
    return has_match


def _find_repeats_in_distinct_pieces(
    pieces: pa.RecordBatch, window_size: int
) -> Iterator[Columns]:
    group_starts, group_sizes = runs(_anchor_bytes(pieces, window_size))
    is_unresolved = (group_sizes > 1) & (
        segment_sum(pieces["repeated"].to_numpy(), lengths_to_offsets(group_sizes))
        < group_sizes
    )
    pieces = pieces.take(
        concat_ranges(group_starts[is_unresolved], group_sizes[is_unresolved])
    )
    group_offsets = lengths_to_offsets(group_sizes[is_unresolved])
    for group_slice in iter_batch_slices(
        TextBatch.of(pieces["body"]).offsets[group_offsets], BLOCK_BYTES
    ):
        batch = pieces[
            group_offsets[group_slice.start] : group_offsets[group_slice.stop]
        ]
        shard = _Shard(batch, TextBatch.of(batch["body"]), batch["position"].to_numpy())
        repeats = shard.texts.split(
            ~_find_repeats_within_shard(shard.texts, window_size)[1]
        )
        yield shard.spans(repeats.starts, repeats.ends - repeats.starts)
