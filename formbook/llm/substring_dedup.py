"""Deduplicate passages across documents using a compacted word-level De Bruijn graph.

Each k-word window is an edge between its first and last k - 1 words, and each document is a walk.

1. Shuffle edges by a truncated hash. An edge that occurs in several documents is identified by its
   source: the document and position of its first occurrence.
2. Chain consecutive edges of a document into one walk when their source positions are also consecutive.
3. Find the junctions where walks enter or leave their source. Join the walks to these junctions to split
   them into unitigs, the graph's non-branching paths, which are always traversed in full.
4. Look up the words of each unitig occurrence (a visit), including the source's, and compute their digest.
   A visit is a duplicate only if a visit in an earlier document has the same words.

Step 4 guards against collisions in the truncated hashes: colliding edges form a single-edge unitig, whose
visits are then distinguished by their words. A passage of any length costs one comparison per unitig.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    interval_mask,
    from_list_array,
    parent_indices,
    concat_ranges,
    find_duplicate_indices,
    run_start_mask,
    runs,
    segment_sum,
)
from formbook.llm.exchange import (
    ROUTE_COLUMN,
    rebatch,
    shuffle_records,
    gather_columns,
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
from formbook.llm.hashing import mix, window_hashes
from formbook.llm.texts import Spans, TextBatch
from formbook.operators.joins import salted_lookup

KEY_BITS = 40
"""Number of hash bits stored in an edge's key, in addition to those that determine its partition."""

_TEXT_BYTES_PER_PARTITION = 10 * 2**20
_MAX_UNITIG_EDGES = 256
_STEPS_PER_BATCH = 2**16
_EDGE_SCHEMA = "key long, doc long, tag int, position int"
_STEP_SCHEMA = "doc long, tag int, position int, source long, source_tag int, shift int"
_SOURCE_SEGMENT_KEY = ("source", "source_tag", "stretch")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed``, ``kept_words`` and ``kept_text``.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document with a
    smaller id. Windows are matched against the original input, and words are compared exactly. ``kept_words``
    joins the remaining words with single spaces. ``kept_text`` preserves the whitespace after each of them,
    so a text with no removals is unchanged.

    A null text has no words, and both of its output strings are empty. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching.
    """
    repeats_column = temp_column_name()

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            words = texts.words()
            removal_mask = _build_removal_mask(words, batch["repeats"], window_words)
            yield {
                "n_words": words.per_text,
                "n_removed": segment_sum(removal_mask, words.offsets),
                "kept_words": words.where(~removal_mask).joined().to_arrow(),
                "kept_text": _remove_words(texts, words, removal_mask).to_arrow(),
            }

    repeats_df = find_repeated_passages(
        docs, window_words, id_column, text_column
    ).drop("first_doc")
    joined_df = join_by_document(
        docs, repeats_df, repeats_column, id_column, text_column
    )
    added_schema = "n_words long, n_removed long, kept_words binary, kept_text binary"
    deduped_df = with_computed_columns(
        joined_df,
        deduplicate_batches,
        added_schema,
        text=utf8_bytes(text_column),
        repeats=F.col(repeats_column),
    ).drop(repeats_column)
    return deduped_df.withColumns(
        {name: F.col(name).cast("string") for name in ("kept_words", "kept_text")}
    )


def find_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return verified duplicates: ``edges`` windows from word ``position`` of ``doc`` that occur earlier in ``first_doc``.

    A window that occurs several times in one document is not necessarily reported at every position.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts_df = select_keyed_texts(docs, id_column, text_column)
    walks_df = store(_find_candidate_walks(texts_df, window_words), "walks")
    visits_df = store(
        _with_visit_digests(texts_df, _split_into_unitigs(walks_df), window_words),
        "visits",
    )
    doc_bounds_df = visits_df.groupBy("high", "low").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
    )
    duplicates_df = doc_bounds_df.where("first_doc < last_doc").drop("last_doc")
    return (
        salted_lookup(visits_df, duplicates_df, ["high", "low"], F.col("doc"))
        .where("first_doc < doc")
        .drop("high", "low")
    )


def _find_candidate_walks(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Find runs of ``edges`` edges starting at ``position`` whose hashes match ``source`` at ``position + shift``."""
    (text_bytes,) = texts_df.agg(F.sum(F.length("text"))).first()
    num_partitions = partition_count(
        texts_df, text_bytes or 0, _TEXT_BYTES_PER_PARTITION
    )
    key_bits = KEY_BITS

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for edges in rebatch(
            edge_batch
            for batch in batches
            for edge_batch in _extract_edges(batch, window_size)
        ):
            row_indices, hashes = _pre_aggregate(*numbers(edges, "hash", "doc", "tag"))
            locations = {
                name: edges[name].take(row_indices)
                for name in (*DOCUMENT_KEY, "position")
            }
            yield {
                ROUTE_COLUMN: mix(hashes) % num_partitions,
                "key": hashes >> 64 - key_bits,
                **locations,
            }

    def emit_steps(edge_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        steps = _link_to_first_occurrences(edge_batches)
        # Spread very long texts, and ids shared by many texts, across tasks to avoid skew.
        partition_hashes = mix(steps["doc"]) + mix(
            steps["tag"] + steps["position"] // _STEPS_PER_BATCH
        )
        yield {ROUTE_COLUMN: partition_hashes % num_partitions, **steps}

    shuffled_steps = shuffle_records(
        sort_by_document_key(texts_df), emit_edges, _EDGE_SCHEMA, num_partitions
    ).forward(emit_steps, _STEP_SCHEMA)
    return shuffled_steps.map(_chain_steps, f"{_STEP_SCHEMA}, edges int")


def _extract_edges(batch: pa.RecordBatch, window_size: int) -> Iterator[pa.RecordBatch]:
    window_offsets = np.zeros(len(batch), np.int64)
    for segment in TextBatch.of(batch["text"]).stretches(window_size):
        words = segment.texts.words()
        window_starts, window_counts = words.windows(window_size)
        text_indices = parent_indices(window_counts)
        yield pa.record_batch(
            {
                "hash": window_hashes(words.hashes(), window_size)[window_starts],
                "doc": batch["doc"].take(text_indices),
                "tag": batch["tag"].take(text_indices),
                "position": concat_ranges(window_offsets, window_counts).astype(
                    np.int32
                ),
            }
        )
        window_offsets += window_counts


def _pre_aggregate(
    hashes: np.ndarray, doc_ids: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices to shuffle and their hashes, pre-aggregated and salted to avoid hot keys.

    Each document emits each distinct edge once per batch. Only the batch's earliest document with an edge
    emits the unsalted hash. The others are matched to that document through a hash salted with its id.
    """
    duplicate_indices = find_duplicate_indices(hashes)
    duplicate_indices = duplicate_indices[
        np.lexsort(
            (
                tags[duplicate_indices],
                doc_ids[duplicate_indices],
                hashes[duplicate_indices],
            )
        )
    ]
    distinct_indices = duplicate_indices[
        run_start_mask(
            hashes[duplicate_indices],
            doc_ids[duplicate_indices],
            tags[duplicate_indices],
        )
    ]
    group_starts, group_sizes = runs(hashes[distinct_indices])
    emit_unsalted = np.ones(len(hashes), bool)
    emit_unsalted[duplicate_indices] = False
    emit_unsalted[distinct_indices[group_starts]] = True

    in_multiple_docs = np.repeat(group_sizes > 1, group_sizes)
    salted_indices = distinct_indices[in_multiple_docs]
    first_indices = np.repeat(distinct_indices[group_starts], group_sizes)[
        in_multiple_docs
    ]
    order = np.argsort(salted_indices)
    salted_hashes = mix(hashes[salted_indices] + mix(doc_ids[first_indices]))
    return np.append(np.flatnonzero(emit_unsalted), salted_indices[order]), np.append(
        hashes[emit_unsalted], salted_hashes[order]
    )


def _link_to_first_occurrences(packs: Iterator[pa.RecordBatch]) -> Columns:
    """Link each duplicate edge to its first occurrence."""
    columns = gather_columns(packs, "key", "doc", "tag", "position")
    duplicate_indices = find_duplicate_indices(columns[0])
    keys, doc_ids, tags, positions = (column[duplicate_indices] for column in columns)
    order = np.lexsort((positions, tags, doc_ids, keys))
    group_starts, group_sizes = runs(keys[order])
    repeat_indices = order[concat_ranges(group_starts + 1, group_sizes - 1)]
    source_indices = np.repeat(order[group_starts], group_sizes - 1)
    doc_order = np.lexsort((positions[repeat_indices], doc_ids[repeat_indices]))
    repeat_indices = repeat_indices[doc_order]
    source_indices = source_indices[doc_order]
    return {
        "doc": doc_ids[repeat_indices],
        "tag": tags[repeat_indices],
        "position": positions[repeat_indices],
        "source": doc_ids[source_indices],
        "source_tag": tags[source_indices],
        "shift": positions[source_indices] - positions[repeat_indices],
    }


def _chain_steps(packs: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    column_names = ("position", "doc", "tag", "source", "source_tag", "shift")
    columns = gather_columns(packs, *column_names)
    order = np.lexsort(columns[:3])
    positions, *group_keys = columns = [column[order] for column in columns]
    walk_starts, edge_counts = runs(positions - np.arange(len(positions)), *group_keys)
    yield {
        "edges": edge_counts,
        **{name: column[walk_starts] for name, column in zip(column_names, columns)},
    }


def _split_into_unitigs(walks_df: DataFrame) -> DataFrame:
    """Split the walks and their matching source ranges at every junction.

    Sources are processed in segments of ``_MAX_UNITIG_EDGES`` edges to bound the size of each junction list.
    """
    first_edge = F.col("position") + F.col("shift")
    last_edge = F.col("position") + F.col("shift") + F.col("edges") - 1
    segment_start = F.col("stretch") * _MAX_UNITIG_EDGES
    segment_ids = F.sequence(
        F.floor(first_edge / _MAX_UNITIG_EDGES), F.floor(last_edge / _MAX_UNITIG_EDGES)
    )
    segments_df = walks_df.withColumn("stretch", F.explode(segment_ids)).withColumns(
        {
            "enter": F.greatest(first_edge, segment_start),
            "leave": F.least(last_edge + 1, segment_start + _MAX_UNITIG_EDGES),
        }
    )
    junctions_df = store(
        segments_df.select(
            *_SOURCE_SEGMENT_KEY, F.explode(F.array("enter", "leave")).alias("node")
        )
        .groupBy(*_SOURCE_SEGMENT_KEY)
        .agg(F.sort_array(F.collect_set("node")).alias("junctions")),
        "junctions",
    )
    entry_index, exit_index = (
        F.array_position("junctions", F.col(name)) for name in ("enter", "leave")
    )
    traversed_junctions = F.slice(
        "junctions", entry_index, exit_index - entry_index + 1
    )
    paths_df = (
        salted_lookup(segments_df, junctions_df, _SOURCE_SEGMENT_KEY, F.col("doc"))
        .select(*DOCUMENT_KEY, "shift", traversed_junctions.alias("junctions"))
        .union(junctions_df.select("source", "source_tag", F.lit(0), "junctions"))
    )
    start = F.col("junctions")[F.col("unitig") - 1]
    end = F.col("junctions")[F.col("unitig")]
    return paths_df.withColumn(
        "unitig", F.explode(F.sequence(F.lit(1), F.size("junctions") - 1))
    ).select(
        *DOCUMENT_KEY,
        (start - F.col("shift")).cast("int").alias("position"),
        (end - start).cast("int").alias("edges"),
    )


def _with_visit_digests(
    texts_df: DataFrame, visits_df: DataFrame, window_size: int
) -> DataFrame:
    """Add ``high`` and ``low``, a 128-bit digest of the words that each visit covers in its own document."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TextBatch.of(batch["text"]).words().spaced()
            text_indices, positions, edge_counts = _flatten_paths(batch["visits"])
            first_words = words.offsets[text_indices] + positions
            buffer = memoryview(words.data)
            byte_ranges = zip(
                words.starts[first_words].tolist(),
                words.ends[first_words + edge_counts + window_size - 2].tolist(),
            )
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(buffer[start:end])
                    for start, end in byte_ranges
                ]
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            key_columns = {
                name: batch[name].take(text_indices) for name in DOCUMENT_KEY
            }
            yield {
                **key_columns,
                "position": positions,
                "edges": edge_counts,
                "high": high,
                "low": low,
            }

    joined_df = join_by_document(texts_df, visits_df, "visits", "doc", "text").where(
        "visits IS NOT NULL"
    )
    return map_blocks(
        joined_df,
        compute_digests,
        "doc long, tag int, position int, edges int, high long, low long",
    )


def _flatten_paths(path_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    paths, path_counts = from_list_array(path_lists)
    return (
        parent_indices(path_counts),
        paths.field("position").to_numpy(),
        paths.field("edges").to_numpy(),
    )


def _build_removal_mask(
    words: Spans, repeats: pa.Array, window_size: int
) -> np.ndarray:
    """Return a mask of the words covered by the windows in ``repeats`` or by identical windows in the same document."""
    removal_mask = np.zeros(len(words.starts), bool)
    in_affected_doc = np.repeat(
        repeats.is_valid().to_numpy(zero_copy_only=False), words.per_text
    )
    words = words.where(in_affected_doc)
    text_indices, positions, edge_counts = _flatten_paths(repeats)
    window_starts, window_counts = words.windows(window_size)
    hashes = window_hashes(words.hashes(), window_size)
    hashes[window_starts] += mix(parent_indices(window_counts))
    repeat_hashes = hashes[
        concat_ranges(words.offsets[text_indices] + positions, edge_counts)
    ]
    repeat_starts = window_starts[
        pc.is_in(hashes[window_starts], pa.array(repeat_hashes)).to_numpy(
            zero_copy_only=False
        )
    ]
    removal_mask[in_affected_doc] = interval_mask(
        len(words.starts), repeat_starts, repeat_starts + window_size
    )
    return removal_mask


def _remove_words(
    texts: TextBatch, words: Spans, removal_mask: np.ndarray
) -> TextBatch:
    """Remove each masked word along with its trailing whitespace."""
    whitespace_ends = np.minimum(
        np.append(words.starts, len(texts.data))[1:],
        texts.offsets[1:][words.text_numbers],
    )
    return texts.without(
        interval_mask(
            len(texts.data), words.starts[removal_mask], whitespace_ends[removal_mask]
        )
    )
