"""Near-duplicate detection using SimHash fingerprints, indexed with Golay-code LSH keys.

Each fingerprint is split into three segments. Four differing bits can be distributed in one of two ways:

- one segment has none, and one of the others has at most two. The fingerprints then match exactly on the
  first segment and share a Golay key for the second;
- every segment has at least one, so two segments have exactly one. The fingerprints then share a composite
  key over all three segments, in which each contributes its own codeword for one of those two.

Each fingerprint is indexed under all keys of both types: about 100 keys, of 33 and 36 bits. There are no
false negatives, and two unrelated fingerprints collide with a probability of about one in ten million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    segment_sum,
)
from formbook.llm.components import connected_components, build_star_edges
from formbook.llm.exchange import rebatch, partition_count
from formbook.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    with_computed_columns,
    join_by_document,
    select_keyed_texts,
    map_blocks,
    numbers,
    store,
    temp_column_name,
    utf8_bytes,
)
from formbook.llm.golay import INDEX_BITS, MAX_KEYS, NO_KEY, GolayCode
from formbook.llm.hashing import xxh64
from formbook.llm.texts import TextBatch
from formbook.operators.joins import salted_lookup
from formbook.sources.small import broadcast_if_small

MAX_DISTANCE = 4

_ENTRY_SCHEMA = "key long, fingerprint long, node long"
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_FINGERPRINTS_PER_PARTITION = 20_000
_SAMPLES_PER_TILE = 32
_SMALL_BUCKET_SIZE = 24
_COMPARISONS_PER_BATCH = 2**20


def fingerprint(
    docs: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column containing each text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hash of more than half the text's shingles, counting duplicates.
    A shingle is ``shingle_words`` words joined by spaces, with ASCII letters lower-cased. A text with fewer
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "fingerprint": _compute_fingerprints(
                    TextBatch.of(batch["text"]), shingle_words
                )
            }

    return with_computed_columns(
        docs, fingerprint_batches, "fingerprint long", text=utf8_bytes(text_column)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning only the id, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the connected component. Null and empty texts are matched like any other, and duplicate rows are
    preserved. Rows with a null id are excluded from the graph, so they never connect components. They get the
    component of their exact fingerprint, or null if no row with an id has that fingerprint.
    """
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        utf8_bytes(text_column).alias("text"),
    )
    fingerprints_df = store(
        fingerprint(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, max_distance).withColumnRenamed(
        "doc", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each group from :func:`find_near_duplicate_groups`, keeping one row with the smallest id.

    Rows with a null id cannot represent a group and are dropped.
    """
    fingerprints_df = store(
        fingerprint(
            select_keyed_texts(docs, id_column, text_column), shingle_words
        ).drop("text"),
        "fingerprints",
    )
    min_id_df = group_fingerprints(fingerprints_df, max_distance).where(
        "doc = component_id"
    )
    canonical_df = store(
        min_id_df.groupBy("doc").agg(
            F.min("tag").alias("tag"), F.count("*").alias("rows")
        ),
        "leaders",
    )
    match_column = temp_column_name()
    joined_df = join_by_document(
        docs,
        canonical_df.select(*DOCUMENT_KEY, "rows"),
        match_column,
        id_column,
        text_column,
    )
    matched_df = joined_df.where(F.col(match_column).isNotNull()).drop(match_column)
    return (
        matched_df
        if canonical_df.where("rows > 1").isEmpty()
        else matched_df.dropDuplicates([id_column])
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = 4_096
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. A skewed key, shared by far more than ``tile_rows`` distinct
    fingerprints, is first salted into buckets of that size, which connects most of a near-duplicate group.
    Only the members left outside the key's largest component are then compared against every bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find every pair only for a max_distance from 0 to {MAX_DISTANCE}"
        )
    distinct_df = (
        fingerprints_df.where("doc IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc").alias("node"))
    )
    distinct_df = store(distinct_df, "distinct-fingerprints")
    n_partitions = partition_count(
        distinct_df, distinct_df.count(), _FINGERPRINTS_PER_PARTITION
    )
    self_join = _FingerprintSelfJoin(max_distance, n_partitions, GolayCode())
    skewed_keys_df = broadcast_if_small(self_join.crowded_keys(distinct_df, tile_rows))

    entries_df = self_join.entries(distinct_df).join(skewed_keys_df, "key", "left")
    roots_df = connected_components(
        self_join.links(
            entries_df.withColumn("key", F.xxhash64("key", _fingerprint_salt("parts")))
        )
    )
    if not skewed_keys_df.isEmpty():
        members_df = store(
            self_join.entries(_contract_components(distinct_df, roots_df)).join(
                skewed_keys_df, "key"
            ),
            "crowded-keys",
        )
        roots_df = connected_components(
            self_join.links(_tile_skewed_keys(members_df, tile_rows)).union(roots_df)
        )
    groups_df = _contract_components(distinct_df, roots_df).withColumnRenamed(
        "node", "component_id"
    )
    return salted_lookup(fingerprints_df, groups_df, ["fingerprint"], F.col("doc"))


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros((texts.count, 64), np.int64)
    shingle_counts = np.zeros(texts.count, np.int64)
    for chunk in texts.stretches(shingle_words):
        words = chunk.texts.lower_ascii().words().spaced()
        window_starts, window_counts = words.windows(shingle_words)
        hashes = xxh64(
            words.data,
            words.starts[window_starts],
            words.ends[window_starts + shingle_words - 1],
        )
        bit_counts += _count_bits(hashes, lengths_to_offsets(window_counts))
        shingle_counts += window_counts
    fingerprints = (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )

    short_texts = (
        TextBatch.of(texts.to_arrow().filter(shingle_counts == 0))
        .lower_ascii()
        .words()
        .joined()
    )
    fingerprints[shingle_counts == 0] = xxh64(
        short_texts.data, short_texts.offsets[:-1], short_texts.offsets[1:]
    ) * (short_texts.lengths > 0)
    return fingerprints.view(np.int64)


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's set hash bits by bit position. Each sum packs two counters into its 32-bit halves."""
    bit_counts = np.empty((len(offsets) - 1, 64), np.int64)
    for bit in range(32):
        packed_counts = segment_sum(hashes >> bit & 0x100000001, offsets, np.uint64)
        bit_counts[:, bit], bit_counts[:, bit + 32] = (
            packed_counts & 0xFFFFFFFF,
            packed_counts >> 32,
        )
    return bit_counts


class _FingerprintSelfJoin(NamedTuple):
    """A similarity self-join of a DataFrame of ``fingerprint`` and ``node`` on its Golay keys."""

    max_distance: int
    partitions: int
    code: GolayCode

    def entries(self, fingerprints_df: DataFrame) -> DataFrame:
        code = self.code

        def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                fingerprints, nodes = numbers(batch, "fingerprint", "node")
                for rows, keys in generate_lsh_keys(fingerprints, code):
                    yield {
                        "key": keys,
                        "fingerprint": fingerprints[rows],
                        "node": nodes[rows],
                    }

        return map_blocks(
            fingerprints_df.repartition(self.partitions, "fingerprint"),
            explode_keys,
            _ENTRY_SCHEMA,
        )

    def crowded_keys(self, fingerprints_df: DataFrame, tile_rows: int) -> DataFrame:
        """Detect skewed keys from a sample and estimate the number of salt buckets (``parts``) each needs."""
        sample_df = fingerprints_df.where(
            F.pmod(F.xxhash64("node"), F.lit(max(1, tile_rows // _SAMPLES_PER_TILE)))
            == 0
        )
        n_salts = F.floor(F.count("*") / min(tile_rows, _SAMPLES_PER_TILE))
        return (
            self.entries(sample_df)
            .groupBy("key")
            .agg(n_salts.alias("parts"))
            .where("parts > 2")
        )

    def links(self, entries_df: DataFrame) -> DataFrame:
        """Return a sparse set of verified edges with the same connectivity as all matching pairs that share a key."""
        max_distance = self.max_distance

        def find_partition_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            left = right = np.zeros(0, np.int64)
            for batch in _rebatch_by_key(batches):
                keys, fingerprints, nodes = numbers(batch, "key", "fingerprint", "node")
                left_rows, right_rows = _find_edges_within_buckets(
                    keys, fingerprints.view(np.uint64), max_distance
                )
                left, right = build_star_edges(
                    np.append(left, nodes[left_rows]),
                    np.append(right, nodes[right_rows]),
                )
            yield {"left": left, "right": right}

        partitioned_df = entries_df.select("key", "fingerprint", "node").repartition(
            self.partitions, "key"
        )
        return map_blocks(
            partitioned_df.sortWithinPartitions("key"),
            find_partition_edges,
            "left long, right long",
        )


def _fingerprint_salt(salt_count_column: str) -> Column:
    return F.pmod(F.xxhash64("key", "fingerprint"), F.col(salt_count_column))


def _contract_components(fingerprints_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return fingerprints_df.join(roots_df, "node", "left").selectExpr(
        "fingerprint", "COALESCE(root, node) AS node"
    )


def _tile_skewed_keys(members_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed keys into tiles so each member outside a key's largest component shares a tile with every member."""
    component_sizes_df = members_df.groupBy("key", "node").count()
    n_outer_salts = F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias(
        "outer_parts"
    )
    largest_df = component_sizes_df.groupBy("key").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest"), n_outer_salts
    )

    def make_tile_keys(
        salt_count_column: str,
        to_coordinates: Callable[[Column], tuple[Column, Column]],
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.col(salt_count_column) - 1),
            lambda salt: F.xxhash64("key", *to_coordinates(salt)),
        )

    build_keys = make_tile_keys(
        "outer_parts", lambda salt: (_fingerprint_salt("parts"), salt)
    )
    probe_keys = make_tile_keys(
        "parts", lambda salt: (salt, _fingerprint_salt("outer_parts"))
    )
    keys = F.when(F.col("node") == F.col("largest"), build_keys).otherwise(
        F.array_union(build_keys, probe_keys)
    )
    unresolved_df = members_df.join(
        broadcast_if_small(largest_df.where("outer_parts > 0")), "key"
    )
    return unresolved_df.select(F.explode(keys).alias("key"), "fingerprint", "node")


def generate_lsh_keys(
    fingerprints: np.ndarray, code: GolayCode
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and LSH keys such that fingerprints within Hamming distance ``MAX_DISTANCE`` share a key."""
    segments = [fingerprints >> shift & (1 << bits) - 1 for shift, bits in _SEGMENTS]
    golay_keys = [code.keys(segment) for segment in segments]
    for key_type, (exact, fuzzy) in enumerate(permutations(range(3), 2), 1):
        rows, cols = np.nonzero(golay_keys[fuzzy] != NO_KEY)
        yield rows, key_type << 3 * INDEX_BITS | segments[exact][
            rows
        ] << INDEX_BITS | golay_keys[fuzzy][rows, cols]

    own_codeword_combos = np.array(
        [indices for indices in product(range(MAX_KEYS), repeat=3) if 0 in indices]
    ).T
    first, second, third = (
        keys[:, indices] for keys, indices in zip(golay_keys, own_codeword_combos)
    )
    rows, cols = np.nonzero((first != NO_KEY) & (second != NO_KEY) & (third != NO_KEY))
    yield rows, (first << 2 * INDEX_BITS | second << INDEX_BITS | third)[rows, cols]


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are already sorted by key so that no key spans two batches."""
    pending = []
    for batch in rebatch(batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        pending = [batch[last_key_start:]]
        yield batch[:last_key_start]
    yield from pending


def _find_edges_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return verified edges that connect the near-duplicates within each key, as a (2, n) array of row indices."""
    starts, sizes = runs(keys)
    edges = [np.zeros((2, 0), np.int64)]
    is_small = sizes <= _SMALL_BUCKET_SIZE
    rows = concat_ranges(starts[is_small], sizes[is_small] - 1)
    ends = np.repeat((starts + sizes)[is_small], sizes[is_small] - 1)
    for step in range(1, _SMALL_BUCKET_SIZE):
        rows, ends = rows[rows + step < ends], ends[rows + step < ends]
        matched_rows = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + step])
            <= max_distance
        ]
        edges.append(np.stack([matched_rows, matched_rows + step]))
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        edges += [
            start + pairs
            for pairs in _spanning_forest(
                fingerprints[start : start + size], max_distance
            )
        ]
    return np.concatenate(edges, axis=1)


def _spanning_forest(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield spanning forest edges by breadth-first search. Visited nodes are skipped, so dense buckets are cheap."""
    unvisited = np.arange(len(fingerprints))
    frontier = unvisited[:0]
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
        sources, frontier = np.split(
            frontier, [1 + _COMPARISONS_PER_BATCH // len(fingerprints)]
        )
        is_adjacent = (
            np.bitwise_count(fingerprints[unvisited, None] ^ fingerprints[sources])
            <= max_distance
        )
        reached = is_adjacent.any(axis=1)
        if reached.any():
            yield np.stack(
                [unvisited[reached], sources[is_adjacent[reached].argmax(axis=1)]]
            )
            frontier = np.append(frontier, unvisited[reached])
            unvisited = unvisited[~reached]
