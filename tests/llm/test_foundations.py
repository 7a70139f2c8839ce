from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm import exchange as exchange_module
from formbook.llm.arrays import interval_mask
from formbook.llm.components import connected_components
from formbook.llm.exchange import ROUTE_COLUMN, shuffle_records
from formbook.llm.hashing import xxh64
from formbook.llm.learning import calibrated, fit_calibration
from formbook.llm.memo import MemoizedFunction
from formbook.llm.texts import TextBatch
from formbook.sources.small import create_small_table
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\raB\x00é漢", max_size=12), max_size=6))
def test_word_splitting_respects_text_boundaries(texts):
    words = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    assert words.to_arrow().to_pylist() == [
        word.encode() for text in texts for word in split_words(text)
    ]
    assert words.joined().to_arrow().to_pylist() == [
        " ".join(split_words(text)).encode() for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("  \nab漢", max_size=60), max_size=4),
    st.integers(1, 4),
    st.integers(1, 30),
    st.booleans(),
)
def test_each_window_appears_in_exactly_one_chunk(
    texts, width, block_bytes, char_level
):
    def sliding_windows(text):
        units = text if char_level else split_words(text)
        return [units[i : i + width] for i in range(len(units) - width + 1)]

    with patch("formbook.llm.texts.BLOCK_BYTES", block_bytes):
        chunks = list(
            TextBatch.of(pa.array(texts, pa.string())).stretches(width, char_level)
        )
    assert (
        b"".join(
            chunk.data[:overlap_start].tobytes() for chunk, overlap_start in chunks
        )
        == "".join(texts).encode()
    )
    for text, *parts in zip(
        texts, *(chunk.to_arrow().to_pylist() for chunk, _ in chunks), strict=True
    ):
        assert [
            window for part in parts for window in sliding_windows(part.decode())
        ] == sliding_windows(text)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))))
def test_interval_mask_marks_union_of_intervals(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    expected = {
        position
        for start, length in intervals
        for position in range(start, start + length)
    }
    assert set(np.flatnonzero(interval_mask(26, starts, starts + lengths))) == expected


def test_vectorized_xxh64_matches_xxhash_at_every_length():
    data = np.frombuffer(random.Random(0).randbytes(700), np.uint8)
    starts = np.arange(701)
    assert xxh64(data, starts, np.full(701, 700)).tolist() == [
        xxhash.xxh64_intdigest(data[i:], 42) for i in starts
    ]


@pytest.mark.parametrize(
    ("max_bytes", "computed"),
    [(2**20, [b"a", b"bb", b"ccc"]), (0, [b"a", b"bb", b"ccc", b"a"])],
)
def test_memoization_computes_each_string_once_within_cache_limit(max_bytes, computed):
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    memoized = MemoizedFunction(compute_lengths, max_bytes)
    assert memoized(pa.array([b"a", b"bb", b"a"], pa.large_binary())).to_pylist() == [
        1,
        2,
        1,
    ]
    assert memoized(pa.array([b"ccc", b"a"], pa.large_binary())).to_pylist() == [3, 1]
    assert cache_misses == computed


@pytest.mark.parametrize("most_destinations", [512, 3])
def test_single_and_multi_stage_shuffles_route_records_to_target_partitions(
    spark, monkeypatch, most_destinations
):
    monkeypatch.setattr(exchange_module, "MOST_DESTINATIONS", most_destinations)

    def route_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {
                ROUTE_COLUMN: ids % 11,
                "value": (ids - 500) << 54,
                "body": pa.array([b"x" * (id % 5) for id in ids]),
            }

    schema = "value long, body binary"
    result_df = shuffle_records(
        spark.range(1000, numPartitions=3), route_records, schema, 11
    ).map(lambda batches: batches, schema)
    rows = result_df.withColumn("partition", F.spark_partition_id()).collect()
    assert sorted(map(tuple, rows)) == [
        ((id - 500) << 54, b"x" * (id % 5), id % 11) for id in range(1000)
    ]


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(-5, 20)),
        (7, 50),
        (300, 300),
    ]
    actual = connected_components(
        create_small_table(spark, edges, "one long, other long")
    ).collect()
    expected = [(node, -5) for node in [*range(-4, 20), 50]] + [
        (node, 100) for node in range(101, 160)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_calibration_recovers_known_parameters_and_returns_prior_for_empty_input():
    rng = np.random.default_rng(0)
    prior = np.array([1.0, 0.0])
    inputs = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < calibrated(inputs, np.array([2.5, -1.0]))
    assert fit_calibration(inputs, labels, prior) == pytest.approx([2.5, -1.0], abs=0.1)
    assert fit_calibration(inputs[:0], labels[:0], prior) == pytest.approx(prior)
