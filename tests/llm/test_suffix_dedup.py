from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm import jobs
from formbook.llm.suffix_array import compute_lcp_array, merge_sorted_runs, suffix_array
from formbook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def brute_force_dedup(rows, width):
    def hash_windows(doc_id, data):
        return [
            hash(data[i : i + width])
            for i in range(len(data) - width + 1)
            if doc_id is not None
        ]

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window_hash for row in rows for window_hash in hash_windows(*row))
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for i, window_hash in enumerate(hash_windows(doc_id, data)):
            if counts[window_hash] > 1:
                removed_mask[i : i + width] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(data), int(removed_mask.sum()), n_spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def assert_equals_brute_force(docs_df, rows, width, **options):
    result_df = remove_repeated_bytes(docs_df, width, **options)
    actual = result_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(rows, width))
    return result_df


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\xff", b"ab" * 9, b"a" * 30]),
        min_size=1,
        max_size=25,
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in zip(order, order[1:])
    ]
    assert compute_lcp_array(data, order, 21).tolist() == [
        0,
        *np.minimum(lcp_lengths, 21),
    ]


def test_suffix_array_sorts_shard_too_large_for_packed_keys():
    text = bytes(random.Random(0).choices(b"abcd", k=2_200_000))
    order = suffix_array(np.frombuffer(text, np.uint8), 20)
    assert len(np.unique(order)) == len(text)
    assert all(
        text[left : left + 20] <= text[right : right + 20]
        for left, right in zip(order[::97], order[1::97])
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted)))
def test_merge_sorted_runs_returns_global_sort_order(sorted_runs):
    keys = [key for run in sorted_runs for key in run]
    assert [keys[i] for i in merge_sorted_runs(np.array(keys, "S2"))] == sorted(keys)


@pytest.mark.parametrize(
    ("width", "crowd"), [(200, 4_096), (200, 3), (50, 8), (12, 4_096)]
)
def test_dedup_matches_brute_force_for_overlapping_duplicates_across_shards(
    spark, width, crowd
):
    rng = random.Random(width)
    source_text = generate_text(0, 4_000).replace("é", "y")

    def generate_passage():
        start = rng.choice([0, rng.randrange(len(source_text))])
        return source_text[
            start : start + width + rng.choice([-40, -1, 0, 1, 90])
        ] + generate_text(rng.random(), 12)

    rows = list(
        enumerate("".join(generate_passage() for _ in range(3)) for _ in range(150))
    )
    assert_equals_brute_force(documents(spark, rows, 16), rows, width, crowd=crowd)


def test_dedup_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark,
):
    long_text = generate_text(1, 190_000).replace("é", "y")
    short_text = generate_text(2, 60)
    text_to_split = generate_text(3, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[2**20 - 100 : 2**20 + 100],
        "z" * 201,
        "y" * 200,
        "\0" * 300,
        "\0" * 199,
    ]
    rows = [
        *enumerate([*texts, text_to_split, text_to_split[:150], text_to_split[150:]]),
        (50, short_text),
        (50, short_text),
        (None, text_to_split),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_conflicting_columns_preserved(assert_equals_brute_force(docs_df, rows, 200))


def test_repeated_bytes_job_matches_brute_force_for_sample_documents(spark, small_data):
    rows = brute_force_dedup(read_sample_texts(small_data).items(), 200)
    expected = [
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in rows
    ]
    assert to_sorted_tuples(
        jobs.repeated_bytes(spark, small_data).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "a" * 150), (2, "a" * 150)]]
)
def test_dedup_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_equals_brute_force(documents(spark, rows, 1), rows, 200)
