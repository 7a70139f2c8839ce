from __future__ import annotations

import random

import pytest

from formbook.llm import substring_dedup
from formbook.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, width):
    def enumerate_windows(words):
        return enumerate(zip(*(words[i:] for i in range(width))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in enumerate_windows(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate_windows(words)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_equals_brute_force(docs_df, rows, width):
    result_df = remove_repeated_passages(docs_df, width)
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_removed", "kept_words").collect()
    ) == to_sorted_tuples(brute_force_dedup(rows, width))
    return result_df


def make_overlapping_documents(seed, count):
    """Generate (doc_id, text) rows from overlapping slices of one text, repeated word pairs and random words."""
    rng = random.Random(seed)
    source_words = generate_text(seed, 900).split()

    def generate_passage():
        start = rng.randrange(len(source_words))
        excerpt = source_words[start : start + rng.choice([5, 12, 13, 14, 40, 600])]
        return rng.choice(
            [
                excerpt,
                excerpt,
                source_words[:2] * rng.randint(1, 15),
                generate_text(rng.random(), 20).split(),
            ]
        )

    doc_ids = rng.sample(range(-(2**62), 2**62, 2**55), count)
    return [
        (
            doc_id,
            " ".join(
                word for _ in range(rng.randint(1, 5)) for word in generate_passage()
            ),
        )
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize(("width", "key_bits"), [(13, 40), (3, 40), (1, 40), (13, 13)])
def test_dedup_matches_brute_force_for_overlapping_passages_and_hash_collisions(
    spark, monkeypatch, width, key_bits
):
    monkeypatch.setattr(substring_dedup, "KEY_BITS", key_bits)
    rows = make_overlapping_documents(width, 120)
    assert_equals_brute_force(documents(spark, rows, 5), rows, width)


def test_dedup_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark,
):
    long_text = generate_text(1, 170_000)
    short_text = generate_text(2, 30)
    other_text = generate_text(3, 30)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text[300_000:900_000],
                "la " * 20_000,
                "la " * 14,
            ]
        )
    ]
    rows += [
        (50, short_text),
        (50, short_text),
        (50, other_text),
        (51, other_text),
        (51, other_text),
        (51, generate_text(4, 9)),
        (None, short_text),
    ]
    assert_conflicting_columns_preserved(
        assert_equals_brute_force(
            with_conflicting_columns(documents(spark, rows)), rows, 13
        )
    )


def test_dedup_compacts_paths_into_unitigs_and_preserves_whitespace(spark):
    docs_df = documents(
        spark, ["a b c d e f g h", " x\na b  c d e f g h\ty\n", "d e f g z"], 1
    )
    unitigs = (
        find_repeated_passages(docs_df, 3)
        .select("doc", "position", "edges", "first_doc")
        .collect()
    )
    assert to_sorted_tuples(unitigs) == [
        (1, 1, 3, 0),
        (1, 4, 2, 0),
        (1, 6, 1, 0),
        (2, 0, 2, 0),
    ]
    assert collect_by_id(remove_repeated_passages(docs_df, 3), "kept_text") == {
        0: "a b c d e f g h",
        1: " x\ny\n",
        2: "z",
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_dedup_handles_input_without_words(spark, rows):
    assert_equals_brute_force(documents(spark, rows), rows, 13)
