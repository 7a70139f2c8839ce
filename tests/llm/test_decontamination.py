from __future__ import annotations

import random
import re

import numpy as np
import pytest

from formbook.llm import jobs, qgram_index
from formbook.llm.decontamination import drop_contaminated, flag_contamination
from formbook.llm.inputs import read_corpus_table
from formbook.llm.qgram_index import PassageIndex, MatchTolerance
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", text.casefold()))


def min_substring_edit_distance(segment, text):
    """Return the minimum edit distance to any substring of ``text``, using the full dynamic programming table."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in segment:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (code_points != ord(character)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def brute_force_match(passage, text, tolerance):
    passage, text = plain(passage), plain(text)
    length = min(len(passage), tolerance.segment)
    starts = {*range(0, len(passage) - length, tolerance.stride), len(passage) - length}
    edits = min(
        min_substring_edit_distance(passage[start : start + length], text)
        for start in starts
    )
    within_tolerance = edits <= length * tolerance.edits // tolerance.segment
    return edits if within_tolerance and len(passage) >= tolerance.min_length else None


def add_typos(text, num_typos, rng):
    """Return a copy of ``text`` deliberately corrupted with random character edits for testing."""
    characters = list(text)
    for _ in range(num_typos):
        position = rng.randrange(len(characters))
        characters[position] = rng.choice(["", "x", characters[position] + "x"])
    return "".join(characters)


def benchmark(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    ("tolerance", "hits_at_once"),
    [
        (MatchTolerance(), 2**19),
        (MatchTolerance(), 40),
        (MatchTolerance(30, 6, 7, 12), 500),
        (MatchTolerance(40, 0), 500),
    ],
)
def test_qgram_search_matches_brute_force_alignment(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    passages = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([2, 6, 8, 11, 15])
    ] + ["ab " * 25]
    excerpts = [
        add_typos(rng.choice(passages), rng.randint(0, 9), rng) for _ in range(90)
    ]
    texts = [
        generate_text(rng.random(), rng.choice([0, 6]))
        + excerpt
        + generate_text(0.5, rng.choice([0, 3]))
        for excerpt in excerpts
    ]
    texts += [passages[3][:35], passages[3][35:], ""]

    actual = {}
    for text_idx, passage_idx, edits in zip(
        *PassageIndex(passages, tolerance).search(texts)
    ):
        actual[text_idx, passage_idx] = min(
            edits, actual.get((text_idx, passage_idx), edits)
        )
    expected = {
        (i, j): edits
        for i, text in enumerate(texts)
        for j, passage in enumerate(passages)
        if (edits := brute_force_match(passage, text, tolerance)) is not None
    }
    assert actual == expected and max(actual.values()) == tolerance.edits


def test_finds_excerpt_with_typos_at_any_item_offset():
    item = plain(generate_text(4, 20))
    # Deliberately corrupted synthetic excerpts, each with five of its 60 characters replaced.
    excerpts = [
        re.sub(r"(.{6}).(.{5})", r"\g<1>7\2", item[start : start + 60])
        for start in range(len(item) - 59)
    ]
    text_indices, _, edits = PassageIndex([item], MatchTolerance()).search(excerpts)
    expected = {
        text_idx: brute_force_match(item, excerpt, MatchTolerance(stride=1))
        for text_idx, excerpt in enumerate(excerpts)
    }
    assert dict(zip(text_indices, edits)) == {
        text_idx: min_edits
        for text_idx, min_edits in expected.items()
        if min_edits is not None
    }
    assert len(text_indices) > len(excerpts) / 2


def test_short_item_matches_only_when_min_length_is_lowered():
    item = "how many legs has a centipede"
    assert not len(PassageIndex([item], MatchTolerance()).search([f"Say {item}?"])[0])
    np.testing.assert_equal(
        PassageIndex([item], MatchTolerance(min_length=1)).search([f"Say {item}?"]),
        ([0], [0], [0]),
    )


def test_job_flags_exactly_the_contaminated_sample_documents(spark, medium_data):
    items = [
        plain(row.text)
        for row in read_corpus_table(spark, medium_data, "benchmark").collect()
    ]
    texts = {
        doc_id: plain(text) for doc_id, text in read_sample_texts(medium_data).items()
    }
    expected = {
        doc_id: any(item[:60] in text or item[-60:] in text for item in items)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.benchmark_contamination(spark, medium_data), "contaminated")
        == expected
    )
    assert any(expected.values())


@pytest.mark.parametrize("index_characters", [4_000_000, 300])
def test_handles_edge_case_long_and_duplicate_rows_in_single_or_multiple_scans(
    spark, index_characters
):
    item_a = generate_text(1, 40)
    item_b = generate_text(2, 40)
    benchmark_df = benchmark(
        spark,
        [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, ""), (5, "one")],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, item_a.upper().replace(" ", ",\n")),
        (21, generate_text(3, 170_000, 50) + item_a[50:150]),
    ]
    rows += [
        (22, f"{item_a} {item_b}"),
        (22, f"{item_a} {item_b}"),
        (22, "clean"),
        (None, item_b),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    flagged_df = flag_contamination(
        docs_df, benchmark_df, index_characters=index_characters
    )
    assert_conflicting_columns_preserved(flagged_df)
    expected_clean = [
        (doc_id, False, 0, None) for doc_id in [*range(len(EDGE_CASE_TEXTS)), 22]
    ]
    expected_contaminated = [
        (20, True, 1, 0),
        (21, True, 1, 0),
        (22, True, 2, 0),
        (22, True, 2, 0),
        (None, True, 1, 0),
    ]
    assert to_sorted_tuples(
        flagged_df.select("doc_id", "contaminated", "n_items", "min_edits").collect()
    ) == to_sorted_tuples(expected_clean + expected_contaminated)
    clean_df = drop_contaminated(
        docs_df, benchmark_df, index_characters=index_characters
    )
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(
        expected_clean
    )


def test_empty_tables(spark):
    assert collect_by_id(
        flag_contamination(
            documents(spark, [generate_text(1, 40)]), benchmark(spark, [])
        ),
        "matches",
    ) == {0: []}
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 40))])
    ).isEmpty()


@pytest.mark.parametrize("at_once", [7, 50])
def test_matches_are_independent_of_chunk_boundaries(monkeypatch, at_once):
    rng = random.Random(at_once)
    passages = [
        generate_text(seed, num_words) for seed, num_words in enumerate([6, 9, 15])
    ]
    excerpts = [
        add_typos(rng.choice(passages), rng.randint(0, 7), rng) for _ in range(12)
    ]
    texts = [
        f"{generate_text(rng.random(), 9)} {excerpt}".replace(
            " ", rng.choice([" ", " -- _ "])
        )
        for excerpt in excerpts
    ]
    index = PassageIndex(passages, MatchTolerance())
    unchunked_matches = index.search(["", *texts])
    monkeypatch.setattr(qgram_index, "_CHARACTERS_AT_ONCE", at_once)
    assert len(unchunked_matches[0]) > 5
    np.testing.assert_equal(index.search(["", *texts]), unchunked_matches)
