from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from formbook.llm import jobs
from formbook.llm.golay import NO_KEY, GolayCode
from formbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    generate_lsh_keys,
    group_fingerprints,
    find_near_duplicate_groups,
)
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    split_lowercase_words,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            current_fingerprint = fingerprints[stack.pop()]
            for candidate_id in fingerprints.keys() - components.keys():
                if (
                    (current_fingerprint ^ fingerprints[candidate_id]) % 2**64
                ).bit_count() <= max_distance:
                    components[candidate_id] = root
                    stack.append(candidate_id)
    return components


def test_golay_words_have_one_or_six_keys_and_share_a_key_at_hamming_distance_two():
    code = GolayCode()
    words = np.random.default_rng(0).integers(0, 2**23, 300)
    keys = code.keys(words)
    assert set((keys != NO_KEY).sum(axis=1)) == {1, 6}
    for first_bit, second_bit in combinations(range(23), 2):
        neighbor_keys = code.keys(words ^ 1 << first_bit ^ 1 << second_bit)
        assert (
            (
                (keys[:, :, None] == neighbor_keys[:, None, :])
                & (keys[:, :, None] != NO_KEY)
            )
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_within_hamming_distance_four_share_an_lsh_key():
    rng, code = random.Random(0), GolayCode()
    segments = [range(22), range(22, 43), range(43, 64)]
    flip_counts = [
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ] * 100
    flip_masks = [
        sum(
            1 << bit for bits, n in zip(segments, counts) for bit in rng.sample(bits, n)
        )
        for counts in flip_counts
    ]
    fingerprints = np.array([rng.getrandbits(64) for _ in flip_masks], np.uint64)

    def get_row_key_pairs(values):
        return {
            pair
            for rows, keys in generate_lsh_keys(values.view(np.int64), code)
            for pair in zip(rows, keys)
        }

    shared_pairs = get_row_key_pairs(fingerprints) & get_row_key_pairs(
        fingerprints ^ np.array(flip_masks, np.uint64)
    )
    assert {row for row, _ in shared_pairs} == set(range(len(flip_masks)))


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(4, 4_096), (4, 16), (2, 64)])
def test_grouping_matches_brute_force_for_dense_clusters_and_chains(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    centre, values = rng.getrandbits(64), [rng.getrandbits(64) for _ in range(50)]
    for _ in range(12):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([2, 4, 4, 5])))
        )
    values += [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(500)
    ]
    fingerprints = dict(
        zip(
            rng.sample(range(-300, 900), len(values)),
            (value - 2**63 for value in values),
        )
    )
    fingerprints_df = create_small_table(
        spark, fingerprints.items(), "doc long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, tile_rows)
    assert {
        row.doc: row.component_id for row in groups_df.collect()
    } == reference_connected_components(fingerprints, max_distance)


def test_simhash_job_matches_brute_force_for_sample_edge_case_and_long_texts(
    spark, small_data
):
    texts = dict(
        enumerate(
            [
                *read_sample_texts(small_data).values(),
                *EDGE_CASE_TEXTS,
                generate_text(1, 200_000),
                "a b c d a",
            ]
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(fingerprints)
    groups_df = jobs.simhash_groups(
        spark, {"documents": documents(spark, texts.items())}
    )
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    }
    assert collect_by_id(groups_df, "fingerprint", "component_id") == expected


def test_dedup_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    first_text, second_text, third_text = (
        generate_text(seed, 300) for seed in range(3)
    )
    rows = [
        (5, first_text),
        (5, first_text),
        (9, first_text.replace("a", "A")),
        (7, second_text),
        (None, second_text),
        (None, third_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        [(5, 5), (5, 5), (9, 5), (7, 7), (None, 7), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_by_id(deduplicated_df, "text") == {5: first_text, 7: second_text}
    assert_conflicting_columns_preserved(deduplicated_df)


def test_grouping_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(
            create_small_table(spark, [], "doc long, fingerprint long"), max_distance=5
        )


def test_fingerprint_counts_each_shingle_once_across_blocks(spark):
    # Two shingles alternate, so double-counting or missing a single occurrence changes the fingerprint.
    alternating_text = f"{'a' * 99} {'b' * 99} " * 12_000 + "a" * 99
    texts = [
        alternating_text,
        f"{alternating_text} {'b' * 99}",
        f"few{' ' * 3_000_000}Words",
    ]
    actual = collect_by_id(fingerprint(documents(spark, texts)), "fingerprint")
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        reference_simhash(text) for text in texts
    ]
