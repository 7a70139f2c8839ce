from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm.inputs import read_corpus_table
from formbook.llm.quality import (
    HashedNgrams,
    drop_low_quality,
    evaluate_quality,
    train_quality_model,
)
from formbook.llm.texts import TextBatch
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    read_sample_labels,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark, medium_data):
    labels_df = read_corpus_table(spark, medium_data, "labels").where("doc_id % 3 != 0")
    return train_quality_model(
        with_conflicting_columns(read_corpus_table(spark, medium_data, "documents")),
        labels_df,
    )


def test_counts_match_python_reference(spark, small_data, model):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words + ["a"] * 50,
            unique_words + ["a"] * 51,
        )
    ]
    count_cases = [
        "a\n\n \na\na \na\r\n \na",
        "a b c a b c",
        "a a a",
        "a a a a",
        "<#> é&漢",
    ]
    texts = [
        *read_sample_texts(small_data).values(),
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *count_cases,
        *count_cases,
        generate_text(1, 200_000),
    ]
    result_df = evaluate_quality(documents(spark, texts), model)
    assert collect_by_id(result_df, *COUNT_COLUMNS) == {
        doc_id: reference_counts(text) for doc_id, text in enumerate(texts)
    }
    assert result_df.where(
        "kept AND base_failed OR NOT quality_probability BETWEEN 0 AND 1"
    ).isEmpty()


@pytest.mark.parametrize(
    "strings",
    [
        [f"{generate_text(1, 300)} so so {'漢字' * 200}"],
        [*EDGE_CASE_TEXTS, generate_text(2, 99)],
    ],
)
def test_features_are_independent_of_chunk_boundaries(monkeypatch, strings):
    vectorizer = HashedNgrams(words=(1, 3))
    indices, values, offsets = vectorizer.extract(
        TextBatch.of(pa.array([*strings, ""]))
    )
    monkeypatch.setattr("formbook.llm.texts.BLOCK_BYTES", 50)
    np.testing.assert_equal(
        vectorizer.extract(TextBatch.of(pa.array(strings))),
        (indices, values, offsets[:-1]),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data, model):
    labels = {
        doc_id: label
        for doc_id, label in read_sample_labels(medium_data, "quality").items()
        if doc_id % 3 == 0
    }
    probabilities = collect_by_id(
        evaluate_quality(read_corpus_table(spark, medium_data, "documents"), model),
        "quality_probability",
    )
    y_prob, y_true = np.array(
        [(probabilities[doc_id], label) for doc_id, label in labels.items()]
    ).T
    assert np.mean((y_prob >= 0.5) == y_true) > 0.96
    assert np.mean((y_prob - y_true) ** 2) < 0.03
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.04)


def test_filtering_preserves_duplicate_rows_and_all_columns(spark, medium_data, model):
    texts = read_sample_texts(medium_data)
    labels = read_sample_labels(medium_data, "quality")
    good_text = next(
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id]) > 2_000
    )
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, good_text.replace(" ", " | ")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [row.text for row in filtered_df.collect()] == [good_text] * 3
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert_conflicting_columns_preserved(evaluate_quality(docs_df, model), "kept")
    assert evaluate_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 7), (2, 0), (2, 1), (99, 0)]]
)
def test_falls_back_to_rule_based_filtering_without_valid_labels(spark, labels):
    docs_df = documents(spark, [generate_text(0, 100), generate_text(1, 100), None])
    model = train_quality_model(
        docs_df, create_small_table(spark, labels, "doc_id long, quality int")
    )
    actual = collect_by_id(
        evaluate_quality(docs_df, model), "kept", "quality_probability"
    )
    assert actual == {0: (True, 0.5), 1: (True, 0.5), 2: (False, 0.5)}


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, ["plain words here", "### ### ###", None])
    model = train_quality_model(
        docs_df.union(docs_df),
        create_small_table(spark, enumerate([1, 0, 0]), "doc_id long, quality int"),
    )
    probabilities = collect_by_id(
        evaluate_quality(docs_df, model), "quality_probability"
    )
    assert 0 < probabilities[1] <= probabilities[0] < 1
