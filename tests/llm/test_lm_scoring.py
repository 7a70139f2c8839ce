from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import jobs
from formbook.llm.context_mixing import ContextMixer, extract_ngrams
from formbook.llm.lm_scoring import score_documents, train_language_model
from formbook.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

TRAINING_TEXTS = [generate_text(seed, 400) for seed in range(60)]


def reference_ngrams(text):
    data = bytes(5) + " ".join(split_lowercase_words(text)).encode() + b"\n"
    return np.array([int.from_bytes(data[i : i + 6]) for i in range(len(data) - 5)])


def reference_baseline_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield pytest.approx(
            (len(token_counts), np.count_nonzero(token_counts), counts.total(), score),
            rel=1e-9,
            abs=1e-9,
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS))


def test_scoring_job_matches_reference_and_excludes_held_out_texts_from_training(
    spark, small_data
):
    texts = read_sample_texts(small_data)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores_df = jobs.language_model_scores(spark, small_data)
    expected = reference_baseline_scores(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        texts.values(),
    )
    assert collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == dict(zip(texts, expected))
    held_out_scores = collect_by_id(scores_df.where("held_out"), "bits_per_byte")
    assert (
        held_out_scores.keys() == held_out_ids
        and 1 < np.median(list(held_out_scores.values())) < 2.6
    )

    modified_df = documents(
        spark,
        [
            (doc_id, "other" if doc_id in held_out_ids else text)
            for doc_id, text in texts.items()
        ],
        7,
    )
    rescored_df = jobs.language_model_scores(spark, {"documents": modified_df}).where(
        "NOT held_out"
    )
    assert collect_by_id(rescored_df, "score") == pytest.approx(
        collect_by_id(scores_df.where("NOT held_out"), "score")
    )


@pytest.mark.parametrize("frequent_words", [0, 50])
def test_scores_match_reference_for_edge_case_and_long_texts(
    spark, model, frequent_words
):
    texts = [*EDGE_CASE_TEXTS, generate_text(100, 80), generate_text(101, 40_000)]
    scores_df = score_documents(
        with_conflicting_columns(documents(spark, texts)), model, frequent_words
    )
    expected = dict(enumerate(reference_baseline_scores(TRAINING_TEXTS, texts)))
    assert (
        collect_by_id(scores_df, "n_tokens", "n_known", "train_tokens", "base_score")
        == expected
    )
    code_lengths = [model.mixer.code_lengths(reference_ngrams(text)) for text in texts]
    expected = {
        doc_id: pytest.approx((-bits.sum() * math.log10(2), bits.mean()))
        for doc_id, bits in enumerate(code_lengths)
    }
    assert collect_by_id(scores_df, "score", "bits_per_byte") == expected


@pytest.mark.parametrize("at_once", [1, 7])
def test_ngrams_are_independent_of_chunk_boundaries(monkeypatch, at_once):
    monkeypatch.setattr("formbook.llm.context_mixing._GRAMS_AT_ONCE", at_once)
    chunks = [
        np.split(ngrams, offsets[1:-1])
        for ngrams, offsets in extract_ngrams(TextBatch.of(pa.array(EDGE_CASE_TEXTS)))
    ]
    np.testing.assert_equal(
        [np.concatenate(doc_chunks) for doc_chunks in zip(*chunks)],
        [reference_ngrams(text) for text in EDGE_CASE_TEXTS],
    )


def test_next_byte_probabilities_sum_to_one(model):
    for ngram in [
        0,
        *reference_ngrams(TRAINING_TEXTS[0])[:20],
        *reference_ngrams("qqq 漢"),
    ]:
        assert np.exp2(
            -model.mixer.code_lengths(ngram & ~0xFF | np.arange(256))
        ).sum() == pytest.approx(1)


def test_online_learning_reduces_loss_on_unseen_text_and_keeps_noise_loss_high(model):
    text = generate_text(200, 5_000)
    mixers = model.mixer, ContextMixer.untrained(model.mixer.table)
    trained_loss, untrained_loss = (
        mixer.code_lengths(reference_ngrams(text)).mean() for mixer in mixers
    )
    assert trained_loss < untrained_loss
    assert (
        model.mixer.code_lengths(reference_ngrams(text[::-1])).mean() > 2 * trained_loss
    )


def test_scoring_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, []))
    rows = score_documents(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), untrained_model
    ).collect()
    assert [tuple(row[1:]) for row in rows] == [
        pytest.approx((3, 0, 0, 0, -32 * math.log10(2), 8))
    ] * 3
    assert score_documents(documents(spark, []), untrained_model).isEmpty()


def test_bit_counts_are_exact_for_every_context(model):
    def get_bit_contexts(ngram, order):
        bits = f"{ngram:048b}"
        return [(order, bits[40 - 8 * order : i], bits[i]) for i in range(40, 48)]

    ngram_counts = Counter(
        np.concatenate([reference_ngrams(text) for text in TRAINING_TEXTS]).tolist()
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts.update(
            {key: count for order in range(6) for key in get_bit_contexts(ngram, order)}
        )
    query_ngrams = [
        *ngram_counts,
        *reference_ngrams(f"{generate_text(300, 50)} qqq \0 漢").tolist(),
    ]
    actual = model.mixer.table.bit_counts(np.array(query_ngrams))
    for order in range(6):
        contexts = [
            key[1] for ngram in query_ngrams for key in get_bit_contexts(ngram, order)
        ]
        expected = [
            [context_counts[order, context, bit] for context in contexts]
            for bit in "01"
        ]
        np.testing.assert_array_equal(actual[:, order].reshape(2, -1), expected)


@pytest.mark.parametrize("frequent_grams", [0, 500])
def test_joined_and_broadcast_ngrams_produce_same_scores(
    spark, model, monkeypatch, frequent_grams
):
    monkeypatch.setattr("formbook.llm.lm_scoring._GRAMS_PER_SHARE", 700)
    texts = [*EDGE_CASE_TEXTS, TRAINING_TEXTS[0], generate_text(102, 300)]
    scores_df = score_documents(
        documents(spark, texts), model, frequent_grams=frequent_grams
    )
    ngrams = [reference_ngrams(text) for text in texts]
    code_lengths = np.split(
        model.mixer.code_lengths(np.concatenate(ngrams)),
        np.cumsum([len(doc_ngrams) for doc_ngrams in ngrams[:-1]]),
    )
    assert collect_by_id(scores_df, "bits_per_byte") == pytest.approx(
        {doc_id: bits.mean() for doc_id, bits in enumerate(code_lengths)}, rel=1e-9
    )
