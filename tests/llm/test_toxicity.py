from __future__ import annotations

import random
import sys
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.llm import jobs
from formbook.llm.inputs import read_corpus_table
from formbook.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from formbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    read_sample_labels,
    with_conflicting_columns,
)

# The toxic sentences in this module and their obfuscated variants are synthetic test data.
INSULTS = ("nincompoop", "blockhead", "dunderwit")


def obfuscate_word(word, rng):
    pos = rng.randrange(1, len(word))
    return word[:pos] + rng.choice(["", *"qxwy"]) + word[pos:]


def sentence(seed, insult=""):
    return f"{generate_text(seed, 4)} {insult} {generate_text(-seed - 0.5, 4)}".replace(
        ".", ""
    )


def reference_kernel(left, right, kernel):
    def enumerate_subsequences(text):
        index_tuples = combinations(range(len(text)), kernel.length)
        skips = (
            (indices, indices[-1] - indices[0] + 1 - kernel.length)
            for indices in index_tuples
        )
        weighted = [
            ([text[i] for i in indices], kernel.decay**n)
            for indices, n in skips
            if n <= kernel.most_skipped
        ]
        norm = sum(weight**2 for _, weight in weighted) ** 0.5
        return [(chars, weight / norm) for chars, weight in weighted]

    pairs = product(enumerate_subsequences(left), enumerate_subsequences(right))
    return (
        sum(first[1] * second[1] for first, second in pairs if first[0] == second[0])
        ** kernel.degree
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        sentence(seed, obfuscate_word(rng.choice(INSULTS), rng) * (seed % 4 == 0))
        for seed in range(800)
    ]
    labels = create_small_table(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(803)] * 2,
        "doc_id long, toxic int",
    )
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, [*texts, None, "", " "])), labels
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 3, 0.5, 1)]
)
@pytest.mark.parametrize("at_once", [8_192, 3])
def test_kernel_and_nystrom_features_match_brute_force(monkeypatch, kernel, at_once):
    monkeypatch.setattr("formbook.llm.string_kernel._CHARACTERS_AT_ONCE", at_once)
    landmarks = ["blockhead", "block", "bananana", "hé漢字ad"]
    words = ["blocxkhead", "head", "", "ab", "nanana", "hé漢字"]
    index = LandmarkIndex(landmarks, kernel)
    actual = np.concatenate(list(index.similarities(words + landmarks)))
    expected = np.array(
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmarks]
            for word in words + landmarks
        ]
    )
    assert actual == pytest.approx(expected, abs=1e-5)
    features = actual @ index.whitening()
    assert features @ features[len(words) :].T == pytest.approx(expected, abs=1e-5)


def test_word_scores_match_brute_force_when_landmarks_share_subsequences():
    kernel = SubsequenceKernel()
    rng = random.Random(1)
    landmarks = [f"<{''.join(rng.choices('abs', k=6))}>" for _ in range(30)]
    weights = np.linspace(-1, 2, len(landmarks))
    # Synthetic noisy tokens, mapped to their normalized forms.
    normalized = {
        "ABsab!": "absab",
        "": "",
        "a\0b\1sa": "absa",
        "<aßb>": "assb",
        "--": "",
        "sab漢as": "sab漢as",
    }
    actual = ToxicityModel(LandmarkIndex(landmarks, kernel), weights, 0.0).word_scores(
        pa.array(list(normalized))
    )
    expected = [
        [reference_kernel(f"<{word}>", landmark, kernel) for landmark in landmarks]
        @ weights
        for word in normalized.values()
    ]
    assert actual.to_pylist() == pytest.approx(expected, abs=1e-4)


def test_word_scoring_is_vectorized():
    model = ToxicityModel(
        LandmarkIndex([f"<{word}>" for word in INSULTS], SubsequenceKernel()),
        np.ones(3),
        0.0,
    )
    words = pa.array([f"block{i}" for i in range(20_000)])
    events = []
    sys.setprofile(
        lambda frame, event, callee: events.append(
            isinstance(getattr(callee, "__self__", None), str)
        )
    )
    try:
        scores = model.word_scores(words)
    finally:
        sys.setprofile(None)
    assert len(scores) == len(words) and sum(events) < len(words) / 10


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 3, 0.5, 1), SubsequenceKernel(degree=3)],
)
def test_top_margins_match_exhaustive_search_of_adjacent_word_merges(kernel):
    # These random tokens are synthetic test data.
    rng = random.Random(2)
    landmarks = [f"<{''.join(rng.choices('abs', k=6))}>" for _ in range(30)]
    model = ToxicityModel(
        LandmarkIndex(landmarks, kernel), np.linspace(-1, 2, len(landmarks)), -1.0
    )
    word_lists = [
        ["".join(rng.choices("abS", k=rng.randint(2, 6))) for _ in range(3 * size)]
        for size in range(25)
    ]
    texts = [
        "".join(f"{word}{'.' * (i % 3 == 2)} " for i, word in enumerate(words))
        for words in word_lists
    ]
    ((_, sentences, margins),) = model.read([pa.record_batch({"text": texts})])
    for words, actual in zip(
        word_lists, np.split(margins, sentences.by_text[1:-1]), strict=True
    ):
        merged = [first + second for first, second in zip(words, [*words[1:], ""])]
        word_scores, merged_scores = (
            model.word_scores(pa.array(words + merged, pa.string()))
            .to_numpy()
            .reshape(2, len(actual), 3)
        )
        gains = (
            merged_scores - word_scores - np.pad(word_scores[:, 1:], ((0, 0), (0, 1)))
        )
        expected = word_scores.sum(axis=1) + gains.max(axis=1, initial=0) + model.bias
        assert sorted(actual)[-3:] == pytest.approx(sorted(expected)[-3:], abs=1e-12)


def test_prunes_word_merges_that_cannot_change_the_score(monkeypatch):
    model = ToxicityModel(
        LandmarkIndex([f"<{word}>" for word in INSULTS], SubsequenceKernel()),
        np.ones(3),
        -1.0,
    )
    batch_sizes = []
    original_similarities = LandmarkIndex.similarities
    words = [f"word{i}" for i in range(50)]

    def spy_similarities(index, strings):
        batch_sizes.append(len(strings.offsets) - 1)
        return original_similarities(index, strings)

    monkeypatch.setattr(LandmarkIndex, "similarities", spy_similarities)
    text = " ".join([*random.Random(3).choices(words, k=5_000), "bloc", "khead"])
    ((_, _, margins),) = model.read([pa.record_batch({"text": [text]})])
    assert (
        margins[-1] == pytest.approx(0, abs=0.01)
        and sum(batch_sizes) < len(words) ** 2 / 4
    )


def test_detects_unseen_obfuscations_without_false_positives(spark, model):
    obfuscated = [
        "BLOCKHEAD!",
        "blocckhead",
        "nincomzpoop",
        "dun-der*wit",
        "n.i.n.c.o.m.p.o.o.p",
        "b l o c k h e a d",
    ]
    texts = [
        sentence(1_000 + i, word) for i, word in enumerate(obfuscated + [""] * 100)
    ]
    predictions = collect_by_id(
        score_toxicity(documents(spark, texts), model), "predicted"
    )
    assert [doc_id for doc_id in sorted(predictions) if predictions[doc_id]] == list(
        range(len(obfuscated))
    )


def test_detects_insults_split_by_whitespace_but_not_across_documents(spark, model):
    # These split insults are synthetic test data.
    split_insults = [
        f"{insult[:i]} {insult[i:]}"
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    toxic = [
        sentence(2_000 + i, words)
        for i, words in enumerate([*split_insults, "bloc\nkhead"])
    ]
    clean = [f"{sentence(3_000)} bloc", f"khead {sentence(3_001)}"]
    predictions = collect_by_id(
        score_toxicity(documents(spark, toxic + clean).coalesce(1), model), "predicted"
    )
    assert [doc_id for doc_id in sorted(predictions) if predictions[doc_id]] == list(
        range(len(toxic))
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    long_text = generate_text(1, 200_000)
    clean = [*EDGE_CASE_TEXTS, long_text, "z" * 100_000, "a " * 50_000]
    rows = [
        *enumerate(clean),
        (50, f"{long_text} blockhead"),
        (None, "dunderwit"),
        (None, "dunderwit"),
    ]
    scored_df = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    assert_conflicting_columns_preserved(scored_df, "score")
    actual = scored_df.select("doc_id", "score", "predicted").collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) == (
            row.doc_id in (50, None)
        )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_job_classifies_held_out_documents_without_label_leakage(spark, medium_data):
    results = collect_by_id(
        jobs.toxicity_scores(spark, medium_data), "held_out", "score"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in results.items()
    )
    labels = read_sample_labels(medium_data, "toxic")
    scores, toxic = np.array(
        [
            (results[doc_id][1], label)
            for doc_id, label in labels.items()
            if results[doc_id][0]
        ]
    ).T
    assert np.mean(scores[toxic == 1, None] > scores[toxic == 0]) > 0.8
    assert np.mean((scores >= 0.7) == toxic) > 1 - toxic.mean()

    flipped_label = F.expr(
        "IF(CRC32(BINARY(STRING(doc_id))) % 3 = 1, 1 - toxic, toxic)"
    )
    tables = {
        "documents": read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .repartition(5),
        "labels": read_corpus_table(spark, medium_data, "labels").withColumn(
            "toxic", flipped_label
        ),
    }
    rescored = collect_by_id(jobs.toxicity_scores(spark, tables), "score")
    assert rescored == pytest.approx(
        {doc_id: score for doc_id, (_, score) in results.items()}, abs=1e-5
    )


def test_score_defaults_to_one_half_without_valid_labels(spark):
    docs = documents(spark, ["blockhead", None])
    model = train_toxicity_model(
        docs,
        create_small_table(spark, [(0, None), (None, 1)], "doc_id long, toxic int"),
    )
    assert collect_by_id(score_toxicity(docs, model), "score", "predicted") == {
        0: (0.5, 0),
        1: (0.5, 0),
    }


@pytest.mark.parametrize("words", ["", "same words"])
def test_uninformative_texts_get_a_constant_score(spark, words):
    docs = documents(spark, [words + " " * length for length in range(20)])
    model = train_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    assert len(set(collect_by_id(score_toxicity(docs, model), "score").values())) == 1
