"""Toxicity scoring for text, using a support vector machine (SVM) with a subsequence string kernel.

The SVM classifies sentences. The kernel between two sentences is the sum of the subsequence kernel over
their word pairs, approximated with Nystroem landmarks. A sentence's margin is therefore a sum of per-word
scores, and each distinct word is evaluated once per task.

An insult can be obfuscated with a space, so the kernel is also evaluated on every word merged with the next. In
both training and scoring, each sentence uses the merge that increases its margin most, if any. Both use only the
top three sentences of a text, so a merge is pruned when an upper bound shows that its sentence cannot reach them.

A label may apply to one sentence or a whole document. Every sentence of a clean text is clean, and a toxic
text has at least one toxic sentence. Training therefore uses multiple-instance learning, alternating between
labelling each text's highest-margin sentence and refitting (Andrews et al., 2002).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    segment_sum,
    to_binary_array,
    to_list_array,
)
from formbook.llm.frames import (
    Columns,
    with_computed_columns,
    map_blocks,
    numbers,
    store,
    sanitize_text,
)
from formbook.llm.learning import calibrated, fit_calibration, labelled_sample, minimize
from formbook.llm.memo import MEMO_BLOCK_BYTES, MemoizedFunction
from formbook.llm.string_kernel import LandmarkIndex, CodePointBatch, SubsequenceKernel
from formbook.llm.texts import Spans, TextBatch, casefold_code_points, starts_character

_WORD_START, _WORD_END = "<", ">"
_SENTENCE_TERMINATORS = b".!?\n"
_MAX_SENTENCE_WORDS = 16
_MIN_SPACED_LETTERS = 4
_STEM_LENGTHS = (5, 6, 7, 8, 9, 40)
_STEMS_PER_LANDMARK = 16
_SHORT_TEXT_WORDS = 100
_RELABEL_ITERATIONS = 3
_PAIR_BATCH_SIZE = 16_384
_CONFIDENT_MARGIN = 1.5
# Calibration features for a text: its three highest margins and the log of its sentence count.
_CALIBRATION_FEATURES = ("highest", "second", "third", "size")
_TOP_K_SENTENCES = 3
# Prior feature weights and intercept: margins of -1 give 2%, and one margin of 1 gives 98%.
_PRIOR_CALIBRATION = np.array([4.0, 2.0, 1.0, 0.0, 3.0])


class Sentences(NamedTuple):
    """A batch of sentences. Sentence ``i`` starts at word ``offsets[i]``, and text ``j`` at sentence ``by_text[j]``."""

    words: pa.Array
    offsets: np.ndarray
    by_text: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Sentences:
        """Split texts after ``.``, ``!``, ``?`` and newlines, and at the maximum sentence length."""
        words = _join_spaced_letters(texts.words())
        boundary_bytes = texts.data[words.ends - 1], texts.data.take(
            words.ends, mode="clip"
        )
        is_start = np.append(
            True, np.isin(boundary_bytes, list(_SENTENCE_TERMINATORS)).any(axis=0)
        )
        is_start[words.offsets] = True
        indices = np.arange(len(is_start))
        offsets = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_start)) % _MAX_SENTENCE_WORDS
            == 0
        )
        return cls(words.to_arrow(), offsets, np.searchsorted(offsets, words.offsets))

    def followed(self) -> np.ndarray:
        """Return the indices of words followed by another word in the same text, ignoring sentence boundaries."""
        is_text_start = np.zeros(len(self.words) + 1, bool)
        is_text_start[self.offsets[self.by_text]] = True
        return np.flatnonzero(~is_text_start[1:])

    def joined_at(self, indices: np.ndarray) -> Sentences:
        """Merge each word at ``indices`` (at most one per sentence) with the next, changing only its own sentence."""
        separator = pa.scalar(b"", self.words.type)
        pairs = pc.binary_join_element_wise(
            self.words.take(indices), self.words.take(indices + 1), separator
        )
        take_indices = np.arange(len(self.words))
        keep_mask = np.ones(len(self.words) + 1, bool)
        take_indices[indices] = len(self.words) + np.arange(len(indices))
        keep_mask[indices + 1] = False
        keep_mask[self.offsets] = True
        words = pa.concat_arrays([self.words, pairs]).take(take_indices[keep_mask[:-1]])
        return Sentences(
            words, lengths_to_offsets(keep_mask)[self.offsets], self.by_text
        )

    def ranked(self, margins: np.ndarray) -> np.ndarray:
        """Return sentence indices sorted by text, then by descending margin."""
        return np.lexsort((-margins, parent_indices(np.diff(self.by_text))))

    def needed_to_lead(self, margins: np.ndarray) -> np.ndarray:
        """Return the third-highest margin in each sentence's text, or ``-inf`` if the text has fewer than three."""
        counts = np.diff(self.by_text)
        sorted_margins = np.append(margins[self.ranked(margins)], -np.inf)
        return np.repeat(
            sorted_margins[
                np.where(
                    counts >= _TOP_K_SENTENCES,
                    self.by_text[:-1] + _TOP_K_SENTENCES - 1,
                    -1,
                )
            ],
            counts,
        )


class ToxicityModel(NamedTuple):
    landmarks: LandmarkIndex
    weights: np.ndarray
    """A word's contribution to its sentence's margin, per unit of similarity to each landmark."""
    bias: float
    calibration: np.ndarray = _PRIOR_CALIBRATION
    most_sentences: float = math.inf
    """The maximum sentence count seen in calibration. The effect of text length is not extrapolated beyond it."""

    def word_scores(self, words: pa.Array) -> pa.Array:
        return pa.array(self._scores(_normalize_words(words)))

    def pair_scores(
        self,
        words: pa.Array,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        should_score: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Score the ``words`` at ``left_ids`` merged with those at ``right_ids``, once per distinct normalized pair.

        ``should_score`` maps upper bounds on the scores to a mask of pairs to evaluate. Other pairs score ``-inf``.
        """
        codes, offsets = _normalize_words(words)
        encoded = to_binary_array(
            codes.view(np.uint8), offsets * codes.itemsize
        ).dictionary_encode()
        vocab_ids, (data, offsets) = encoded.indices.to_numpy().astype(
            np.int64
        ), from_binary_array(encoded.dictionary)
        vocab = CodePointBatch(data.view(codes.dtype), offsets // codes.itemsize)
        pairs, inverse = np.unique(
            vocab_ids[left_ids] << 32 | vocab_ids[right_ids], return_inverse=True
        )
        upper_bounds = np.concatenate(
            [
                self.landmarks.ceilings(batch, self.weights)
                for batch in _concat_word_pairs(vocab, pairs)
            ]
        )
        is_candidate = should_score(upper_bounds[inverse])
        scores = np.zeros(len(pairs))
        candidates = np.flatnonzero(np.bincount(inverse[is_candidate]))
        scores[candidates] = np.concatenate(
            [
                self._scores(batch)
                for batch in _concat_word_pairs(vocab, pairs[candidates])
            ]
        )
        return np.where(is_candidate, scores[inverse], -np.inf)

    def _scores(self, normalized_words: CodePointBatch) -> np.ndarray:
        batches = self.landmarks.similarities(normalized_words)
        return np.concatenate(
            [np.einsum("ij,j->i", batch, self.weights) for batch in batches]
        )

    def read(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Sentences, np.ndarray]]:
        """Yield each block with its sentences and margins. Each text's top sentences use their best word merge."""
        # Only word scores are cached across blocks. Pairs repeat too rarely to justify the lookup cost.
        word_scores = MemoizedFunction(self.word_scores)
        for block in blocks:
            sentences = Sentences.of(TextBatch.of(block["text"]))
            encoded = sentences.words.dictionary_encode()
            scores = word_scores(encoded.dictionary).take(encoded.indices).to_numpy()
            merge_indices, gains = _select_word_merges(
                self._join_gains(sentences, encoded, scores), sentences.offsets
            )
            margins = segment_sum(scores, sentences.offsets, float) + gains + self.bias
            yield block, sentences.joined_at(merge_indices), margins

    def _join_gains(
        self, sentences: Sentences, encoded: pa.DictionaryArray, scores: np.ndarray
    ) -> np.ndarray:
        """Compute the margin gain from merging each word with the next, in sentences that could reach the top three."""
        word_ids = encoded.indices.to_numpy()
        left_indices = sentences.followed()
        right_scores, sums = np.append(scores, 0), segment_sum(
            scores, sentences.offsets, float
        )
        right_scores[sentences.offsets] = 0
        left_scores, right_scores, sentence_ids = (
            scores[left_indices],
            right_scores[left_indices + 1],
            parent_indices(np.diff(sentences.offsets))[left_indices],
        )
        thresholds = sentences.needed_to_lead(sums + self.bias)

        def should_score(upper_bounds: np.ndarray) -> np.ndarray:
            max_gains = upper_bounds - left_scores - right_scores
            return (max_gains > 0) & (
                sums[sentence_ids] + max_gains + self.bias >= thresholds[sentence_ids]
            )

        gains = np.zeros(len(scores))
        gains[left_indices] = (
            self.pair_scores(
                encoded.dictionary,
                word_ids[left_indices],
                word_ids[left_indices + 1],
                should_score,
            )
            - left_scores
            - right_scores
        )
        return gains

    def evidence(self, sentences: Sentences, margins: np.ndarray) -> np.ndarray:
        """Build the calibration features for each text. Missing sentences are treated as empty."""
        counts = np.minimum(np.diff(sentences.by_text), self.most_sentences)
        sorted_margins = np.append(margins[sentences.ranked(margins)], self.bias)
        top_margins = [
            sorted_margins[np.where(counts > rank, sentences.by_text[:-1] + rank, -1)]
            for rank in range(_TOP_K_SENTENCES)
        ]
        return np.column_stack(
            [*np.minimum(top_margins, _CONFIDENT_MARGIN), np.log1p(counts)]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 12_000,
    landmarks: int = 320,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model to predict the probability of label 1 from at most ``max_rows`` labelled sentences or documents.

    Three quarters of the rows are used to select the ``landmarks`` and fit the SVM, with the squared hinge loss
    weighted by ``cost``; the rest are held out for calibration. If either class is missing, the model predicts
    the smoothed positive rate for every text, which is 0.5 when there are no examples.
    """
    sample_df = labelled_sample(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    train_df = sample_df.where("NOT calibrates")
    num_rows, num_toxic = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < num_toxic < num_rows:
        intercept_only = np.append(
            np.zeros(len(_CALIBRATION_FEATURES)),
            math.log((num_toxic + 1) / (num_rows - num_toxic + 1)),
        )
        return ToxicityModel(
            LandmarkIndex([], kernel), np.zeros(0), 0.0, intercept_only
        )

    # With few toxic texts, additional toxic stems would only be words that those texts share by chance.
    toxic_stems, hard_negatives = _choose_landmarks(
        train_df, min(landmarks // 2, num_toxic), kernel
    )
    landmark_index = LandmarkIndex(toxic_stems + hard_negatives, kernel)
    whitening = landmark_index.whitening()
    # Initialize the weights so that toxic stems score 1 and hard negatives score 0.
    model = ToxicityModel(
        landmark_index, whitening @ whitening[: len(toxic_stems)].sum(axis=0), -1.0
    )
    clean_features: dict[tuple[object, int], np.ndarray] = {}
    for _ in range(_RELABEL_ITERATIONS):
        keys, is_toxic, features = _select_top_margin_sentences(
            train_df, model, whitening
        )
        clean_features |= {
            key: row.copy()
            for key, row, skip in zip(keys, features, is_toxic)
            if not skip
        }
        weights = _fit_svm(features[is_toxic], clean_features.values(), cost)
        model = ToxicityModel(landmark_index, whitening @ weights[:-1], weights[-1])
    return _calibrate(model, sample_df.where("calibrates"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Every sentence is scored. Case and non-alphanumeric characters within a word are ignored. Space-separated
    letters are treated as one word, as are two adjacent words that score higher when merged.
    A null or empty text is scored as an empty sentence. Rows are scored independently, without a shuffle.
    """

    def score_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, sentences, margins in model.read(blocks):
            scores = calibrated(model.evidence(sentences, margins), model.calibration)
            yield {"score": scores, "predicted": scores >= threshold}

    return with_computed_columns(
        docs,
        score_blocks,
        "score double, predicted int",
        MEMO_BLOCK_BYTES,
        text=sanitize_text(text_column),
    )


def _select_word_merges(
    gains: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of words to merge with the next word, and the margin gain for each sentence."""
    sentence_ids = parent_indices(np.diff(offsets))
    best_gains = np.maximum(np.maximum.reduceat(gains, offsets[:-1]), 0)
    indices = np.flatnonzero((gains > 0) & (gains == best_gains[sentence_ids]))
    return indices[runs(sentence_ids[indices])[0]], best_gains


def _join_spaced_letters(words: Spans) -> Spans:
    lengths = words.ends - words.starts
    is_letter = (lengths == 1) | (lengths == 2) & ~starts_character(
        words.data[words.ends - 1]
    )
    starts, sizes = runs(is_letter, words.text_numbers)
    is_spaced = is_letter[starts] & (sizes >= _MIN_SPACED_LETTERS)
    ends = words.ends.copy()
    keep_mask = np.ones(len(lengths), bool)
    ends[starts[is_spaced]] = ends[(starts + sizes - 1)[is_spaced]]
    keep_mask[concat_ranges(starts[is_spaced] + 1, sizes[is_spaced] - 1)] = False
    return words._replace(ends=ends).where(keep_mask)


def _normalize_words(words: pa.Array) -> CodePointBatch:
    """Case-fold each word, keep only its letters and digits, and add start and end markers."""
    data, offsets = from_binary_array(words)
    # Case-fold all words as a single string, with bytes 0 and 1 reserved for the markers.
    delimited = np.insert(
        np.maximum(data, 2),
        np.repeat(offsets, 2),
        np.tile(np.uint8([1, 0]), len(offsets)),
    )[1:-1]
    codes, _, keep_mask = casefold_code_points([delimited.tobytes().decode()])
    codes = codes[keep_mask | (codes < 2)]
    offsets = np.append(np.flatnonzero(codes == 0), len(codes))
    codes[offsets[:-1]], codes[offsets[1:] - 1] = ord(_WORD_START), ord(_WORD_END)
    return CodePointBatch(codes, offsets)


def _concat_word_pairs(
    vocab: CodePointBatch, pairs: np.ndarray
) -> Iterator[CodePointBatch]:
    """Yield batches of concatenated words without the inner markers. Each pair packs two 32-bit ``vocab`` indices."""
    codes, offsets = vocab
    for batch in np.array_split(pairs, 1 + len(pairs) // _PAIR_BATCH_SIZE):
        left_ids = batch >> 32
        right_ids = batch & (1 << 32) - 1
        starts = np.column_stack([offsets[left_ids], offsets[right_ids] + 1]).ravel()
        ends = np.column_stack(
            [offsets[left_ids + 1] - 1, offsets[right_ids + 1]]
        ).ravel()
        yield CodePointBatch(
            codes.take(concat_ranges(starts, ends - starts)),
            lengths_to_offsets(ends - starts)[::2],
        )


def _to_normalized_strings(words: pa.Array) -> list[str]:
    codes, offsets = _normalize_words(words)
    return (
        np.insert(codes, offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-32-le")
        .split(" ")[:-1]
    )


def _choose_landmarks(
    sample_df: DataFrame, max_per_class: int, kernel: SubsequenceKernel
) -> tuple[list[str], list[str]]:
    """Select words and prefixes typical of toxic texts, and the most similar clean words as hard negatives."""
    stems_df = map_blocks(
        sample_df,
        _count_stems,
        "stem string, toxic long, clean long, prominence long",
        MEMO_BLOCK_BYTES,
    )
    stems_df = store(
        stems_df.groupBy("stem").agg(
            *(F.sum(name).alias(name) for name in stems_df.columns[1:])
        ),
        "stems",
    )
    toxicity_score = F.expr("SQRT(prominence) * LOG((toxic + 1) / (clean + 1))")
    candidates_df = stems_df.where("toxic > clean").orderBy(
        -toxicity_score, -F.length("stem"), "stem"
    )
    toxic_stems: list[str] = []
    for (stem,) in (
        candidates_df.select("stem")
        .limit(_STEMS_PER_LANDMARK * max_per_class)
        .collect()
    ):
        if len(toxic_stems) < max_per_class and not stem.startswith(tuple(toxic_stems)):
            toxic_stems.append(stem)
    index = LandmarkIndex(toxic_stems, kernel)

    def compute_max_similarity(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            batches = index.similarities(block["stem"].to_pylist())
            yield {
                "likeness": np.concatenate(
                    [batch.max(axis=1, initial=0) for batch in batches]
                )
            }

    clean_words_df = stems_df.where(
        (F.col("clean") > F.col("toxic")) & F.col("stem").endswith(_WORD_END)
    )
    similarity_df = with_computed_columns(
        clean_words_df, compute_max_similarity, "likeness double", stem=F.col("stem")
    )
    hard_negatives_df = similarity_df.orderBy(
        F.expr("likeness * LOG(1 + clean)").desc(), "stem"
    ).limit(max_per_class)
    return toxic_stems, [row.stem for row in hard_negatives_df.collect()]


def _count_stems(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute the document frequency of each word and word prefix in toxic and clean texts.

    Each toxic text adds at most 100 to a stem's ``prominence``, and less if the stem is infrequent in a long text.
    """
    for block in blocks:
        words = _join_spaced_letters(TextBatch.of(block["text"]).words())
        encoded = words.to_arrow().dictionary_encode()
        is_toxic = block["label"].to_numpy() == 1
        normalized_words = pa.array(
            _to_normalized_strings(encoded.dictionary), pa.string()
        )
        word_ids = encoded.indices.to_numpy()
        text_ids = words.text_numbers
        lengths = pc.utf8_length(normalized_words).to_numpy()[word_ids]
        for prev_length, length in zip((0, *_STEM_LENGTHS), _STEM_LENGTHS):
            stems = pc.utf8_slice_codeunits(
                normalized_words, 0, length
            ).dictionary_encode()
            pairs = np.sort(
                (stems.indices.to_numpy()[word_ids].astype(np.int64) << 32 | text_ids)[
                    lengths > prev_length
                ]
            )
            pair_starts, term_counts = runs(pairs)
            stem_ids, pair_text_ids = np.divmod(pairs[pair_starts], 1 << 32)
            weights = np.minimum(
                100,
                100 * _SHORT_TEXT_WORDS * term_counts // words.per_text[pair_text_ids],
            )
            pair_stats = {
                "toxic": is_toxic[pair_text_ids],
                "clean": ~is_toxic[pair_text_ids],
                "prominence": weights * is_toxic[pair_text_ids],
            }
            stem_starts, text_counts = runs(stem_ids)
            sums = {
                name: segment_sum(values, lengths_to_offsets(text_counts))
                for name, values in pair_stats.items()
            }
            yield {"stem": stems.dictionary.take(stem_ids[stem_starts]), **sums}


def _select_top_margin_sentences(
    sample_df: DataFrame, model: ToxicityModel, whitening: np.ndarray
) -> tuple[list[tuple[object, int]], np.ndarray, np.ndarray]:
    """Return the key, label and Nystroem features of each text's highest-margin sentence. Skip texts with no words."""

    def extract_features(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, sentences, margins in model.read(blocks):
            has_words = np.diff(sentences.by_text) > 0
            text_starts = sentences.by_text[:-1]
            top_indices = np.append(sentences.ranked(margins), 0)[text_starts]
            sizes = np.append(np.diff(sentences.offsets), 0)[top_indices] * has_words
            words = _normalize_words(
                sentences.words.take(
                    concat_ranges(sentences.offsets[top_indices], sizes)
                )
            )
            similarities = np.concatenate(
                [
                    batch.astype(np.float32)
                    for batch in model.landmarks.similarities(words)
                ]
            )
            features = (
                segment_sum(similarities, lengths_to_offsets(sizes), float) @ whitening
            ).astype(np.float32)
            offsets = np.arange(len(features) + 1) * whitening.shape[1]
            yield {
                "sentence": np.where(has_words, top_indices - text_starts, -1),
                "features": to_list_array(features.ravel(), offsets),
            }

    top_sentences = with_computed_columns(
        sample_df,
        extract_features,
        "sentence int, features array<float>",
        text=F.col("text"),
    ).where("sentence >= 0")
    top_sentences = (
        top_sentences.select("doc", "sentence", "label", "features")
        .toArrow()
        .sort_by("doc")
    )
    keys = list(
        zip(top_sentences["doc"].to_pylist(), top_sentences["sentence"].to_pylist())
    )
    features = (
        top_sentences["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(top_sentences), whitening.shape[1])
    )
    return keys, top_sentences["label"].to_numpy() == 1, features


def _fit_svm(
    toxic_features: np.ndarray, clean_features: Collection[np.ndarray], cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss in the primal (Chapelle, 2007) and return its weights and bias."""
    signed_features = np.ones(
        (len(toxic_features) + len(clean_features), toxic_features.shape[1] + 1)
    )
    signed_features[:, :-1] = [*toxic_features, *clean_features] or 0
    signed_features[len(toxic_features) :] *= -1

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        support = signed_features[signed_features @ weights < 1]
        return weights - np.linalg.solve(
            np.eye(len(weights)) / cost + support.T @ support, support.sum(axis=0)
        )

    return minimize(loss, newton_step, np.zeros(signed_features.shape[1]))


def _calibrate(model: ToxicityModel, holdout_df: DataFrame) -> ToxicityModel:
    def extract_features(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, sentences, margins in model.read(blocks):
            yield dict(zip(_CALIBRATION_FEATURES, model.evidence(sentences, margins).T))

    features_df = with_computed_columns(
        holdout_df,
        extract_features,
        ", ".join(f"{name} double" for name in _CALIBRATION_FEATURES),
        text=F.col("text"),
    )
    *features, labels = numbers(
        features_df.select(*_CALIBRATION_FEATURES, "label").toArrow(),
        *_CALIBRATION_FEATURES,
        "label",
    )
    calibration = fit_calibration(
        np.column_stack(features), labels, _PRIOR_CALIBRATION, precision=1.0
    )
    return model._replace(
        calibration=calibration,
        most_sentences=max(1, round(np.expm1(features[-1].max(initial=0)))),
    )
