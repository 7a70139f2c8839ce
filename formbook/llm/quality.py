"""Text quality filtering with exact count-based rules and a calibrated classifier on hashed n-grams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formbook.llm.arrays import (
    interval_mask,
    parent_indices,
    find_duplicate_indices,
    segment_sum,
    to_binary_array,
    to_list_array,
)
from formbook.llm.frames import (
    Columns,
    with_computed_columns,
    map_blocks,
    numbers,
    utf8_bytes,
)
from formbook.llm.hashing import mix, rolling_hashes, window_hashes
from formbook.llm.learning import calibrated, fit_calibration, labelled_sample
from formbook.llm.texts import Spans, TextBatch, is_space, starts_character

SYMBOLS = b"#*$%&|<>"

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_REPEAT_WINDOW = 3
_TRAINING_ROWS_PER_TASK = 1_200
_IDENTITY_CALIBRATION = np.array([1.0, 0.0])


class QualityThresholds(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


class HashedNgrams(NamedTuple):
    """Case-sensitive feature hashing of word and character n-grams into ``2 ** bits`` buckets.

    ``echoes`` sets the widths of the repetition features, which record only whether a word n-gram starts and
    ends with the same word. They let the model penalise repetition even for words not repeated in training.
    """

    words: tuple[int, ...] = (1, 2)
    characters: tuple[int, ...] = (2, 4)
    echoes: tuple[int, ...] = (2,)
    bits: int = 17

    def extract(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as CSR indices, values and offsets.

        Each value is the square root of a bucket's relative frequency, so rows have unit L2 norm.
        """
        if texts.count == 1:
            # A very long text is always alone in its batch, so count incrementally here to bound memory.
            totals = sum(
                np.bincount(chunk, minlength=1 << self.bits)
                for chunk in self._cells(texts)
            )
            flat_indices = np.flatnonzero(totals)
            counts = totals[totals > 0]
        else:
            flat_indices, counts = np.unique(
                np.concatenate(list(self._cells(texts))), return_counts=True
            )
        rows, buckets = np.divmod(flat_indices, 1 << self.bits)
        offsets = np.searchsorted(rows, np.arange(texts.count + 1))
        return (
            buckets.astype(np.int32),
            np.sqrt(counts / segment_sum(counts, offsets)[rows]),
            offsets,
        )

    def _cells(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield the row and bucket of every n-gram, packed into a flat index."""
        for chunk, overlap_start in texts.stretches(
            max((1, *self.words, *self.echoes))
        ):
            words = chunk.words()
            sequences = (
                words.hashes(),
                words.offsets,
                np.searchsorted(words.starts, overlap_start),
            )
            yield from (
                self._hashed(*sequences, width, window_hashes) for width in self.words
            )
            yield from (
                self._hashed(*sequences, width, _repetition_hashes)
                for width in self.echoes
            )
        for chunk, overlap_start in texts.stretches(
            max((1, *self.characters)), of_characters=True
        ):
            char_starts = np.flatnonzero(starts_character(chunk.data))
            # Represent each character by the first and last bytes of its UTF-8 encoding.
            last_bytes = chunk.data[np.append(char_starts, len(chunk.data))[1:] - 1]
            characters = chunk.data[char_starts] + 256 * last_bytes.astype(np.uint16)
            sequences = (
                characters,
                np.searchsorted(char_starts, chunk.offsets),
                np.searchsorted(char_starts, overlap_start),
            )
            yield from (
                self._hashed(*sequences, width, rolling_hashes)
                for width in self.characters
            )

    def _hashed(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        start_limit: int,
        width: int,
        hash_windows: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Return the flat indices of the n-grams that start within the first ``start_limit`` tokens."""
        starts = offsets[:-1]
        index_dtype = np.min_scalar_type(len(offsets) << self.bits)
        ngram_counts = np.maximum(
            np.minimum(offsets[1:] - width + 1, start_limit) - starts, 0
        )
        buckets = (hash_windows(tokens, width) >> 64 - self.bits).astype(index_dtype)
        rows = np.repeat(
            np.arange(len(starts), dtype=index_dtype) << self.bits, ngram_counts
        )
        return (
            rows
            | buckets[
                interval_mask(len(tokens), starts, starts + ngram_counts)[
                    : len(buckets)
                ]
            ]
        )


class QualityModel(NamedTuple):
    features: HashedNgrams
    weights: np.ndarray
    intercept: float
    calibration: np.ndarray = _IDENTITY_CALIBRATION

    def margins(self, texts: TextBatch) -> np.ndarray:
        indices, values, offsets = self.features.extract(texts)
        return (
            segment_sum(self.weights[indices] * values, offsets, float) + self.intercept
        )

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        return calibrated(self.margins(texts)[:, None], self.calibration)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 6_000,
    features: HashedNgrams = HashedNgrams(),
    inverse_regularization: float = 30.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model that predicts the probability of label 1, using at most ``max_rows`` labelled documents.

    An MLlib logistic regression is fitted on three quarters of the sample, and the rest is held out for
    calibration. If either class is missing from the training split, the model predicts the smoothed positive
    rate for every text, which is 0.5 when the split is empty.
    """
    sample_df = labelled_sample(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    train_df = sample_df.where("NOT calibrates")
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_positive < n_rows:
        return QualityModel(
            features,
            np.zeros(1 << features.bits),
            math.log((n_positive + 1) / (n_rows - n_positive + 1)),
        )

    n_partitions = math.ceil(n_rows / _TRAINING_ROWS_PER_TASK)
    features_df = _build_feature_vectors(
        train_df.repartitionById(
            n_partitions, F.pmod(F.hash("doc"), F.lit(n_partitions))
        ),
        features,
    )
    estimator = LogisticRegression(
        regParam=1 / (inverse_regularization * n_rows),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    lr_model = estimator.fit(features_df)
    model = QualityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"margin": model.margins(TextBatch.of(batch["text"]))} for batch in batches
        )

    holdout_df = with_computed_columns(
        sample_df.where("calibrates"),
        compute_margins,
        "margin double",
        text=utf8_bytes("text"),
    )
    margins, targets = numbers(
        holdout_df.select("margin", "label").toArrow(), "margin", "label"
    )
    return model._replace(
        calibration=fit_calibration(margins[:, None], targets, _IDENTITY_CALIBRATION)
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``quality_probability`` and ``kept`` columns, without a shuffle.

    The statistics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by word
    trigrams that occur more than once in the text. ``base_failed`` flags texts with too few words or too many
    repeated words. ``kept`` is true if a text passes those rules and meets the probability threshold.

    Null and empty texts have all-zero counts and therefore fail. Each row is evaluated independently.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            counts = _compute_text_stats(texts)
            probabilities = model.probabilities(texts)
            too_repetitive = (
                100 * counts["n_repeat_words"]
                > thresholds.max_repeat_percent * counts["n_words"]
            )
            fails_rules = (counts["n_words"] < thresholds.min_words) | too_repetitive
            keep_mask = ~fails_rules & (probabilities >= thresholds.min_probability)
            yield {
                **counts,
                "base_failed": fails_rules,
                "kept": keep_mask,
                "quality_probability": probabilities,
            }

    added_schema = f"{_COUNTS_SCHEMA}, base_failed boolean, kept boolean, quality_probability double"
    return with_computed_columns(
        docs, evaluate_batches, added_schema, text=utf8_bytes(text_column)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"))
    return (
        evaluate_quality(nested_df, model, thresholds, f"row.{text_column}")
        .where("kept")
        .select("row.*")
    )


def _repetition_hashes(words: np.ndarray, width: int) -> np.ndarray:
    last_words = words[width - 1 :]
    return mix(2 * width + (last_words == words[: len(last_words)]))


def _build_feature_vectors(sample_df: DataFrame, features: HashedNgrams) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            indices, values, offsets = features.extract(TextBatch.of(batch["text"]))
            type_tags = np.zeros(len(batch), np.int8)
            sizes = np.full(len(batch), 1 << features.bits, np.int32)
            fields = [
                type_tags,
                sizes,
                to_list_array(indices, offsets),
                to_list_array(values, offsets),
            ]
            yield {
                "label": batch["label"],
                "features": pa.StructArray.from_arrays(fields, vector_type.names),
            }

    return map_blocks(
        sample_df,
        vectorize_batches,
        StructType().add("label", "double").add("features", VectorUDT()),
    )


def _compute_text_stats(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words()
    in_word = ~is_space(texts.data)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": words.per_text,
        "word_chars": segment_sum(
            in_word & starts_character(texts.data), texts.offsets
        ),
        "n_symbols": segment_sum(is_symbol[texts.data], texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.split(texts.data == ord("\n"))
    lines = lines.where(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    distinct_keys = np.unique(lines.text_numbers << 32 | _codes(lines.to_arrow()))
    return lines.per_text - np.bincount(distinct_keys >> 32, minlength=texts.count)


def _count_words_in_repeated_windows(words: Spans) -> np.ndarray:
    codes = _codes(words.to_arrow())
    starts, window_counts = words.windows(_REPEAT_WINDOW)
    text_ids = parent_indices(window_counts).astype(np.int32)
    # Prefilter by hash to rule out most windows cheaply, then compare the candidates word by word.
    candidates = find_duplicate_indices(
        window_hashes(mix(codes), _REPEAT_WINDOW)[starts] + mix(text_ids)
    )
    starts = starts[candidates]
    windows = np.column_stack(
        [
            text_ids[candidates],
            *(codes[starts + offset] for offset in range(_REPEAT_WINDOW)),
        ]
    )
    window_codes = _codes(
        to_binary_array(
            windows.ravel(), np.arange(len(windows) + 1) * 4 * (_REPEAT_WINDOW + 1)
        )
    )
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    return segment_sum(
        interval_mask(len(codes), repeated_starts, repeated_starts + _REPEAT_WINDOW),
        words.offsets,
    )


def _codes(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings as small integers that are equal if and only if the strings are."""
    return strings.dictionary_encode().indices.to_numpy()
