"""Feature preprocessing: imputation, standardisation and one-hot encoding into a feature vector.

Statistics are fitted once on the training rows and then applied as a plain projection. MLlib's
built-in stages differ in ways that matter here: its median is approximate and never interpolated,
and its scaler divides by the sample standard deviation.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.models.examples import VectorLayout
from formbook.operators.profile import compute_modes
from formbook.operators.quantiles import exact_medians, quantiles_by_index
from formbook.operators.reshape import (
    exclude_from_codegen,
    typed_array,
    explode_with_position,
)
from formbook.sources.small import collect_at_most

MAX_INDICATORS = 100_000

# Squaring magnitudes outside this range can overflow or underflow, so such columns are rescaled first.
_SAFE_SQUARE_RANGE = (1e-140, 1e140)
_SCALE_FACTORS = (2.0**-600, 1.0, 2.0**600)

FillValues = Mapping[str, float | str | None]


class NumericRule(NamedTuple):
    """Imputation and scaling parameters. ``fill`` is the median; ``centre`` and ``scale`` are post-imputation."""

    fill: float
    centre: float
    scale: float


class CategoryRule(NamedTuple):
    """One-hot encoding over ``values``. Nulls are imputed with ``fill``, if set."""

    values: list[str]
    fill: str | None


@dataclass(frozen=True)
class Preprocessor:
    """Builds vectors of standardised numeric features followed by one-hot encoded categorical features.

    A numeric column with no observed values has no rule and is encoded as 0.
    """

    numbers: Mapping[str, NumericRule | None]
    categories: Mapping[str, CategoryRule]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        fill_text: bool = False,
    ) -> Preprocessor:
        return cls.fit_each(
            df, [F.lit(True)], numeric_cols, categorical_cols, fill_text
        )[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        subset_filters: Sequence[Column],
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        fill_text: bool = False,
    ) -> list[Preprocessor]:
        """Fit one preprocessor per row subset (e.g. per fold), sharing scans across all subsets."""
        flagged_df = df.withColumn("_subsets", F.array(*subset_filters))
        numeric_rules, category_rules = run_concurrently(
            df.sparkSession,
            lambda: (
                _fit_numeric_rules(
                    _unpivot_by_subset(flagged_df, numeric_cols, "double")
                )
                if numeric_cols
                else {}
            ),
            lambda: (
                _fit_category_rules(
                    _unpivot_by_subset(flagged_df, categorical_cols, "string"),
                    fill_text,
                )
                if categorical_cols
                else {}
            ),
        )
        empty_rule = CategoryRule([], None)
        return [
            cls(
                {
                    name: numeric_rules.get(i)
                    for i, name in enumerate(
                        numeric_cols, subset_idx * len(numeric_cols)
                    )
                },
                {
                    name: category_rules.get(i, empty_rule)
                    for i, name in enumerate(
                        categorical_cols, subset_idx * len(categorical_cols)
                    )
                },
            )
            for subset_idx in range(len(subset_filters))
        ]

    def limited_to(self, columns: Sequence[str]) -> Preprocessor:
        """Return a preprocessor restricted to ``columns``, all of which must have been fitted."""
        return Preprocessor(
            {
                name: self.numbers[name]
                for name in columns
                if name not in self.categories
            },
            {
                name: self.categories[name]
                for name in columns
                if name in self.categories
            },
        )

    @property
    def slot_names(self) -> list[str]:
        one_hot_names = (
            f"{name}={value}"
            for name, rule in self.categories.items()
            for value in rule.values
        )
        return [*self.numbers, *one_hot_names]

    @property
    def slot_spans(self) -> dict[str, tuple[int, int]]:
        """Each column's zero-based offset and width in the feature vector."""
        widths = dict.fromkeys(self.numbers, 1) | {
            name: len(rule.values) for name, rule in self.categories.items()
        }
        return dict(
            zip(widths, zip(accumulate(widths.values(), initial=0), widths.values()))
        )

    def standardized(self) -> dict[str, Column]:
        return {name: _standardize(name, rule) for name, rule in self.numbers.items()}

    def vector(self, layout: VectorLayout) -> Column:
        return layout.vector(self.slots(layout))

    def slots(self, layout: VectorLayout = VectorLayout.PLAIN) -> Column:
        """Return the preprocessed features as an array of doubles, in the order of :attr:`slot_names`."""
        # Clipping only affects values that would be infinite at the layout's precision.
        low = F.lit(-layout.largest)
        high = F.lit(layout.largest)
        clipped = F.array(
            *(
                F.least(F.greatest(value, low), high)
                for value in self.standardized().values()
            )
        )
        # Expressions passed through a lambda are interpreted, so wrap only an empty array.
        codegen_barrier = exclude_from_codegen(F.array().cast("array<double>"))
        return F.concat(
            codegen_barrier,
            clipped,
            *(_one_hot_encode(name, rule) for name, rule in self.categories.items()),
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "numbers": {
                name: rule and rule._asdict() for name, rule in self.numbers.items()
            },
            "categories": {
                name: rule._asdict() for name, rule in self.categories.items()
            },
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Preprocessor:
        return cls(
            {
                name: rule and NumericRule(**rule)
                for name, rule in document["numbers"].items()
            },
            {
                name: CategoryRule(**rule)
                for name, rule in document["categories"].items()
            },
        )


def fit_fill_values(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> FillValues:
    """Return the mode of each string column and the exact median of each numeric column."""
    return {
        **dict(zip(string_cols, compute_modes(df, string_cols))),
        **dict(zip(numeric_cols, exact_medians(df, numeric_cols))),
    }


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant or another column. A fractional fill value widens an integer column."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(fill)) for name, fill in fill_values.items()}
    )


def _unpivot_by_subset(
    flagged_df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot to one ``(index, value)`` per row, matching subset and column. ``index`` encodes subset and column."""
    arrays_df = flagged_df.select(
        typed_array(columns, data_type).alias("values"), "_subsets"
    )
    members_df = explode_with_position(
        arrays_df, "_subsets", "values", place="subset", value="is_member"
    ).where("is_member")
    return explode_with_position(members_df, "values", "subset").selectExpr(
        f"subset * {len(columns)} + index AS index", "value"
    )


def _fit_numeric_rules(unpivoted_df: DataFrame) -> dict[int, NumericRule]:
    scaled_values = (F.col("value") * (1 / factor) for factor in _SCALE_FACTORS)
    summaries = unpivoted_df.groupBy("index").agg(
        F.count("value") / F.count("*"),
        F.min("value"),
        F.max("value"),
        F.array(*(F.array(F.avg(value), F.var_pop(value)) for value in scaled_values)),
    )
    medians, summaries = run_concurrently(
        unpivoted_df.sparkSession,
        lambda: quantiles_by_index(unpivoted_df.where(F.isnotnull("value")), [0.5]),
        summaries.collect,
    )

    def build_rule(
        median: float,
        non_null_fraction: float,
        low: float,
        high: float,
        moments: list[list[float]],
    ) -> NumericRule:
        """Derive post-imputation statistics by treating the column as a mixture of observed values and their median."""
        if low == high:
            return NumericRule(median, median, 1.0)
        factor_idx = bisect(_SAFE_SQUARE_RANGE, max(-low, high))
        factor, (mean, variance) = _SCALE_FACTORS[factor_idx], moments[factor_idx]
        shift = (1 - non_null_fraction) * (median / factor - mean)
        stddev = math.sqrt(
            non_null_fraction * (variance + shift * (median / factor - mean))
        )
        return NumericRule(median, (mean + shift) * factor, stddev * factor or 1.0)

    return {
        index: build_rule(*medians[index], *stats)
        for index, *stats in summaries
        if index in medians
    }


def _fit_category_rules(
    unpivoted_df: DataFrame, fill_text: bool
) -> dict[int, CategoryRule]:
    counts_df = (
        unpivoted_df.where(F.isnotnull("value")).groupBy("index", "value").count()
    )
    counts: dict[int, dict[str, int]] = defaultdict(dict)
    for index, value, count in sorted(
        collect_at_most(counts_df, MAX_INDICATORS, "values to make indicators of")
    ):
        counts[index][value] = count
    return {
        i: CategoryRule(list(freqs), max(freqs, key=freqs.get) if fill_text else None)
        for i, freqs in counts.items()
    }


def _standardize(name: str, rule: NumericRule | None) -> Column:
    if rule is None:
        return F.lit(0.0)
    # Halve before subtracting so that the difference of two very large values does not overflow.
    factor = 0.5 if rule.scale > 1 else 1.0
    constants = (rule.fill, factor, rule.centre * factor, rule.scale * factor)
    fill, factor, centre, scale = (f"DOUBLE('{number!r}')" for number in constants)
    return F.expr(
        f"(COALESCE(DOUBLE(`{name}`), {fill}) * {factor} - {centre}) / {scale}"
    )


def _one_hot_encode(name: str, rule: CategoryRule) -> Column:
    """One-hot encode a column with a single lookup, by slicing a constant array of zeros with a 1 in the middle."""
    value = F.coalesce(F.col(name).cast("string"), F.lit(rule.fill))
    count = len(rule.values)
    position = F.coalesce(
        F.array_position(F.lit(rule.values).cast("array<string>"), value), F.lit(0)
    ).cast("int")
    zeros = F.array_repeat(F.lit(0.0), count)
    return F.slice(F.concat(zeros, F.lit([1.0]), zeros), count + 2 - position, count)
