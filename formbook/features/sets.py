"""Feature set definitions and the named feature lists used for model training."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features import field, form
from formbook.features.going import GOING_FEATURES
from formbook.features.runner import (
    CALENDAR_FEATURES,
    PAST_ODDS_COLUMNS,
    RUNNER_FEATURES,
    SPEED_COLUMNS,
    speed_momentum,
    with_calendar_features,
    with_runner_features,
)
from formbook.functions.numeric import safe_subtract, safe_divide
from formbook.operators.encoding import Dictionaries
from formbook.operators.groups import Grouping, Step
from formbook.operators.joins import semi_join
from formbook.schema import OUTCOME_FIELDS, ROW_KEYS, require_columns

Transform = Callable[[DataFrame], DataFrame]

BASIC_FEATURES = (
    "speed_rank",
    "odds_ratio_lto",
    "trainer_rel",
    "jockey_rel",
    "prize_per_runner",
    "odds_trend",
    "speed_delta",
)
EXPLORATORY_FEATURES = (
    "relative_age",
    "relative_speed_lto",
    "jockey_percentile",
    "trainer_percentile",
    "is_top_jockey",
    "trainer_jockey_strength",
    "prize_per_runner",
    "avg_speed_last2",
    "days_since_race_bin",
    "delta_market_odds",
    "pct_change_market_odds",
    "delta_speed",
    "adjusted_speed_trend",
    *CALENDAR_FEATURES,
)
FULL_FEATURES = (
    *CALENDAR_FEATURES,
    *RUNNER_FEATURES,
    *field.PERCENTILE_FEATURES,
    *field.RELATIVE_FEATURES,
    *form.FORM_FEATURES,
    *field.DISTANCE_FORM_FEATURES,
    *GOING_FEATURES,
    "nmfplto_trend",
)

# The six features included in every feature subset trial, and the eighteen used by the production model.
BASE_FEATURES = (
    "runners",
    "nmfplto",
    "distance_form_rank",
    "hj_pair_count",
    "avg_nmfplto_cond",
    "distance_specialization",
)
PRODUCTION_FEATURES = (
    *BASE_FEATURES,
    "speed_momentum_percentile",
    "speed_momentum",
    "going",
    "trainer_rating_relative",
    "days_since_last_run",
    "avg_speed",
    "adjusted_speed_going",
    "nmfp_rank",
    "distance_form_vs_top",
    "jockey_rating_rank",
    "trainer_percentile",
    "age",
)

_NON_NUMERIC_FEATURES = {
    "race_time_parsed",
    "time_of_day",
    "season",
    "distance_category",
}
_SEARCH_EXCLUDED_FEATURES = {
    *_NON_NUMERIC_FEATURES,
    *BASE_FEATURES,
    "race_hour",
    "race_month",
    "distance_specialization_z",
}

NUMERIC_EXPLORATORY_FEATURES = tuple(
    name for name in EXPLORATORY_FEATURES if name not in _NON_NUMERIC_FEATURES
)
SEARCH_CANDIDATE_FEATURES = (
    *(name for name in FULL_FEATURES if name not in _SEARCH_EXCLUDED_FEATURES),
    "going",
    "age",
    "days_since_last_run",
    *SPEED_COLUMNS,
    *PAST_ODDS_COLUMNS,
    "trainer_rating",
    "sire_rating",
    "damsire_rating",
)

# Features that are one-hot encoded whenever a subset trial samples them.
SEARCH_INDICATORS = ("going", "distance_category", "going_factor")

_NON_FEATURE_COLUMNS = {*ROW_KEYS, "target", "is_holdout", *OUTCOME_FIELDS}
_BASIC_INPUTS = (
    "race_id",
    *SPEED_COLUMNS,
    *PAST_ODDS_COLUMNS,
    "trainer_rating",
    "jockey_rating",
    "prize",
    "runners",
)
_EXPLORATORY_INPUTS = (
    *_BASIC_INPUTS,
    "race_time",
    "distance_yards",
    "age",
    "days_since_last_run",
)
_FULL_INPUTS = tuple(dict.fromkeys(("row_id", *form.FORM_INPUTS, *_EXPLORATORY_INPUTS)))


@dataclass(frozen=True)
class FeatureSet:
    """A feature pipeline that adds columns to a runner table while preserving its rows.

    It runs ``horse_steps`` after one shuffle by horse, ``race_steps`` after one shuffle by race, and then
    ``transform``. Custom features need only ``transform``: ``FeatureSet("mine", add_my_columns)``.
    The going adjustment is not part of a feature set, because its factors must be fitted.
    """

    name: str
    transform: Transform
    inputs: Sequence[str] = ()
    horse_steps: Sequence[Step] = ()
    race_steps: Sequence[Step] = ()

    def build(
        self,
        runners: DataFrame,
        history: DataFrame | None = None,
        races: Grouping | None = None,
    ) -> DataFrame:
        """Add the features to ``runners``.

        ``history`` supplies earlier rows to the horse steps; they are not returned. Pass ``races``
        to reuse an existing grouping and avoid repeating hot key detection.
        """
        require_columns(runners, self.inputs, f"the input of the {self.name} features")
        features_df = (
            self._with_horse_features(runners, history) if self.horse_steps else runners
        )
        if self.race_steps:
            races = races or Grouping.of(runners, "race_id")
            features_df = races.apply(
                features_df, *self.race_steps, costly=bool(self.horse_steps)
            )
        return self.transform(features_df)

    def limited_to(self, features: Sequence[str]) -> FeatureSet:
        """Prune single-feature steps whose output is not in ``features``. Custom sets are returned unchanged."""
        if self not in FEATURE_SETS.values():
            return self

        def prune_steps(steps: Sequence[Step]) -> list[Step]:
            return [
                step
                for step in steps
                if step not in _SINGLE_FEATURE_STEPS
                or _SINGLE_FEATURE_STEPS[step] in features
            ]

        return replace(
            self,
            horse_steps=prune_steps(self.horse_steps),
            race_steps=prune_steps(self.race_steps),
        )

    def _with_horse_features(
        self, runners: DataFrame, history: DataFrame | None
    ) -> DataFrame:
        if history is None:
            return Grouping.of(runners, "horse").apply(
                form.with_form_keys(runners), *self.horse_steps
            )
        by_horse = Grouping.of(
            history.select("horse").unionByName(runners.select("horse")), "horse"
        )
        common_cols = [name for name in history.columns if name in runners.columns]
        past_runs_df = semi_join(
            history.select(*common_cols), runners.select("horse").distinct()
        )
        combined_df = runners.withColumn(form.IS_CARD, F.lit(True)).unionByName(
            past_runs_df.withColumn(form.IS_CARD, F.lit(False)),
            allowMissingColumns=True,
        )
        return (
            by_horse.apply(form.with_form_keys(combined_df), *self.horse_steps)
            .where(form.IS_CARD)
            .drop(form.IS_CARD)
        )


def with_label_encoding(feature_set: FeatureSet, encoder: Dictionaries) -> FeatureSet:
    """Return a copy of ``feature_set`` that also label-encodes the string columns covered by ``encoder``."""
    return replace(
        feature_set,
        name=f"{feature_set.name}_coded",
        transform=lambda runners: encoder.encode_labels(
            feature_set.transform(runners), sorted(encoder.entries)
        ),
    )


def validate_features(features: Sequence[str], available_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if the list is empty, has duplicates, or names a key, label, outcome or unknown column."""
    if not features or len(set(features)) < len(features):
        raise ValueError(
            "a feature list must name at least one column, and each only once"
        )
    forbidden = [name for name in features if name in _NON_FEATURE_COLUMNS]
    if forbidden:
        raise ValueError(
            f"keys, labels and outcomes cannot be features: {', '.join(forbidden)}"
        )
    unknown = [name for name in features if name not in available_cols]
    if unknown:
        raise ValueError(f"unknown feature(s): {', '.join(unknown)}")


def _with_basic_row_features(runners: DataFrame) -> DataFrame:
    return runners.withColumns(
        {
            "prize_per_runner": safe_divide("prize", "runners"),
            "odds_trend": safe_subtract(*PAST_ODDS_COLUMNS),
            "speed_delta": speed_momentum(),
        }
    )


def _with_all_row_features(runners: DataFrame) -> DataFrame:
    return with_runner_features(with_calendar_features(runners))


def _with_exploratory_row_features(runners: DataFrame) -> DataFrame:
    return _with_all_row_features(runners).withColumns(
        {
            "avg_speed_last2": F.col("avg_speed"),
            "delta_speed": F.col("speed_momentum"),
            "adjusted_speed_trend": safe_divide(
                "speed_momentum", F.col("days_since_last_run") + 1
            ),
        }
    )


_SINGLE_FEATURE_STEPS = {
    form.form_trend: "nmfplto_trend",
    form.form_trend_as_of: "nmfplto_trend",
    field.compare_with_median: "speed_vs_median",
}
_ALL_RACE_STEPS = (
    field.rank_connections,
    field.rank_recent_form,
    field.compare_with_field,
    field.compare_with_median,
    field.compare_distance_form,
)

RAW = FeatureSet("raw", lambda runners: runners)
BASIC = FeatureSet(
    "basic",
    _with_basic_row_features,
    _BASIC_INPUTS,
    race_steps=(field.basic_comparisons,),
)
EXPLORATORY = FeatureSet(
    "exploratory",
    _with_exploratory_row_features,
    _EXPLORATORY_INPUTS,
    race_steps=(field.rank_connections, field.compare_with_field),
)
WHOLE_FILE = FeatureSet(
    "whole_file",
    _with_all_row_features,
    _FULL_INPUTS,
    (form.whole_file_form, form.form_trend),
    _ALL_RACE_STEPS,
)
POINT_IN_TIME = FeatureSet(
    "point_in_time",
    _with_all_row_features,
    _FULL_INPUTS,
    (form.form_as_of, form.form_trend_as_of),
    _ALL_RACE_STEPS,
)

FEATURE_SETS = {
    built_in.name: built_in
    for built_in in (RAW, BASIC, EXPLORATORY, WHOLE_FILE, POINT_IN_TIME)
}
