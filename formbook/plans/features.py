"""Jobs that build feature tables. Most return one row per input row, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.features import field, form, sets
from formbook.features.going import (
    GOING_FEATURES,
    GOING_INPUTS,
    fit_going_factors,
    with_going_adjustment,
)
from formbook.features.profiles import CONTEXT_INPUTS, build_profiles, look_up_profiles
from formbook.features.runner import (
    CALENDAR_FEATURES,
    RUNNER_FEATURES,
    SPEED_COLUMNS,
    with_calendar_features,
    with_runner_features,
)
from formbook.features.streaks import STREAK_INPUTS, compute_streak_features
from formbook.operators.groups import Grouping, Step, apply_per_group
from formbook.operators.joins import semi_join
from formbook.racing.history import add_label
from formbook.schema import ROW_KEYS
from formbook.sources.tables import (
    DataSource,
    read_cards,
    read_history,
    read_pre_race,
    read_results,
)
from formbook.sources.versions import load_table, output_folder, publish, save_table


def calendar_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the day-first race time and derive its hour, month, time of day and season."""
    return with_calendar_features(read_results(spark, data, "race_time")).select(
        "row_id", *CALENDAR_FEATURES
    )


def runner_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute row-level runner features: distance and rest bands, momentum and ratios."""
    return with_runner_features(read_pre_race(spark, data)).select(
        "row_id", *RUNNER_FEATURES
    )


def race_percentiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute within-race percentile ranks of jockey rating, trainer rating, last finish and speed momentum."""
    runners = read_results(
        spark,
        data,
        "race_id",
        "jockey_rating",
        "trainer_rating",
        "nmfplto",
        *SPEED_COLUMNS,
    )
    ranked = apply_per_group(
        runners, ["race_id"], field.rank_connections, field.rank_recent_form
    )
    return ranked.select("row_id", *field.PERCENTILE_FEATURES)


def race_relative_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare speed, trainer rating and age with race-level statistics (mean, standard deviation, median, max)."""
    runners = read_results(
        spark, data, "race_id", "speed_previous_run", "trainer_rating", "age"
    )
    features_df = apply_per_group(
        runners, ["race_id"], field.compare_with_field, field.compare_with_median
    )
    return features_df.select("row_id", *field.RELATIVE_FEATURES)


def horse_form_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each horse's form by distance, course and conditions over the full history, including later races."""
    return _apply_per_horse(
        _read_form_inputs(spark, data), form.whole_file_form
    ).select("row_id", *form.FORM_FEATURES)


def horse_form_as_of(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each horse's point-in-time form from pre-race data only, so it is safe for training."""
    return _apply_per_horse(_read_form_inputs(spark, data), form.form_as_of).select(
        "row_id", *form.FORM_FEATURES
    )


def distance_form_in_race(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each horse's full-history distance form and specialization with the other runners in its race."""
    runners = _read_form_inputs(spark, data)
    with_form = _apply_per_horse(runners, form.whole_file_form).select(
        "row_id", "race_id", "avg_nmfplto_in_type", "distance_specialization"
    )
    features_df = Grouping.of(runners, "race_id").apply(
        with_form, field.compare_distance_form, costly=True
    )
    return features_df.select("row_id", *field.DISTANCE_FORM_FEATURES)


def form_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the rolling mean of pre-race form (``nmfplto``) over each horse's two previous races."""
    return _apply_per_horse(_read_form_inputs(spark, data), form.form_trend).select(
        "row_id", "nmfplto_trend"
    )


def trainer_jockey_form_as_of(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the cumulative run count and mean form of each trainer and jockey as of each race."""
    runners = read_results(spark, data, "race_time", "trainer", "jockey", "nmfplto")
    return form.with_connections_form(runners).select(
        "row_id",
        "trainer_runs",
        "trainer_form",
        "jockey_runs",
        "jockey_form",
        "pair_runs",
    )


def going_adjusted_speed(spark: SparkSession, data: DataSource) -> DataFrame:
    """Normalize each runner's recent speed by the mean speed for the current race's going."""
    runners = read_results(spark, data, *GOING_INPUTS)
    return with_going_adjustment(runners, fit_going_factors(runners)).select(
        "row_id", *GOING_FEATURES
    )


def features_basic(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the seven basic features, which depend only on rows from the same race."""
    runners = read_results(spark, data, "horse", *sets.BASIC.inputs)
    return sets.BASIC.build(runners).select(*ROW_KEYS, *sets.BASIC_FEATURES)


def features_exploratory(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the 18 exploratory features, which need no horse history."""
    runners = read_results(spark, data, *sets.EXPLORATORY.inputs)
    return sets.EXPLORATORY.build(runners).select("row_id", *sets.EXPLORATORY_FEATURES)


def features_full(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Build all 40 derived features, with horse and going averages over the full history.

    Outcome columns are not read. Writes ``features``.
    """
    runners = read_results(spark, data, *sets.WHOLE_FILE.inputs)
    features_df = with_going_adjustment(
        sets.WHOLE_FILE.build(runners), fit_going_factors(runners)
    )
    return save_table(
        features_df.select(*ROW_KEYS, *sets.FULL_FEATURES),
        f"{output_folder(spark, output)}/features",
    )


def training_table(
    spark: SparkSession,
    data: DataSource,
    *,
    features: Sequence[str] = sets.PRODUCTION_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Build the labelled training table, with point-in-time form and no outcome columns.

    Writes ``training_table``, and ``going_factors`` for scoring.
    """
    folder = output_folder(spark, output)
    runners = add_label(read_history(spark, data))
    sets.validate_features(features, [*runners.columns, *sets.FULL_FEATURES])
    going_factors = fit_going_factors(runners)
    publish(going_factors, f"{folder}/going_factors")
    features_df = with_going_adjustment(
        sets.POINT_IN_TIME.limited_to(features).build(runners), going_factors
    )
    return save_table(
        features_df.select(*ROW_KEYS, "target", *features), f"{folder}/training_table"
    )


def card_features_with_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the production features for new race cards, using each horse's historical results."""
    history = read_results(spark, data, *form.FORM_INPUTS, *GOING_INPUTS)
    feature_set = sets.POINT_IN_TIME.limited_to(sets.PRODUCTION_FEATURES)
    features_df = feature_set.build(
        read_cards(spark, data, *feature_set.inputs), history.drop(*SPEED_COLUMNS)
    )
    return with_going_adjustment(features_df, fit_going_factors(history)).select(
        *ROW_KEYS, *sets.PRODUCTION_FEATURES
    )


def horse_profiles(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Aggregate each horse's run count and form, overall and by distance band, course, conditions and jockey.

    Writes ``horse_profiles``.
    """
    profiles = build_profiles(read_results(spark, data, *CONTEXT_INPUTS, "nmfplto"))
    return save_table(profiles, f"{output_folder(spark, output)}/horse_profiles")


def attach_profiles_to_cards(
    spark: SparkSession, data: DataSource, *, profiles: str | None = None
) -> DataFrame:
    """Look up the horse profiles matching each race card entry's distance, course, going and jockey.

    ``profiles`` is the path of a table written by :func:`horse_profiles`; if omitted, they are built from the history.
    """
    cards = read_cards(spark, data, *CONTEXT_INPUTS)
    if profiles:
        return look_up_profiles(cards, load_table(spark, profiles))
    horse_history = semi_join(
        read_results(spark, data, *CONTEXT_INPUTS, "nmfplto"),
        cards.select("horse").distinct(),
    )
    return look_up_profiles(cards, build_profiles(horse_history))


def _read_form_inputs(spark: SparkSession, data: DataSource) -> DataFrame:
    return read_results(spark, data, *form.FORM_INPUTS)


def _apply_per_horse(runners: DataFrame, step: Step) -> DataFrame:
    return apply_per_group(
        form.with_form_keys(runners).drop("race_time", "distance_yards"),
        ["horse"],
        step,
    )


def recent_form_and_streaks(
    spark: SparkSession, data: DataSource, *, runs: int = 3
) -> DataFrame:
    """Compute the horse's recent form and the jockey's current streak for each runner in the results and cards."""
    results = read_results(spark, data, *STREAK_INPUTS, "finish_position", "nmfp")
    return compute_streak_features(
        results, read_cards(spark, data, *STREAK_INPUTS), runs
    )
