"""Jobs that calibrate external forecasts and stack them with market probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.numeric import clip
from formbook.functions.probability import sigmoid
from formbook.models.calibration import Isotonic, Sigmoid, aggregate_scores
from formbook.models.sharpness import fit_sharpness
from formbook.models.stacking import (
    STACKER_INPUTS,
    Stacker,
    StackerSettings,
    cross_fit,
    check_stacked_top_flag,
    normalize_stacked,
    stacking_metrics,
    with_stacker_inputs,
)
from formbook.operators.joins import latest_per_key, anti_join, union_all
from formbook.racing.forecasts import (
    FORECAST_KEY,
    FORECAST_RACE_KEY,
    RESULT_COLUMNS,
    Forecasts,
    get_latest_forecasts,
    read_forecasts_and_results,
    flag_if_all_runners,
    join_results,
)
from formbook.racing.market import QUOTE_ORDER, remove_margin
from formbook.schema import RUNNER_KEY
from formbook.sources.parts import Parts
from formbook.sources.small import create_small_table
from formbook.sources.tables import DataSource, read_results, read_table
from formbook.sources.versions import output_folder, publish
from formbook.sources.workspace import materialize

_BREAKPOINT_COLUMNS = ("forecaster", "raw_prob", "calibrated_prob")
_STACKED_COLUMNS = ("market_prob", "meta_prob", "stacked_probability")


def calibrate_sigmoid(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Fit a sigmoid calibrator per forecaster on known results and apply it to all that forecaster's scores.

    Forecasters with no known results get nulls. Writes ``sigmoids``.
    """
    score_partitions = Parts.of(_read_valid_scores(spark, data), "forecaster")
    models = score_partitions.map(
        lambda _, df: Sigmoid.fit(df.where(F.isnotnull("target")), "raw_prob")
    )
    coefficients_df = create_small_table(
        spark,
        [
            (forecaster, model.slope, model.intercept)
            for (forecaster,), model in models.items()
            if model
        ],
        "forecaster string, slope double, intercept double",
    )
    publish(coefficients_df, f"{output_folder(spark, output)}/sigmoids")
    calibrated_prob = sigmoid(F.col("slope") * F.col("raw_prob") + F.col("intercept"))
    return score_partitions.rows.join(
        F.broadcast(coefficients_df), "forecaster", "left"
    ).select(
        *FORECAST_KEY, "slope", "intercept", calibrated_prob.alias("calibrated_prob")
    )


def calibrate_isotonic(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Fit an isotonic regression from each forecaster's scores to win rates.

    Returns the fitted value at each distinct score. Writes each model's breakpoints to ``isotonic_maps``.
    """
    labeled_df = _read_valid_scores(spark, data).where(F.isnotnull("target"))
    score_partitions = Parts.of(
        aggregate_scores(labeled_df, "forecaster", "raw_prob"), "forecaster"
    )

    def fit_partition(
        partition_key: tuple, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        model = Isotonic.fit_tallies(
            df, "raw_prob", score_partitions.sizes[partition_key]
        )
        breakpoints_df = (
            model.corners(spark)
            .select(F.lit(partition_key[0]), "*")
            .toDF(*_BREAKPOINT_COLUMNS)
        )
        return model.apply(df, "raw_prob", "calibrated_prob"), breakpoints_df

    fallback_df = score_partitions.rows.withColumn(
        "calibrated_prob", F.lit(None).cast("double")
    )
    calibrated_df, breakpoints_df = map(
        union_all,
        zip(
            *score_partitions.map(fit_partition).values()
            or [(fallback_df, fallback_df.select(*_BREAKPOINT_COLUMNS))]
        ),
    )
    publish(breakpoints_df, f"{output_folder(spark, output)}/isotonic_maps")
    return calibrated_df.withColumn(
        "calibrated_prob", clip("calibrated_prob", 0.0, 1.0)
    )


def fit_softmax_sharpness(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit the sharpness (inverse temperature) of a per-race softmax for each forecaster."""
    return fit_sharpness(*read_forecasts_and_results(spark, data))


def stacker_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the five features and the label used to train the market stacker."""
    return _stacker_rows(*read_forecasts_and_results(spark, data)).select(
        *FORECAST_KEY, *STACKER_INPUTS, "target"
    )


def stack_with_market(
    spark: SparkSession,
    data: DataSource,
    *,
    stacking: StackerSettings = StackerSettings(),
    output: str | None = None,
) -> DataFrame:
    """Stack each forecaster's scores with market probabilities, predicting each race out of fold.

    ``stacking`` may list numeric pre-race columns from the historical results as extra features. Writes
    ``stacking_metrics``: each forecaster's losses before and after stacking, alongside the market's.
    """
    forecasts, results_df = read_forecasts_and_results(
        spark, data, *stacking.extra_features
    )
    training_df = _stacker_rows(forecasts, results_df, stacking.extra_features)
    predictions_df = cross_fit(training_df, "forecast_id", stacking, by="forecaster")
    stacked_df = materialize(
        forecasts.races.apply(
            predictions_df, normalize_stacked, check_stacked_top_flag
        ),
        "stacked",
    )
    metrics_df = stacking_metrics(stacked_df, "forecast_id", by=["forecaster"])
    publish(metrics_df, f"{output_folder(spark, output)}/stacking_metrics", "json")
    return stacked_df.select(*FORECAST_KEY, "target", *_STACKED_COLUMNS)


def stack_new_races(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Fit each forecaster's stacker on finished races and score new races using quoted odds.

    Only races with a valid score and usable odds for every runner are scored. Writes
    ``race_coverage``, which counts the excluded races per forecaster.
    """
    forecasts, results_df = read_forecasts_and_results(spark, data)
    training_partitions = Parts.of(_stacker_rows(forecasts, results_df), "forecaster")
    scoring_partitions = Parts.of(
        _build_new_race_inputs(
            forecasts, results_df, read_table(spark, data, "price_quotes")
        ),
        "forecaster",
    )
    publish(
        _summarize_coverage(scoring_partitions.rows),
        f"{output_folder(spark, output)}/race_coverage",
        "json",
    )

    def fit_and_score(partition_key: tuple, df: DataFrame) -> DataFrame:
        stacker = Stacker()
        if partition_key in training_partitions.sizes:
            stacker = Stacker.fit(
                training_partitions.read(partition_key),
                "forecast_id",
                count=training_partitions.sizes[partition_key],
            )
        return stacker.apply(df.where("is_scored AND is_priced"))

    prediction_dfs = scoring_partitions.map(fit_and_score).values() or [
        Stacker().apply(scoring_partitions.rows)
    ]
    return forecasts.races.apply(union_all(prediction_dfs), normalize_stacked).select(
        *FORECAST_KEY, *_STACKED_COLUMNS
    )


def _read_valid_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the latest forecasts with a score in [0, 1]. ``target`` is null where no result is known."""
    joined_df = join_results(
        read_table(spark, data, "forecasts"), read_results(spark, data, *RESULT_COLUMNS)
    )
    return joined_df.where(F.col("raw_prob").between(0, 1)).select(
        *FORECAST_KEY, "raw_prob", "target"
    )


def _stacker_rows(
    forecasts: Forecasts, results_df: DataFrame, extra_features: Sequence[str] = ()
) -> DataFrame:
    features_df = forecasts.settled_and_priced(
        results_df, with_stacker_inputs, carry=extra_features
    )
    return features_df.select(
        "forecast_id",
        *FORECAST_KEY,
        *STACKER_INPUTS,
        *extra_features,
        "predicted_probability",
        "target",
    )


def _build_new_race_inputs(
    forecasts: Forecasts, results_df: DataFrame, quotes_df: DataFrame
) -> DataFrame:
    """Build stacker features for races without results, using the latest quotes as market odds."""
    latest_odds_df = latest_per_key(quotes_df, RUNNER_KEY, *QUOTE_ORDER).select(
        *RUNNER_KEY, "odds"
    )
    unsettled_df = get_latest_forecasts(
        anti_join(forecasts.rows, results_df.select("race_id").distinct())
    )
    features_df = forecasts.races.apply(
        unsettled_df.join(latest_odds_df, list(RUNNER_KEY), "left"),
        flag_if_all_runners("is_scored", F.col("raw_prob").between(0, 1)),
        remove_margin("odds"),
        with_stacker_inputs,
    )
    return features_df.select(*FORECAST_KEY, "is_scored", "is_priced", *STACKER_INPUTS)


def _summarize_coverage(new_races_df: DataFrame) -> DataFrame:
    races_df = new_races_df.select(
        *FORECAST_RACE_KEY, "is_scored", "is_priced"
    ).distinct()
    return races_df.groupBy("forecaster").agg(
        F.count("*").alias("new_races"),
        F.count_if(~F.col("is_scored")).alias("races_without_usable_scores"),
        F.count_if(~F.col("is_priced")).alias("races_without_usable_odds"),
    )
