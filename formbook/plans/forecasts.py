"""Jobs that convert external forecasters' raw scores into per-race win probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.probability import clip_probability
from formbook.operators.groups import Groups
from formbook.operators.normalize import normalize_weights, softmax
from formbook.operators.splits import sample_group
from formbook.racing.forecasts import (
    FORECAST_KEY,
    FORECAST_RACE_KEY,
    RESULT_COLUMNS,
    Forecasts,
    get_latest_forecasts,
    scale_scores,
)
from formbook.sources.predictions_csv import read_predictions, write_predictions
from formbook.sources.tables import DataSource, read_results, read_table
from formbook.sources.versions import output_folder

_EXPORT_FIELDS = {
    "forecast_id": "bigint",
    "forecaster": "string",
    "race_id": "bigint",
    "horse": "string",
    "predicted_probability": "double",
}


def export_predictions_csv(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Normalize the scores to sum to 1 in each race and export them as CSV.

    Overwrites ``predictions`` and returns the rows read back from it.
    """
    folder = f"{output_folder(spark, output)}/predictions"
    write_predictions(
        _read_forecasts(spark, data).per_race(scale_scores).select(*_EXPORT_FIELDS),
        folder,
    )
    return read_predictions(spark, folder, _EXPORT_FIELDS)


def clip_and_normalize(spark: SparkSession, data: DataSource) -> DataFrame:
    """Clip extreme scores before normalizing per race, so that every scored runner has a nonzero probability."""
    clipped = clip_probability("raw_prob")
    normalized = _read_forecasts(spark, data).per_race(
        normalize_weights({"predicted_probability": clipped})
    )
    return normalized.select(
        *FORECAST_KEY, clipped.alias("clipped_prob"), "predicted_probability"
    )


def race_softmax(
    spark: SparkSession, data: DataSource, *, sharpness: float = 1.0
) -> DataFrame:
    """Convert scores to per-race probabilities using softmax instead of proportional normalization."""
    normalized = _read_forecasts(spark, data).per_race(
        softmax("raw_prob", "softmax_probability", sharpness)
    )
    return normalized.select(*FORECAST_KEY, "softmax_probability")


def top_picks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each forecaster's top-rated runner in every race, breaking ties by earliest forecast."""
    valid_forecasts = get_latest_forecasts(read_table(spark, data, "forecasts")).where(
        F.col("raw_prob").between(0, 1)
    )
    per_score = valid_forecasts.groupBy(*FORECAST_RACE_KEY, "raw_prob").agg(
        F.min_by("horse", "forecast_id").alias("horse"),
        F.count("*").alias("tied_runners"),
    )
    total_score = F.sum(F.col("raw_prob") * F.col("tied_runners"))
    picks = per_score.groupBy(*FORECAST_RACE_KEY).agg(
        F.max_by(F.struct("horse", "raw_prob", "tied_runners"), "raw_prob").alias(
            "pick"
        ),
        F.try_divide(F.max("raw_prob"), total_score).alias("predicted_probability"),
    )
    return picks.select(*FORECAST_RACE_KEY, "pick.*", "predicted_probability")


def sample_one_race(
    spark: SparkSession, data: DataSource, *, seed: int = 42
) -> DataFrame:
    """Sample one full race per forecaster for spot checks, including the sum of its probabilities."""
    forecasts = _read_forecasts(spark, data)
    sampled = Forecasts(
        sample_group(forecasts.rows, "race_id", seed, per=["forecaster"]),
        forecasts.races,
    )
    with_totals = sampled.per_race(
        scale_scores,
        lambda df, groups: groups.totals(
            df, {"race_total": F.sum("predicted_probability")}
        ),
    )
    return with_totals.select(*FORECAST_KEY, "predicted_probability", "race_total")


def compare_race_probabilities(
    spark: SparkSession, data: DataSource, *, race_id: int | None = None
) -> DataFrame:
    """Compare model and market probabilities for all forecast races, or only ``race_id``, ranking runners by score."""
    forecasts, results = read_table(spark, data, "forecasts"), read_results(
        spark, data, *RESULT_COLUMNS
    )
    if race_id is not None:
        forecasts, results = (
            df.where(F.col("race_id") == race_id) for df in (forecasts, results)
        )

    def rank_by_score(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.numbered(
            df, [F.desc_nulls_last("raw_prob"), "forecast_id"], "list_place"
        )

    return (
        Forecasts.of(forecasts)
        .beside_results(results, rank_by_score)
        .select(
            *FORECAST_KEY,
            F.col("list_place").cast("int"),
            "raw_prob",
            "predicted_probability",
            "starting_price",
            "market_prob",
            "target",
        )
    )


def _read_forecasts(spark: SparkSession, data: DataSource) -> Forecasts:
    return Forecasts.of(read_table(spark, data, "forecasts"))
