"""Features that compare a runner with the other runners in its race.

Each function is a step for a ``Grouping`` by race, so any number of them share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.runner import speed_momentum
from formbook.functions.numeric import safe_subtract, flag, safe_divide, z_score
from formbook.operators.groups import Groups

PERCENTILE_FEATURES = (
    "jockey_percentile",
    "jockey_rating_rank",
    "trainer_percentile",
    "nmfp_rank",
    "speed_momentum_percentile",
    "is_top_jockey",
)
RELATIVE_FEATURES = (
    "relative_speed_lto",
    "speed_zscore",
    "speed_vs_top",
    "speed_vs_median",
    "trainer_rating_relative",
    "relative_age",
)
DISTANCE_FORM_FEATURES = (
    "distance_form_rank",
    "distance_form_zscore",
    "distance_specialization_z",
    "distance_form_vs_top",
)

# Floating-point means can vary slightly with summation order; round them so that equal means tie.
_TIE_DECIMALS = 12


def rank_connections(runners: DataFrame, race: Groups) -> DataFrame:
    """Add within-race percentile ranks for jockey and trainer ratings, and flag the top-rated jockey."""
    ranked_df = race.percentiles(
        runners,
        {"jockey_percentile": "jockey_rating", "trainer_percentile": "trainer_rating"},
    )
    return (
        race.totals(ranked_df, {"_best_jockey": F.max("jockey_rating")})
        .withColumns(
            {
                "jockey_rating_rank": F.col("jockey_percentile"),
                "is_top_jockey": flag(F.col("jockey_rating") == F.col("_best_jockey")),
            }
        )
        .drop("_best_jockey")
    )


def rank_recent_form(runners: DataFrame, race: Groups) -> DataFrame:
    """Add within-race percentile ranks for the last finishing position and speed momentum."""
    return race.percentiles(
        runners, {"nmfp_rank": "nmfplto", "speed_momentum_percentile": speed_momentum()}
    )


def compare_with_field(runners: DataFrame, race: Groups) -> DataFrame:
    """Add speed, trainer rating and age relative to the race mean, plus the speed z-score and gap to the maximum."""
    speed_col = "speed_previous_run"
    aggregates = {
        "_mean_speed": F.avg(speed_col),
        "_speed_spread": F.stddev_samp(speed_col),
        "_best_speed": F.max(speed_col),
        "_mean_trainer": F.avg("trainer_rating"),
        "_mean_age": F.avg("age"),
    }
    features = {
        "relative_speed_lto": safe_subtract(speed_col, "_mean_speed"),
        "speed_zscore": z_score(speed_col, "_mean_speed", "_speed_spread"),
        "speed_vs_top": safe_subtract(speed_col, "_best_speed"),
        "trainer_rating_relative": safe_divide("trainer_rating", "_mean_trainer"),
        "relative_age": safe_subtract("age", "_mean_age"),
    }
    return race.totals(runners, aggregates).withColumns(features).drop(*aggregates)


def compare_with_median(runners: DataFrame, race: Groups) -> DataFrame:
    median_df = race.median(runners, "speed_previous_run", "_median")
    return median_df.withColumn(
        "speed_vs_median", safe_subtract("speed_previous_run", "_median")
    ).drop("_median")


def compare_distance_form(runners: DataFrame, race: Groups) -> DataFrame:
    """Compare each horse's form at this distance and its distance specialisation with the rest of the race."""
    distance_form = F.round("avg_nmfplto_in_type", _TIE_DECIMALS)
    overall_form = F.round(
        F.col("avg_nmfplto_in_type") - F.col("distance_specialization"), _TIE_DECIMALS
    )
    rounded_cols = {"_form": distance_form, "_liking": distance_form - overall_form}
    aggregates = {
        "_mean_rank": F.avg("distance_form_rank"),
        "_rank_spread": F.stddev_samp("distance_form_rank"),
        "_mean_liking": F.avg("_liking"),
        "_liking_spread": F.stddev_samp("_liking"),
        "_best_form": F.max("_form"),
    }
    features = {
        "distance_form_zscore": z_score(
            "distance_form_rank", "_mean_rank", "_rank_spread"
        ),
        "distance_specialization_z": z_score(
            "_liking", "_mean_liking", "_liking_spread"
        ),
        "distance_form_vs_top": safe_subtract("_form", "_best_form"),
    }
    ranked_df = race.percentiles(
        runners.withColumns(rounded_cols), {"distance_form_rank": "_form"}
    )
    return (
        race.totals(ranked_df, aggregates)
        .withColumns(features)
        .drop(*rounded_cols, *aggregates)
    )


def basic_comparisons(runners: DataFrame, race: Groups) -> DataFrame:
    """Add the speed rank and the ratios of previous odds, trainer rating and jockey rating to their race means."""
    source_cols = {
        "odds_ratio_lto": "market_odds_previous_run",
        "trainer_rel": "trainer_rating",
        "jockey_rel": "jockey_rating",
    }
    means = {f"_mean_{source}": F.avg(source) for source in source_cols.values()}
    ranked_df = race.percentiles(runners, {"speed_rank": "speed_previous_run"})
    ratios = {
        name: safe_divide(source, f"_mean_{source}")
        for name, source in source_cols.items()
    }
    return race.totals(ranked_df, means).withColumns(ratios).drop(*means)
