"""Recent horse form and jockey streak features, computed from earlier races only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.calendar import parse_race_time
from formbook.functions.probability import win_label
from formbook.operators.groups import Grouping, Groups, Step
from formbook.operators.joins import latest_per_key
from formbook.schema import ROW_KEYS, RUNNER_KEY

STREAK_INPUTS = (*RUNNER_KEY, "race_time", "jockey")
STREAK_FEATURES = (
    "recent_runs",
    "recent_wins",
    "recent_form",
    "form_change",
    "jockey_win_streak",
    "jockey_losing_streak",
)

# Sort non-historical rows first, so that historical runs are contiguous when lagging.
_RUN_ORDER = ("is_past", "start", "race_id", "row_id", "source_table")


def compute_streak_features(
    results: DataFrame, cards: DataFrame, lookback_runs: int = 3
) -> DataFrame:
    """Return one feature row per runner in each table, using three shuffles: by race, horse and jockey.

    Only results of races that started strictly earlier are used. A race's start is the earliest parseable
    time among its runners; a race without one has no history and is excluded from other races' history.
    """
    common_cols = [*ROW_KEYS, "jockey", parse_race_time().alias("time")]
    history_df = results.select(
        F.lit("race_results").alias("source_table"),
        *common_cols,
        win_label().alias("won"),
        "nmfp",
    )
    combined_df = history_df.unionByName(
        cards.select(F.lit("race_cards").alias("source_table"), *common_cols),
        allowMissingColumns=True,
    )
    runners = Grouping.of(combined_df, "source_table", "race_id").apply(
        combined_df, _prepare_runners
    )
    form_df = Grouping.of(combined_df, "horse").apply(
        runners, _make_recent_form_step(lookback_runs), costly=True
    )
    streaks_df = Grouping.of(combined_df, "jockey").apply(
        form_df, _with_jockey_streaks, costly=True
    )
    return streaks_df.select("source_table", *RUNNER_KEY, *STREAK_FEATURES)


def _prepare_runners(rows: DataFrame, race: Groups) -> DataFrame:
    runners = race.totals(
        latest_per_key(rows, ("source_table", *RUNNER_KEY), "row_id"),
        {"start": F.min("time")},
    )
    epoch_seconds = F.expr("TIMESTAMPDIFF(SECOND, TIMESTAMP_NTZ '1970-01-01', start)")
    return runners.withColumns(
        {"start": epoch_seconds, "is_past": F.isnotnull("start") & F.isnotnull("won")}
    ).drop("time")


def _make_recent_form_step(lookback_runs: int) -> Step:
    def step(runners: DataFrame, horse: Groups) -> DataFrame:
        run = F.when(F.col("is_past"), F.struct("won", "nmfp"))
        lag_cols = [f"_back_{n}" for n in range(1, lookback_runs)]
        runs_desc = F.array_compact(F.array(run, *lag_cols)).alias("runs")
        snapshot = F.when(
            F.col("is_past"), F.struct("start", "race_id", "row_id", runs_desc)
        )
        as_of_df = horse.max_before(
            horse.previous(runners, _RUN_ORDER, run, lag_cols),
            "start",
            {"_standing": snapshot},
        )

        recent_runs = F.coalesce("_standing.runs", F.array())
        nmfp_values = F.array_compact(recent_runs["nmfp"])
        mean_form = F.aggregate(
            nmfp_values, F.lit(0.0), lambda acc, x: acc + x / F.size(nmfp_values)
        )
        features = {
            "recent_runs": F.size(recent_runs),
            "recent_wins": F.size(F.array_remove(recent_runs["won"], 0)),
            "recent_form": F.when(F.size(nmfp_values) > 0, mean_form),
            "form_change": F.when(
                F.size(nmfp_values) > 1,
                F.element_at(nmfp_values, 1) - F.element_at(nmfp_values, -1),
            ),
        }
        return as_of_df.withColumns(features).drop("_standing", *lag_cols)

    return step


def _with_jockey_streaks(runners: DataFrame, jockey: Groups) -> DataFrame:
    """Add streak lengths, computed as the difference between the ride numbers of the last win and last loss."""
    numbered_df = jockey.running_sums(
        runners, _RUN_ORDER, {"_ride": F.col("is_past").cast("bigint")}
    )
    ride_numbers = {
        "_last_win": F.col("_ride") * F.col("won"),
        "_last_loss": F.col("_ride") * (1 - F.col("won")),
    }
    signed_streak = F.zeroifnull("_last_win") - F.zeroifnull("_last_loss")
    streaks = {
        "jockey_win_streak": signed_streak,
        "jockey_losing_streak": -signed_streak,
    }
    return jockey.max_before(numbered_df, "start", ride_numbers).withColumns(
        {
            name: F.when(F.isnotnull("jockey"), F.greatest(length, F.lit(0)))
            for name, length in streaks.items()
        }
    )
