"""Features aggregated over the runs of a horse, trainer or jockey.

Form is the mean of ``nmfplto``, the normalised finishing position in the previous run. A horse's next
row therefore contains this race's result, so a mean over the whole file causes target leakage. Use
whole-file form for descriptive analysis only, and point-in-time form for model training.

The steps for a ``Grouping`` by horse expect the columns added by :func:`with_form_keys`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.runner import distance_band, with_race_time
from formbook.functions.numeric import (
    safe_subtract,
    finite_or_null,
    mean_ignore_nulls,
    safe_divide,
)
from formbook.operators.groups import Grouping, Groups, Step
from formbook.operators.ordering import Measures, ContextMeasure

FORM_INPUTS = (
    "race_id",
    "race_time",
    "horse",
    "jockey",
    "course",
    "going",
    "distance_yards",
    "nmfplto",
)
FORM_FEATURES = (
    "avg_nmfplto_in_type",
    "avg_nmfplto_course",
    "avg_nmfplto_cond",
    "distance_specialization",
    "hj_pair_count",
)

IS_CARD = "_is_card"
"""Flag column marking the rows to score in a table that also contains their history."""

Contexts = Mapping[str, tuple[str, ...]]
"""Maps each feature name to the additional grouping columns for its aggregate."""

_HORSE_MEAN_CONTEXTS: Contexts = {
    "_overall_form": (),
    "avg_nmfplto_cond": ("distance_category", "going"),
    "avg_nmfplto_in_type": ("distance_category",),
    "avg_nmfplto_course": ("course",),
}
_HORSE_COUNT_CONTEXTS: Contexts = {"hj_pair_count": ("jockey",)}


def with_form_keys(runners: DataFrame) -> DataFrame:
    return with_race_time(runners).withColumn("distance_category", distance_band())


def career_sort_keys(runners: DataFrame) -> list[Column]:
    """Return sort keys for a horse's rows: by time with nulls last, and results before cards on ties."""
    source_keys = [F.col(IS_CARD)] if IS_CARD in runners.columns else []
    return [
        F.asc_nulls_last("race_time_parsed"),
        F.col("race_id"),
        *source_keys,
        F.col("row_id"),
    ]


def whole_file_form(runners: DataFrame, horse: Groups) -> DataFrame:
    """Add mean form and horse-jockey run counts over all of the horse's rows, including future ones."""
    means = {
        name: ContextMeasure(F.avg("nmfplto"), context)
        for name, context in _HORSE_MEAN_CONTEXTS.items()
    }
    counts = {
        name: ContextMeasure(F.count("*"), context)
        for name, context in _HORSE_COUNT_CONTEXTS.items()
    }
    features = {
        name: _null_if_any_null(context, finite_or_null(name))
        for name, context in _HORSE_MEAN_CONTEXTS.items()
    }
    features |= {
        name: _null_if_any_null(context, F.col(name))
        for name, context in _HORSE_COUNT_CONTEXTS.items()
    }
    return _with_distance_specialization(
        horse.totals(runners, means | counts).withColumns(features)
    )


def form_as_of(runners: DataFrame, horse: Groups) -> DataFrame:
    """Add point-in-time mean form and horse-jockey run counts over the horse's current and preceding rows."""
    sort_keys = career_sort_keys(runners)
    form_df = _with_cumulative_form(
        lambda sums: horse.running_sums(runners, sort_keys, sums),
        _HORSE_MEAN_CONTEXTS,
        _HORSE_COUNT_CONTEXTS,
    )
    return _with_distance_specialization(form_df)


def form_trend(runners: DataFrame, horse: Groups) -> DataFrame:
    """Add the mean ``nmfplto`` of the horse's two previous rows, falling back to the current row's value."""
    lag_cols = ["_one_back", "_two_back"]
    trend = F.coalesce(mean_ignore_nulls(*lag_cols), "nmfplto")
    lagged_df = horse.previous(runners, career_sort_keys(runners), "nmfplto", lag_cols)
    return lagged_df.withColumn("nmfplto_trend", trend).drop(*lag_cols)


def form_trend_as_of(runners: DataFrame, horse: Groups) -> DataFrame:
    """Like :func:`form_trend`, but rows with a null time use their own value to avoid leaking future races."""
    trend = F.when(F.isnull("race_time_parsed"), F.col("nmfplto")).otherwise(
        F.col("nmfplto_trend")
    )
    return form_trend(runners, horse).withColumn("nmfplto_trend", trend)


def with_connections_form(runners: DataFrame) -> DataFrame:
    """Add point-in-time run counts and form for the trainer and jockey, plus their run count as a pair.

    Runs with the same timestamp are included, since a trainer often has several runners in one race.
    """

    def make_form_step(role: str, extra_counts: Contexts) -> Step:
        return lambda df, groups: _with_cumulative_form(
            lambda sums: groups.sums_to_date(df, "race_time_parsed", sums),
            means={f"{role}_form": ()},
            counts={f"{role}_runs": (), **extra_counts},
            needed=[role],
        )

    by_trainer = Grouping.of(runners, "trainer")
    by_jockey = Grouping.of(runners, "jockey")
    trainer_form_df = by_trainer.apply(
        with_race_time(runners), make_form_step("trainer", {"pair_runs": ("jockey",)})
    )
    return by_jockey.apply(trainer_form_df, make_form_step("jockey", {}), costly=True)


def _with_cumulative_form(
    accumulate: Callable[[Measures], DataFrame],
    means: Contexts,
    counts: Contexts,
    needed: Sequence[str] = (),
) -> DataFrame:
    """Derive means and counts from running sums. Rows with a null time sort last and use only their own values."""
    form = F.col("nmfplto")
    sums = {
        f"_runs_{name}": ContextMeasure(F.lit(1), context)
        for name, context in counts.items()
    }
    for name, context in means.items():
        sums[f"_sum_{name}"] = ContextMeasure(form, context)
        sums[f"_rated_{name}"] = ContextMeasure(form.isNotNull().cast("int"), context)

    def build_feature(
        context: Sequence[str], fallback: Column, cumulative: Column
    ) -> Column:
        return _null_if_any_null(
            [*needed, *context],
            F.when(F.isnull("race_time_parsed"), fallback).otherwise(cumulative),
        )

    features = {
        name: build_feature(context, F.lit(1), F.col(f"_runs_{name}"))
        for name, context in counts.items()
    }
    for name, context in means.items():
        features[name] = build_feature(
            context, form, safe_divide(f"_sum_{name}", f"_rated_{name}")
        )
    return accumulate(sums).withColumns(features).drop(*sums)


def _null_if_any_null(columns: Sequence[str], value: Column) -> Column:
    """Return ``value``, or null if any of ``columns`` is null: null keys, such as unknown courses, must not match."""
    for name in columns:
        value = F.when(F.isnotnull(name), value)
    return value


def _with_distance_specialization(runners: DataFrame) -> DataFrame:
    specialization = safe_subtract("avg_nmfplto_in_type", "_overall_form")
    return runners.withColumn("distance_specialization", specialization).drop(
        "_overall_form"
    )
