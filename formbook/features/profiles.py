"""Horse profiles: a lookup table of run counts and mean form per horse and context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.runner import distance_band
from formbook.operators.joins import lookup

CONTEXT_INPUTS = ("horse", "distance_yards", "course", "going", "jockey")

_PROFILE_KEY = ["horse", "profile_kind", "context"]


def build_profiles(history: DataFrame) -> DataFrame:
    """Return one row per observed horse, profile kind and context, computing all five kinds in one aggregation."""
    return (
        history.select("horse", "nmfplto", _profile_contexts())
        .where(F.isnotnull("context"))
        .groupBy(*_PROFILE_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.count("nmfplto").alias("rated_runs"),
            F.avg("nmfplto").alias("mean_form"),
        )
    )


def look_up_profiles(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return historical stats per card ``row_id``. One join covers all kinds, so the profiles are scanned once."""
    joined_df = lookup(
        cards.select("row_id", "horse", _profile_contexts()), profiles, _PROFILE_KEY
    )

    def pivot_kind(kind: str, value: Column) -> Column:
        return F.max(
            F.when((F.col("profile_kind") == kind) & F.isnotnull("context"), value)
        )

    runs = F.zeroifnull("runs")
    form = F.col("mean_form")
    return joined_df.groupBy("row_id").agg(
        pivot_kind("overall", runs).alias("past_runs"),
        pivot_kind("jockey", runs).alias("past_pair_runs"),
        pivot_kind("overall", form).alias("past_form"),
        *(
            pivot_kind(kind, form).alias(f"past_form_{kind}")
            for kind in ("band", "course", "condition")
        ),
    )


def build_distance_band_profiles(runners: DataFrame) -> DataFrame:
    """Compute the run count and mean form per horse and distance band."""
    return (
        runners.withColumn("distance_category", distance_band())
        .where(F.isnotnull("distance_category"))
        .groupBy("horse", "distance_category")
        .agg(F.count("*").alias("runs"), F.avg("nmfplto").alias("mean_form"))
    )


def _profile_contexts() -> Column:
    """Explode a row into five ``(profile_kind, context)`` pairs; a context is null if any of its inputs is null."""
    contexts = {
        "overall": F.lit("all"),
        "band": distance_band(),
        "course": F.col("course"),
        "condition": F.concat(distance_band(), F.lit("|"), "going"),
        "jockey": F.col("jockey"),
    }
    pairs = (
        F.struct(F.lit(kind).alias("profile_kind"), value.alias("context"))
        for kind, value in contexts.items()
    )
    return F.inline(F.array(*pairs))
