"""Evaluate a classifier on holdout races, comparing it with the market and a stacked model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.models.classifier import Classifier
from formbook.models.examples import LABEL
from formbook.models.stacking import (
    STACKER_INPUTS,
    cross_fit,
    check_stacked_top_flag,
    normalize_stacked,
    stacking_metrics,
    with_stacker_inputs,
)
from formbook.models.win_model import MARKET_ODDS, ModelTable
from formbook.operators.groups import Groups, apply_per_group
from formbook.operators.metrics import forecast_metrics
from formbook.operators.reshape import repartition_across_cores
from formbook.racing.market import remove_margin_if_fully_priced
from formbook.schema import ROW_KEYS
from formbook.sources.workspace import checkpoint


@dataclass(frozen=True)
class Validation:
    """The scored holdout set. Market and stacked columns are null for races missing a usable price."""

    rows: DataFrame

    @classmethod
    def run(cls, table: ModelTable, classifier: Classifier) -> Validation:
        return cls.stack(table, score_holdout_with_market(table, classifier))

    @classmethod
    def stack(cls, table: ModelTable, scored_df: DataFrame) -> Validation:
        """Cross-fit the stacker on a holdout set already scored by :func:`score_holdout_with_market`."""
        cross_fitted_df = cross_fit(
            scored_df.where("is_priced"),
            "row_id",
            table.recipe.stacking,
            table.recipe.seed,
        )
        stacked_df = table.races.apply(
            cross_fitted_df, normalize_stacked, check_stacked_top_flag
        )
        return cls(
            checkpoint(
                stacked_df.unionByName(
                    scored_df.where("NOT is_priced"), allowMissingColumns=True
                )
            )
        )

    @property
    def priced(self) -> DataFrame:
        return self.rows.where("is_priced")

    def metrics(self) -> DataFrame:
        """Return one row of model, market and stacked metrics on priced races, plus the unpriced race count."""
        unpriced_count = (
            self.rows.where("NOT is_priced").select("race_id").distinct().count()
        )
        return stacking_metrics(self.priced, "row_id").withColumn(
            "unpriced_races", F.lit(unpriced_count).cast("bigint")
        )


def scale_or_share_equally(rows: DataFrame, race: Groups) -> DataFrame:
    """Normalize scores per race into ``predicted_probability``, falling back to uniform if all scores are 0."""
    totals_df = race.totals(
        rows, {"_scores": F.sum("raw_prob"), "_runners": F.count("*")}
    )
    probability = F.coalesce(F.try_divide("raw_prob", "_scores"), 1 / F.col("_runners"))
    return totals_df.withColumn("predicted_probability", probability).drop(
        "_scores", "_runners"
    )


def score_holdout_with_market(table: ModelTable, classifier: Classifier) -> DataFrame:
    """Return the holdout set with classifier and market probabilities and the remaining stacker inputs."""
    passthrough_cols = (*ROW_KEYS, LABEL, *table.recipe.stacking.extra_features)
    scored_df = classifier.score(table.holdout).select(
        *passthrough_cols, MARKET_ODDS, "raw_prob"
    )
    with_market_df = table.races.apply(
        scored_df,
        scale_or_share_equally,
        remove_margin_if_fully_priced(MARKET_ODDS),
        with_stacker_inputs,
    )
    return checkpoint(
        with_market_df.select(
            *passthrough_cols, "is_priced", "predicted_probability", *STACKER_INPUTS
        )
    )


def holdout_scores(table: ModelTable, classifier: Classifier) -> DataFrame:
    """Return the holdout keys and labels with each ensemble member's uncalibrated score."""
    return classifier.model_scores(repartition_across_cores(table.holdout)).select(
        *ROW_KEYS, LABEL, *classifier.member_columns
    )


def holdout_metrics(
    table: ModelTable, classifier: Classifier, scores_df: DataFrame | None = None
) -> DataFrame:
    """Return one row of metrics over all holdout races, priced or not. Pass :func:`holdout_scores` to skip rescoring."""
    combined_df = classifier.combine(
        holdout_scores(table, classifier) if scores_df is None else scores_df
    )
    predictions_df = table.races.apply(combined_df, scale_or_share_equally)
    return forecast_metrics(
        predictions_df, {"": "predicted_probability"}, tie_break="row_id"
    )


def rank_runners(rows: DataFrame, race_id: int | None, *score_cols: str) -> DataFrame:
    """Add ``list_place``, each runner's rank in its race by descending ``score_cols``. Filter to ``race_id`` if given."""
    filtered_df = rows if race_id is None else rows.where(F.col("race_id") == race_id)
    order_by = [*map(F.desc, score_cols), "row_id"]
    return apply_per_group(
        filtered_df,
        ["race_id"],
        lambda runners_df, race: race.numbered(runners_df, order_by, "list_place"),
    )
