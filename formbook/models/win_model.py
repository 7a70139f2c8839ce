"""Win probability pipeline: build features from raw runner tables, then train, score and persist the model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.going import (
    GOING_FEATURES,
    GOING_INPUTS,
    fit_going_factors,
    with_going_adjustment,
)
from formbook.features.sets import FEATURE_SETS, FeatureSet, validate_features
from formbook.models.classifier import Classifier
from formbook.models.examples import LABEL
from formbook.models.folds import INPUT_DIGEST, TrainingRaces
from formbook.models.recipe import Recipe
from formbook.operators.groups import Grouping
from formbook.operators.normalize import normalize_weights
from formbook.operators.reshape import repartition_across_cores
from formbook.operators.splits import is_holdout
from formbook.racing.history import add_label
from formbook.schema import OUTCOME_FIELDS, ROW_KEYS, require_columns
from formbook.sources.small import broadcast_if_small
from formbook.sources.tables import DataSource, read_runners
from formbook.sources.versions import (
    latest_version_path,
    load_document,
    load_table,
    mark_complete,
    new_version_path,
    publish,
    save_document,
)
from formbook.sources.workspace import materialize

MARKET_ODDS = "_market_odds"

normalize_per_race = normalize_weights({"predicted_probability": "raw_prob"})


@dataclass(frozen=True)
class ModelTable:
    """Materialized race history with keys, label, odds, ``is_holdout`` and features."""

    rows: DataFrame
    recipe: Recipe
    races: Grouping
    going_factors: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: DataSource,
        recipe: Recipe,
        priced: bool = False,
    ) -> ModelTable:
        """Build the table from ``race_results``. If ``priced`` is set, the recipe's odds column is required."""
        required_cols = ["finish_position", *([recipe.odds_column] if priced else [])]
        return cls.build(
            read_runners(spark, source, "race_results", *required_cols), recipe
        )

    @classmethod
    def build(
        cls,
        history_df: DataFrame,
        recipe: Recipe,
        race_aggregates: Mapping[str, Column] | None = None,
    ) -> ModelTable:
        """Compute the recipe's input features. Going factors are fitted on the training races only.

        ``race_aggregates`` maps additional output column names to per-race aggregate expressions.
        """
        races = Grouping.of(history_df, "race_id")
        holdout_filter = is_holdout("race_id", recipe.seed, recipe.holdout_share)
        odds = (
            F.col(recipe.odds_column)
            if recipe.odds_column in history_df.columns
            else F.lit(None)
        )
        derived_cols = {
            MARKET_ODDS: odds.cast("double"),
            INPUT_DIGEST: _input_digest(history_df, recipe),
            "is_holdout": holdout_filter,
        }
        runners_df = add_label(history_df.withColumns(derived_cols))

        feature_set = recipe.feature_set.limited_to(recipe.inputs)
        if race_aggregates:
            steps = (
                *feature_set.race_steps,
                lambda df, race: race.totals(df, race_aggregates),
            )
            feature_set = replace(feature_set, race_steps=steps)
        factors_df = (
            fit_going_factors(runners_df.where(~holdout_filter))
            if set(GOING_FEATURES) & set(recipe.inputs)
            else None
        )
        features_df = _apply_going_adjustment(
            feature_set.build(runners_df, races=races), factors_df
        )
        validate_features(recipe.inputs, features_df.columns)
        going_cols = GOING_INPUTS if factors_df is not None else ()
        output_df = features_df.select(
            *dict.fromkeys(
                (
                    *ROW_KEYS,
                    LABEL,
                    *derived_cols,
                    *recipe.inputs,
                    *going_cols,
                    *(race_aggregates or ()),
                )
            )
        )
        return cls(materialize(output_df, "model-table"), recipe, races, factors_df)

    def divided(self, train_filter: Column, holdout_filter: Column) -> ModelTable:
        """Return a new train/holdout split of the same features, refitting the going factors."""
        split_df = self.rows.where(train_filter | holdout_filter).withColumn(
            "is_holdout", holdout_filter
        )
        if self.going_factors is None:
            return replace(self, rows=split_df)
        factors_df = fit_going_factors(split_df.where(train_filter))
        return replace(
            self,
            rows=_apply_going_adjustment(split_df, factors_df),
            going_factors=factors_df,
        )

    @cached_property
    def training(self) -> TrainingRaces:
        return TrainingRaces(self.rows.where(~F.col("is_holdout")), self.recipe)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.where(F.col("is_holdout"))

    def predict(self, classifier: Classifier) -> DataFrame:
        """Score every row, adding ensemble member scores, ``raw_prob`` and ``predicted_probability``."""
        scored_df = classifier.score(
            repartition_across_cores(self.rows), keep_members=True
        )
        return self.races.apply(
            scored_df.drop(*classifier.features), normalize_per_race
        )


@dataclass(frozen=True)
class WinModel:
    """The feature set and fitted artifacts needed to score new race cards without refitting."""

    feature_set: FeatureSet
    going_factors: DataFrame | None
    classifier: Classifier

    @classmethod
    def train(cls, table: ModelTable, recipe: Recipe) -> WinModel:
        return cls(
            recipe.feature_set,
            table.going_factors,
            Classifier.fit(table.training, recipe),
        )

    @property
    def features(self) -> Sequence[str]:
        return self.classifier.features

    def card_features(
        self,
        cards_df: DataFrame,
        history_df: DataFrame | None,
        races: Grouping,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the cards' keys, features and ``passthrough_cols``. ``history_df`` supplies each horse's past runs."""
        base_features_df = self.feature_set.limited_to(self.features).build(
            cards_df.drop(*OUTCOME_FIELDS), history_df, races
        )
        features_df = _apply_going_adjustment(base_features_df, self.going_factors)
        require_columns(features_df, [*ROW_KEYS, *self.features], "the table of cards")
        return features_df.select(*ROW_KEYS, *self.features, *passthrough_cols)

    def predict(
        self,
        cards_df: DataFrame,
        history_df: DataFrame | None = None,
        keep_features: bool = False,
    ) -> DataFrame:
        """Return one row per card row with ``raw_prob`` and the race-normalized ``predicted_probability``."""
        require_columns(cards_df, ROW_KEYS, "the table of cards")
        races = Grouping.of(cards_df, "race_id")
        scored_df = self.classifier.score(
            self.card_features(cards_df, history_df, races)
        )
        return races.apply(
            scored_df if keep_features else scored_df.select(*ROW_KEYS, "raw_prob"),
            normalize_per_race,
        )

    def save(self, spark: SparkSession, model_dir: str) -> str:
        """Save the model as a new version in ``model_dir``. The version becomes visible only once fully written."""
        path = new_version_path(spark, model_dir)
        if self.going_factors is not None:
            publish(self.going_factors, f"{path}/going_factors")
        manifest = {
            "feature_set": self.feature_set.name,
            "has_going_factors": self.going_factors is not None,
            "classifier": self.classifier.save(path),
        }
        save_document(spark, manifest, f"{path}/manifest")
        mark_complete(spark, path)
        return path

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, feature_set: FeatureSet | None = None
    ) -> WinModel:
        """Load the latest model in ``model_dir``. Code is not serialized, so a custom feature set must be passed in."""
        path = latest_version_path(spark, model_dir)
        manifest = load_document(spark, f"{path}/manifest")
        feature_set = feature_set or FEATURE_SETS.get(manifest["feature_set"])
        if feature_set is None or feature_set.name != manifest["feature_set"]:
            raise ValueError(
                f"this model needs the feature set named {manifest['feature_set']}"
            )
        factors_df = None
        if manifest["has_going_factors"]:
            factors_df = broadcast_if_small(load_table(spark, f"{path}/going_factors"))
        return cls(
            feature_set, factors_df, Classifier.load(path, manifest["classifier"])
        )


def _input_digest(history_df: DataFrame, recipe: Recipe) -> Column:
    """Hash the columns the recipe already reads, or all hashable columns for a custom feature set, which may read any."""
    input_cols = {
        *ROW_KEYS,
        "finish_position",
        recipe.odds_column,
        *recipe.inputs,
        *recipe.feature_set.inputs,
    }
    is_built_in = recipe.feature_set in FEATURE_SETS.values()
    hashable_cols = (
        name
        for name, dtype in sorted(history_df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(
        *(
            f"`{name}`"
            for name in hashable_cols
            if name in input_cols or not is_built_in
        )
    )


def _apply_going_adjustment(
    features_df: DataFrame, factors_df: DataFrame | None
) -> DataFrame:
    if factors_df is None:
        return features_df
    require_columns(features_df, GOING_INPUTS, "the input of the going adjustment")
    return with_going_adjustment(features_df.drop(*GOING_FEATURES), factors_df)
