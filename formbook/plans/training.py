"""Jobs that train win models, evaluate them on holdout races and score new race cards.

Each takes a :class:`~formbook.models.recipe.Recipe`, which configures the features, feature
transform, classifier, hyperparameter grid, calibration and seed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.features import sets
from formbook.functions.numeric import format_percent
from formbook.functions.probability import negative_log_likelihood
from formbook.models.classifier import Classifier
from formbook.models.examples import LABEL
from formbook.models.importance import linear_weights, permutation_losses
from formbook.models.learners import Logistic, RandomForest
from formbook.models.recipe import BRIEF_GRID, PRODUCTION, PRODUCTION_GRID, Recipe
from formbook.models.stacking import Stacker, normalize_stacked, with_stacker_inputs
from formbook.models.tuning import best_trial, search_grid
from formbook.models.validation import (
    Validation,
    score_holdout_with_market,
    rank_runners,
)
from formbook.models.win_model import (
    MARKET_ODDS,
    ModelTable,
    WinModel,
    normalize_per_race,
)
from formbook.operators.groups import Grouping
from formbook.operators.ordering import rank_report
from formbook.operators.reshape import repartition_across_cores
from formbook.racing.history import deduplicate_runners
from formbook.racing.market import (
    get_latest_quotes_before_start,
    remove_margin_if_fully_priced,
)
from formbook.schema import NUMERIC_INPUTS, ROW_KEYS, RUNNER_KEY, RUNNER_KEY_FIELDS
from formbook.sources.predictions_csv import read_predictions, write_predictions
from formbook.sources.run_records import (
    METRIC_FIELDS,
    PARAMETER_PREFIX,
    read_records,
    write_records,
)
from formbook.sources.small import create_small_table
from formbook.sources.tables import DataSource, read_runners, read_table
from formbook.sources.versions import load_table, output_folder, publish, save_table
from formbook.sources.workspace import materialize

BOOSTED = Recipe()
CALIBRATED = Recipe(calibration="sigmoid")
TUNED = Recipe(grid=PRODUCTION_GRID)
BRIEF = replace(PRODUCTION, grid=BRIEF_GRID)
EXPERIMENT = replace(PRODUCTION, seed=25)
ON_ALL_RACES = Recipe(holdout_share=0.0)
LOGISTIC_BASELINE = Recipe(
    NUMERIC_INPUTS, sets.RAW, learner=Logistic(), holdout_share=0.0
)
FOREST_BASELINE = Recipe(
    (*NUMERIC_INPUTS, "going"), sets.RAW, learner=RandomForest(), seed=42
)

_PROBABILITY_COLUMNS = ("raw_prob", "predicted_probability")
_VALIDATION_COLUMNS = (
    LABEL,
    "is_holdout",
    *_PROBABILITY_COLUMNS,
    "market_prob",
    "stacked_probability",
)
_PREDICTION_FIELDS = {
    "row_id": "bigint",
    **RUNNER_KEY_FIELDS,
    **dict.fromkeys(_PROBABILITY_COLUMNS, "double"),
}
_RECORD_FIELDS = {
    "features_used": "array<string>",
    "feature_importances": "map<string,double>",
    **METRIC_FIELDS,
    "stacked_log_loss": "double",
    "stacked_brier_score": "double",
    "stacked_top_pick_accuracy": "string",
    "uniform_log_loss": "double",
    "seed": "bigint",
    "best_params": "string",
}


def train_and_score(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = PRODUCTION,
    output: str | None = None,
) -> DataFrame:
    """Train a win model on past results, validate it against the market, and score the new cards.

    This is the main job: tune, calibrate, validate, stack and predict. Writes ``predictions`` as
    CSV, ``model``, ``stacker``, ``holdout`` and ``holdout_metrics``. The stacker needs odds, so it
    is not applied to the cards here; see :func:`score_cards_with_market`. An interrupted
    hyperparameter search resumes if given the same ``output``.
    """
    folder = output_folder(spark, output)
    _train_and_write_outputs(spark, data, _with_search_log(recipe, output), folder)
    return read_predictions(spark, f"{folder}/predictions", _PREDICTION_FIELDS)


def train_and_score_quick(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = BRIEF,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`train_and_score` with a grid of a few small models, to try out new data or features."""
    return train_and_score(spark, data, recipe=recipe, output=output)


def train_with_settings(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = CALIBRATED,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline with the given settings: train, calibrate, validate, stack, record and score the cards.

    Input files may include custom columns for the recipe's transform and feature list to use, and may
    omit columns that the recipe does not need. Writes the outputs of :func:`train_and_score`, plus ``run_record``.
    Returns the union of the results and cards with their features and probabilities.
    """
    folder = output_folder(spark, output)
    table, model, validation, cards = _train_and_write_outputs(
        spark, data, _with_search_log(recipe, output), folder
    )
    write_records(
        _run_record(recipe, model.classifier, validation.metrics()),
        f"{folder}/run_record",
    )
    scored = model.classifier.score(repartition_across_cores(table.rows))
    scored = table.races.apply(
        scored, normalize_per_race, remove_margin_if_fully_priced(MARKET_ODDS)
    )
    history = scored.join(
        validation.rows.select("row_id", "stacked_probability"), "row_id", "left"
    )
    combined = history.withColumn("source_table", F.lit("race_results")).unionByName(
        cards.withColumn("source_table", F.lit("race_cards")), allowMissingColumns=True
    )
    return combined.select(
        "source_table", *ROW_KEYS, *recipe.features, *_VALIDATION_COLUMNS
    )


def validate_against_market(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = PRODUCTION,
    output: str | None = None,
) -> DataFrame:
    """Train a model and return the model, market and stacked probabilities for every runner.

    Only holdout races get model probabilities. Writes ``holdout`` and ``holdout_metrics``.
    """
    table = ModelTable.read(spark, data, recipe, priced=True)
    classifier = Classifier.fit(table.training, _with_search_log(recipe, output))
    validation = _validate(
        table,
        score_holdout_with_market(table, classifier),
        output_folder(spark, output),
    )
    train_df = table.races.apply(
        table.training.rows.drop(*recipe.inputs),
        remove_margin_if_fully_priced(MARKET_ODDS),
    )
    combined = validation.rows.withColumn("is_holdout", F.lit(True)).unionByName(
        train_df, allowMissingColumns=True
    )
    return combined.select(*ROW_KEYS, *_VALIDATION_COLUMNS)


def compare_holdout_probabilities(
    spark: SparkSession,
    data: DataSource,
    *,
    trained: str | None = None,
    recipe: Recipe = CALIBRATED,
    race_id: int | None = None,
) -> DataFrame:
    """Rank the runners in each holdout race, or only ``race_id``, with raw, stacked and market probabilities.

    Loads the holdout from ``trained``, an output folder of :func:`train_and_score`, or else trains with ``recipe``.
    """
    if trained:
        holdout = load_table(spark, f"{trained}/holdout")
    else:
        table = ModelTable.read(spark, data, recipe, priced=True)
        holdout = Validation.run(table, Classifier.fit(table.training, recipe)).rows
    ranked = rank_runners(holdout, race_id, "meta_prob", "raw_prob")
    return ranked.select(
        *ROW_KEYS,
        "list_place",
        *_PROBABILITY_COLUMNS,
        "stacked_probability",
        "market_prob",
        LABEL,
    )


def score_cards_with_market(
    spark: SparkSession,
    data: DataSource,
    *,
    trained: str | None = None,
    recipe: Recipe = CALIBRATED,
) -> DataFrame:
    """Score each entered runner and blend the prediction with its latest pre-race odds.

    Loads the model and stacker from ``trained``, an output folder of :func:`train_and_score`, or else
    fits both with ``recipe``. A race is blended only if all its runners have valid odds.
    """
    if trained:
        model = WinModel.load(spark, f"{trained}/model", recipe.feature_set)
        stacker = Stacker.load(spark, f"{trained}/stacker")
    else:
        table = ModelTable.read(spark, data, recipe, priced=True)
        model = WinModel.train(table, recipe)
        stacker = _fit_stacker(
            table, score_holdout_with_market(table, model.classifier)
        )
    cards = read_runners(spark, data, "race_cards")
    odds = get_latest_quotes_before_start(
        cards, read_table(spark, data, "price_quotes")
    ).select(*RUNNER_KEY, "odds")
    scored = model.predict(
        materialize(deduplicate_runners(cards), "cards"),
        read_runners(spark, data, "race_results"),
    )
    blended = Grouping.of(cards, "race_id").apply(
        scored.join(odds, list(RUNNER_KEY)),
        remove_margin_if_fully_priced("odds"),
        with_stacker_inputs,
        lambda runners, _: stacker.apply(runners),
        normalize_stacked,
        costly=True,
    )
    return blended.select(
        *ROW_KEYS, *_PROBABILITY_COLUMNS, "market_prob", "stacked_probability"
    )


def record_experiment(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = EXPERIMENT,
    output: str | None = None,
) -> DataFrame:
    """Run one experiment and save its features, importances, metrics and selected hyperparameters.

    Writes ``run_record`` as JSON, in the schema that the leaderboard reads. Returns the reloaded
    record, with one row per feature.
    """
    folder = f"{output_folder(spark, output)}/run_record"
    table = ModelTable.read(spark, data, recipe, priced=True)
    classifier = Classifier.fit(table.training, _with_search_log(recipe, output))
    metrics, importances = run_concurrently(
        spark,
        lambda: Validation.run(table, classifier).metrics(),
        lambda: permutation_losses(classifier, table.holdout, recipe.seed).select(
            "feature", F.round("rise", 6)
        ),
    )
    write_records(
        _run_record(recipe, classifier, metrics, dict(importances.collect())), folder
    )

    saved_record = read_records(spark, folder, _RECORD_FIELDS)
    per_feature = saved_record.select(
        "*", F.explode("feature_importances").alias("feature", "importance")
    )
    return rank_report(
        per_feature, "importance_rank", F.abs("importance").desc(), "feature"
    ).select(
        "feature",
        "importance",
        "importance_rank",
        "log_loss",
        "brier_score",
        "market_log_loss",
        "market_brier_score",
        "stacked_log_loss",
        "uniform_log_loss",
        "model_top_pick_accuracy",
        "market_top",
        "best_params",
    )


def train_boosted_trees(
    spark: SparkSession, data: DataSource, *, recipe: Recipe = BOOSTED
) -> DataFrame:
    """Fit boosted trees with fixed hyperparameters on the training races, and score all races."""
    return _score_history(spark, data, recipe)


def train_forest(
    spark: SparkSession, data: DataSource, *, recipe: Recipe = FOREST_BASELINE
) -> DataFrame:
    """Fit the random-forest baseline on the raw inputs of the training races, and score all races."""
    return _score_history(spark, data, recipe)


def train_logistic(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = LOGISTIC_BASELINE,
    output: str | None = None,
) -> DataFrame:
    """Fit the regularized logistic regression baseline on all rows, and score every runner.

    Writes ``weights``. Unless both classes are present, no finite fit exists and the scores are null.
    """
    table = ModelTable.read(spark, data, recipe)
    classifier = Classifier.fit(table.training, recipe)
    member = classifier.members[0]
    publish(linear_weights(spark, member), f"{output_folder(spark, output)}/weights")
    scores = [
        F.when(F.lit(member.model is not None), F.col(name)).alias(name)
        for name in _PROBABILITY_COLUMNS
    ]
    return table.predict(classifier).select("row_id", "race_id", LABEL, *scores)


def train_calibrated(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = CALIBRATED,
    output: str | None = None,
) -> DataFrame:
    """Fit boosted trees with a calibrator per fold to produce calibrated win probabilities.

    Writes ``model``, containing each fold's trees and calibrator.
    """
    table = ModelTable.read(spark, data, recipe)
    model = WinModel.train(table, recipe)
    model.save(spark, f"{output_folder(spark, output)}/model")
    scored = table.predict(model.classifier)
    return scored.select(
        "row_id",
        "race_id",
        LABEL,
        "is_holdout",
        *model.classifier.member_columns,
        *_PROBABILITY_COLUMNS,
    )


def tune_boosted_trees(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = TUNED,
    output: str | None = None,
) -> DataFrame:
    """Tune boosted trees by random search on cross-validated log loss, and return one row per trial.

    Writes ``model``, refitted on all training races with the best hyperparameters.
    """
    table = ModelTable.read(spark, data, recipe)
    trials = search_grid(table.training, _with_search_log(recipe, output))
    best = best_trial(trials)
    best_model = WinModel.train(
        table, replace(recipe, grid={}, params={**recipe.params, **best.params})
    )
    best_model.save(spark, f"{output_folder(spark, output)}/model")

    win_rate = F.avg(LABEL)
    (baseline_loss,) = table.training.rows.agg(
        win_rate * negative_log_likelihood(win_rate)
        + (1 - win_rate) * negative_log_likelihood(1 - win_rate)
    ).first()
    trial_params = (
        recipe.learner.complete({**recipe.params, **trial.params}) for trial in trials
    )
    return create_small_table(
        spark,
        [
            (
                trial_number,
                *(params[name] for name in PRODUCTION_GRID),
                trial.cv_log_loss,
                baseline_loss,
                trial is best,
            )
            for trial_number, (trial, params) in enumerate(zip(trials, trial_params), 1)
        ],
        "draw_number int, trees int, max_depth int, learning_rate double, row_share double, feature_share double, "
        "cv_log_loss double, constant_log_loss double, is_best boolean",
    )


def train_model(
    spark: SparkSession, data: DataSource, *, output: str, recipe: Recipe = ON_ALL_RACES
) -> WinModel:
    """Train on the full history and write ``model``, for :func:`score_cards` to use later."""
    model = WinModel.train(ModelTable.read(spark, data, recipe), recipe)
    model.save(spark, f"{output}/model")
    return model


def score_cards(
    spark: SparkSession,
    data: DataSource,
    *,
    model: str,
    feature_set: sets.FeatureSet | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the cards with the saved ``model``, without retraining. Writes ``predictions`` as CSV."""
    folder = f"{output_folder(spark, output)}/predictions"
    cards, history = (
        read_runners(spark, data, table) for table in ("race_cards", "race_results")
    )
    predictions = WinModel.load(spark, model, feature_set).predict(cards, history)
    write_predictions(predictions, folder)
    return read_predictions(spark, folder, _PREDICTION_FIELDS)


def score_with_saved_model(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = ON_ALL_RACES,
    output: str | None = None,
) -> DataFrame:
    """Train, save and reload a model, then score the cards with both the original and the reloaded model.

    Run this before a release to verify that all fitted state survives serialization. Writes ``model``, and
    ``predictions`` as CSV.
    """
    folder = output_folder(spark, output)
    cards = read_runners(spark, data, "race_cards")
    original = train_model(spark, data, output=folder, recipe=recipe)
    loaded = WinModel.load(spark, f"{folder}/model", recipe.feature_set)
    races = Grouping.of(cards, "race_id")
    scored = loaded.classifier.score(
        loaded.card_features(cards, read_runners(spark, data, "race_results"), races)
    )
    comparison = original.classifier.score(scored, "raw_prob_before_saving").drop(
        *loaded.features
    )
    predictions = materialize(
        races.apply(comparison, normalize_per_race), "predictions"
    )
    write_predictions(predictions.select(*_PREDICTION_FIELDS), f"{folder}/predictions")
    return predictions


def _score_history(spark: SparkSession, data: DataSource, recipe: Recipe) -> DataFrame:
    table = ModelTable.read(spark, data, recipe)
    scored = table.predict(Classifier.fit(table.training, recipe))
    return scored.select(
        "row_id", "race_id", LABEL, "is_holdout", *_PROBABILITY_COLUMNS
    )


def _with_search_log(recipe: Recipe, output: str | None) -> Recipe:
    return replace(
        recipe, search_log=recipe.search_log or output and f"{output}/search_log"
    )


def _train_and_write_outputs(
    spark: SparkSession, data: DataSource, recipe: Recipe, folder: str
) -> tuple[ModelTable, WinModel, Validation, DataFrame]:
    """Train and write the model, validation, stacker and predictions. The last return value is the scored cards."""
    history = read_runners(
        spark, data, "race_results", "finish_position", recipe.odds_column
    )
    cards = read_runners(spark, data, "race_cards", *recipe.feature_set.inputs)
    table = ModelTable.build(history, recipe)
    model = WinModel.train(table, recipe)

    def predict_and_write() -> DataFrame:
        scored = materialize(
            model.predict(cards, history, keep_features=True), "scored-cards"
        )
        write_predictions(scored.select(*_PREDICTION_FIELDS), f"{folder}/predictions")
        return scored

    def validate_and_fit_stacker() -> Validation:
        scored_holdout = score_holdout_with_market(table, model.classifier)
        validation, _ = run_concurrently(
            spark,
            lambda: _validate(table, scored_holdout, folder),
            lambda: _fit_stacker(table, scored_holdout).save(
                spark, f"{folder}/stacker"
            ),
        )
        return validation

    validation, scored, _ = run_concurrently(
        spark,
        validate_and_fit_stacker,
        predict_and_write,
        lambda: model.save(spark, f"{folder}/model"),
    )
    return table, model, validation, scored


def _validate(table: ModelTable, scored_holdout: DataFrame, folder: str) -> Validation:
    validation = Validation(
        save_table(Validation.stack(table, scored_holdout).rows, f"{folder}/holdout")
    )
    publish(
        validation.metrics(),
        f"{folder}/holdout_metrics",
        "json",
        ignoreNullFields=False,
    )
    return validation


def _fit_stacker(table: ModelTable, scored_holdout: DataFrame) -> Stacker:
    return Stacker.fit(
        scored_holdout.where("is_priced"),
        "row_id",
        table.recipe.stacking,
        table.recipe.seed,
    )


def _run_record(
    recipe: Recipe,
    classifier: Classifier,
    metrics: DataFrame,
    importances: Mapping[str, float] | None = None,
) -> DataFrame:
    ranked = dict(
        sorted((importances or {}).items(), key=lambda item: (-abs(item[1]), item[0]))
    )
    params = (
        classifier.params if recipe.grid else recipe.learner.complete(classifier.params)
    )
    record = metrics.withColumns(
        {
            "features_used": F.lit(list(recipe.features)),
            "feature_importances": F.from_json(
                F.lit(json.dumps(ranked)), _RECORD_FIELDS["feature_importances"]
            ),
            "model_top_pick_accuracy": format_percent("top_pick_accuracy"),
            "market_top": format_percent("market_top_pick_accuracy"),
            "stacked_top_pick_accuracy": format_percent("stacked_top_pick_accuracy"),
            "seed": F.lit(recipe.seed),
            "best_params": F.parse_json(
                F.lit(
                    json.dumps(
                        {PARAMETER_PREFIX + name: params[name] for name in params}
                    )
                )
            ),
        }
    )
    return record.select(*_RECORD_FIELDS)
