"""Tests that models fit only on training races, beat the uniform baseline, and round-trip through save and load."""

import json
from dataclasses import replace
from itertools import cycle
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from formbook.features import sets
from formbook.models.classifier import Classifier
from formbook.models.examples import Examples, lay_out, choose_task_count
from formbook.models.folds import TrainingRaces
from formbook.models.learners import BoostedTrees, CustomClassifier, RandomForest
from formbook.models.recipe import PRODUCTION, PRODUCTION_GRID, WIDE_GRID, Recipe
from formbook.models.stacking import Stacker, StackerSettings
from formbook.models.tuning import sample_grid_points, search_grid, group_by_shared_fit
from formbook.models.win_model import ModelTable, WinModel
from formbook.operators.groups import HOT_GROUP_SETTING
from formbook.operators.splits import assign_fold
from formbook.plans import training
from formbook.plans.market_sql import PRE_RACE_MARKET
from formbook.plans.runs import run_leaderboard
from formbook.schema import NUMERIC_INPUTS, SchemaError
from formbook.sources.tables import read_cards, read_history
from formbook.sources.versions import latest_version_path, load_table
from tests.support import (
    assert_same_rows,
    to_pandas,
    mean_log_loss,
    read_pandas,
    read_rows,
    run_sql,
    settings,
    uniform_log_loss,
    write_tables,
)

# Few trees with a high learning rate: enough to learn a signal while keeping the grid search tests fast.
SMALL_GRID = {"trees": (2, 8), "max_depth": (2, 3), "learning_rate": (0.3,)}
SMALL_MODEL_PARAMS = {"trees": 6, "learning_rate": 0.3}


def assert_sums_to_one(pdf, column="predicted_probability"):
    np.testing.assert_allclose(
        pdf.dropna(subset=column).groupby("race_id")[column].sum(), 1, atol=1e-12
    )


def assert_beats_uniform_baseline(pdf):
    holdout = pdf[pdf.is_holdout]
    assert mean_log_loss(
        holdout.predicted_probability, holdout.target
    ) < uniform_log_loss(holdout)


def read_report(spark, report_dir):
    (report,) = spark.read.json(latest_version_path(spark, str(report_dir))).collect()
    return report


def test_boosted_trees_beat_uniform_baseline(spark, medium_data):
    scored = to_pandas(training.train_boosted_trees(spark, medium_data))
    assert sorted(scored.row_id) == sorted(
        read_pandas(medium_data, "race_results").row_id
    )
    assert scored.raw_prob.between(0, 1, inclusive="neither").all()
    assert (scored.groupby("race_id").is_holdout.nunique() == 1).all()
    assert_sums_to_one(scored)
    assert_beats_uniform_baseline(scored)


def test_random_forest_picks_more_winners_than_chance(spark, medium_data):
    holdout = to_pandas(training.train_forest(spark, medium_data).where("is_holdout"))
    top_picks = holdout.loc[holdout.groupby("race_id").raw_prob.idxmax()]
    assert top_picks.target.sum() > 1.5 * holdout.groupby("race_id").target.mean().sum()


@pytest.mark.parametrize(
    ("job", "recipe"),
    [
        (
            training.train_boosted_trees,
            Recipe(
                params={**SMALL_MODEL_PARAMS, "row_share": 0.6, "feature_share": 0.6}
            ),
        ),
        (training.train_forest, replace(training.FOREST_BASELINE, params={"trees": 5})),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, small_data, tmp_path, job, recipe
):
    scored = job(spark, small_data, recipe=recipe).drop("target")
    holdout_ids = {row.race_id for row in scored.where("is_holdout").collect()}
    rows = [
        (
            {**row, "finish_position": 1 + row["row_id"] % 2, "nmfp": 0.0}
            if row["race_id"] in holdout_ids
            else row
        )
        for row in reversed(read_rows(small_data, "race_results"))
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, race_results=rows), recipe=recipe).drop(
            "target"
        ),
        scored,
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_logistic_baseline_converges_to_l2_regularised_optimum(
    spark, request, tmp_path, tables
):
    data = request.getfixturevalue(tables)
    history = read_pandas(data, "race_results").sort_values("row_id")
    imputed = history[list(NUMERIC_INPUTS)].fillna(
        history[list(NUMERIC_INPUTS)].median()
    )
    scaled = ((imputed - imputed.mean()) / imputed.std(ddof=0)).loc[
        :, imputed.nunique() > 1
    ]
    inputs = np.column_stack([scaled, np.ones(len(scaled))])
    labels = (history.finish_position == 1).to_numpy(float)
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([1.0] * scaled.shape[1] + [0.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + penalty @ weights
        )

    scored = to_pandas(
        training.train_logistic(spark, data, output=tmp_path)
    ).sort_values("row_id")
    np.testing.assert_allclose(scored.raw_prob, probs, rtol=1e-9)
    saved_weights = dict(load_table(spark, f"{tmp_path}/weights").collect())
    np.testing.assert_allclose(
        [saved_weights[name] for name in (*scaled.columns, "(intercept)")],
        weights,
        atol=1e-9,
    )


@pytest.mark.parametrize("method", ["sigmoid", "isotonic"])
def test_calibrated_scores_match_win_rate(spark, medium_data, tmp_path, method):
    recipe = Recipe(params=SMALL_MODEL_PARAMS, calibration=method)
    scored = to_pandas(
        training.train_calibrated(spark, medium_data, recipe=recipe, output=tmp_path)
    ).sort_values("row_id")
    np.testing.assert_allclose(
        scored.raw_prob,
        scored[["fold_prob_1", "fold_prob_2", "fold_prob_3"]].mean(axis=1),
    )
    assert scored.raw_prob[scored.is_holdout].mean() == pytest.approx(
        scored.target[scored.is_holdout].mean(), abs=0.01
    )
    assert_beats_uniform_baseline(scored)

    rescored = WinModel.load(spark, f"{tmp_path}/model").predict(
        read_history(spark, medium_data)
    )
    np.testing.assert_allclose(
        to_pandas(rescored).sort_values("row_id").raw_prob, scored.raw_prob, atol=1e-12
    )


def test_sampled_grid_points_are_distinct_and_reproducible():
    def sample(grid, num_points, seed):
        return [
            tuple(sorted(point.items()))
            for point in sample_grid_points(grid, num_points, seed)
        ]

    assert len(set(sample(PRODUCTION_GRID, 30, 1))) == 30
    assert len(set(sample(PRODUCTION_GRID, 10, 1))) == 10
    assert len(set(sample(Recipe(grid=WIDE_GRID).grid, 30, 1))) == 30
    assert len(sample(SMALL_GRID, 30, 1)) == 4
    assert (
        sample(PRODUCTION_GRID, 30, 1)
        == sample(PRODUCTION_GRID, 30, 1)
        != sample(PRODUCTION_GRID, 30, 2)
    )
    assert (
        len(
            {
                point
                for seed in range(200)
                for point in sample(PRODUCTION_GRID, 30, seed)
            }
        )
        == 3**5
    )


def test_grid_points_are_sampled_individually_before_grouping_by_shared_fit():
    learner = BoostedTrees()
    samples = [sample_grid_points(PRODUCTION_GRID, 30, seed) for seed in range(100)]
    # Sampling 30 of the 243 points individually covers 26.6 of the 81 shared-fit groups on average;
    # sampling whole groups of three would cover only 10.
    assert fmean(
        len(group_by_shared_fit(learner, points)) for points in samples
    ) == pytest.approx(26.6, abs=0.5)
    groups = group_by_shared_fit(learner, samples[0])
    assert sorted(index for group in groups for index in group) == list(range(30))
    max_passes = [
        max(learner.passes(samples[0][index]) for index in group) for group in groups
    ]
    assert max_passes == sorted(max_passes, reverse=True)
    assert group_by_shared_fit(
        RandomForest(), [{"max_depth": 30}, {"max_depth": None, "trees": 3}]
    ) == [[0, 1]]


def test_grid_search_on_bounded_sample_resumes_from_log(
    spark, small_data, tmp_path, monkeypatch
):
    recipe = Recipe(grid=SMALL_GRID, max_tuning_rows=600, search_log=str(tmp_path))
    races = ModelTable.read(spark, small_data, recipe).training
    sizes, sample_sizes = (
        dict(part.rows.groupBy("race_id").count().collect())
        for part in (races, races.at_most(600))
    )
    assert sample_sizes.items() < sizes.items() and sum(
        sample_sizes.values()
    ) == pytest.approx(600, abs=150)

    trials, fit_calls = search_grid(races, recipe), []
    # Simulate an interrupted fit by removing its success marker.
    next(tmp_path.glob("*/draw-1-fold-2/*/_SUCCESS")).unlink()
    original_fit = BoostedTrees.fit
    monkeypatch.setattr(
        BoostedTrees, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    assert search_grid(races, recipe) == trials and len(fit_calls) == 1


def test_min_split_rows_limits_tree_size_on_large_input(spark):
    df = spark.range(120_000).selectExpr("id", "INT(HASH(id) % 9 = 0) AS target")
    vector = array_to_vector(
        F.array(*(F.hash("id", F.lit(n)).cast("double") for n in range(4)))
    )
    examples = Examples(
        lay_out(df, vector, "id", choose_task_count(120_000)), 120_000, 1
    )
    param_sets = (
        {"trees": 1, "max_depth": 12, "min_split_rows": min_rows}
        for min_rows in (2, 10)
    )
    fine_model, coarse_model = (
        RandomForest().fit(examples, params, seed=0) for params in param_sets
    )
    assert fine_model.totalNumNodes > coarse_model.totalNumNodes


def test_random_forest_is_independent_of_parallelism(spark, medium_data, monkeypatch):
    def score_with_parallelism(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            recipe = replace(training.FOREST_BASELINE, params={"trees": 5})
            return training.train_forest(spark, medium_data, recipe=recipe).toArrow()

    assert_same_rows(score_with_parallelism(1), score_with_parallelism(4))


@pytest.mark.parametrize("winning_age", [9, None])
def test_race_with_all_zero_scores_has_null_probabilities(spark, tmp_path, winning_age):
    ages = [
        (race_id, 9 if race_id and n == 0 else 2)
        for race_id in range(60)
        for n in range(3)
    ]
    rows = [
        {
            "race_id": race,
            "horse": "A",
            "age": age,
            "finish_position": 2 - (age == winning_age),
        }
        for race, age in ages
    ]
    recipe = replace(training.FOREST_BASELINE, features=["age"], params={"trees": 5})
    scored = training.train_forest(
        spark, write_tables(tmp_path, race_results=rows), recipe=recipe
    )
    assert [tuple(row[-2:]) for row in scored.where("race_id = 0").collect()] == [
        (0, None)
    ] * 3


def test_end_to_end_training_with_default_settings(spark, medium_data, tmp_path):
    scored = to_pandas(
        training.train_with_settings(spark, medium_data, output=tmp_path)
    )
    history, cards = (
        scored[scored.source_table == name] for name in ("race_results", "race_cards")
    )
    assert [len(history), len(cards)] == [
        len(read_pandas(medium_data, name)) for name in ("race_results", "race_cards")
    ]
    assert (
        cards[["target", "is_holdout", "market_prob", "stacked_probability"]]
        .isna()
        .all(axis=None)
    )
    assert_sums_to_one(cards)
    assert_sums_to_one(history, "stacked_probability")
    assert_beats_uniform_baseline(history.astype({"is_holdout": bool}))
    (run,) = run_leaderboard(
        spark, {}, records_folder=f"{tmp_path}/run_record"
    ).collect()
    assert (run.feature_count, run.max_depth) == (18, 3)
    assert run.log_loss == pytest.approx(
        read_report(spark, tmp_path / "holdout_metrics").log_loss
    )

    race_id = int(history.dropna(subset="stacked_probability").race_id.iloc[0])
    comparison = training.compare_holdout_probabilities(
        spark, {}, trained=str(tmp_path), race_id=race_id
    )
    assert comparison.count() == (history.race_id == race_id).sum()


def test_trains_on_csv_with_partial_schema_and_custom_features_and_odds(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    lines = ["race_id,horse,weight,headgear,finish_position,morning_odds"]
    for race_id in range(300):
        weights = rng.permutation(4) + 50
        lines += [
            f"{race_id},H{n},{weights[n]},{'ab'[n % 2]},{weights[n] - 49},{2 + n}"
            for n in range(4)
        ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    (tmp_path / "cards.csv").write_text(
        "race_id,horse,headgear,weight\n1,A,a,53\n1,B,new,50\n1,C,,NA\n"
    )
    data = {
        "race_results": tmp_path / "history.csv",
        "race_cards": tmp_path / "cards.csv",
    }
    recipe = Recipe(
        ["pounds", "headgear"],
        sets.FeatureSet(
            "own", lambda df: df.withColumn("pounds", F.col("weight") * 2.2)
        ),
        params=SMALL_MODEL_PARAMS,
        odds_column="morning_odds",
        stacking=StackerSettings(extra_features=["weight"], trees=3),
    )
    scored = to_pandas(
        training.train_with_settings(
            spark, data, recipe=recipe, output=tmp_path / "out"
        )
    )
    assert scored.set_index("horse").predicted_probability["B"] > 0.8
    np.testing.assert_allclose(scored.market_prob[scored.horse == "H0"], 30 / 77)
    assert Stacker.load(spark, f"{tmp_path}/out/stacker").extra_fills == {
        "weight": 51.5
    }
    with pytest.raises(SchemaError, match="starting_price"):
        training.train_with_settings(
            spark, data, recipe=replace(recipe, odds_column="starting_price")
        )
    with pytest.raises(ValueError, match="unknown feature.*age"):
        training.train_with_settings(
            spark, data, recipe=replace(recipe, features=["age"])
        )


def test_shared_fit_loss_matches_separate_fit(spark, medium_data, tmp_path):
    recipe = Recipe(grid=SMALL_GRID)
    trials = to_pandas(
        training.tune_boosted_trees(spark, medium_data, recipe=recipe, output=tmp_path)
    )
    (best,) = trials[trials.is_best].itertuples()
    assert best.cv_log_loss == trials.cv_log_loss.min() < best.constant_log_loss
    assert (
        WinModel.load(spark, f"{tmp_path}/model")
        .classifier.members[0]
        .model.getNumTrees
        == best.trees
    )

    train_df = ModelTable.build(read_history(spark, medium_data), recipe).training.rows
    fold = assign_fold("race_id", "tuning", 2, recipe.seed)
    small_recipe = Recipe(params={"trees": 2, "max_depth": 2, "learning_rate": 0.3})
    models = [
        Classifier.fit(
            TrainingRaces(train_df.where(fold != n), small_recipe), small_recipe
        )
        for n in range(2)
    ]
    scored_folds = [
        to_pandas(model.score(train_df.where(fold == n)))
        for n, model in enumerate(models)
    ]
    expected = fmean(mean_log_loss(pdf.raw_prob, pdf.target) for pdf in scored_folds)
    assert trials.query(
        "trees == 2 and max_depth == 2"
    ).cv_log_loss.item() == pytest.approx(expected, abs=1e-12)


def test_train_and_score_scores_all_cards_and_reports_holdout_metrics(
    spark, medium_data, tmp_path
):
    recipe = replace(PRODUCTION, grid=SMALL_GRID)
    predictions = to_pandas(
        training.train_and_score(spark, medium_data, recipe=recipe, output=tmp_path)
    )
    cards = read_pandas(medium_data, "race_cards").merge(
        predictions, on=["row_id", "race_id", "horse"], how="left"
    )
    assert cards.raw_prob.between(0, 1, inclusive="neither").all()
    assert_sums_to_one(cards)
    prob_and_speed = cards[["predicted_probability", "speed_previous_run"]]
    assert (
        prob_and_speed - prob_and_speed.groupby(cards.race_id).transform("mean")
    ).corr().iloc[0, 1] > 0.3

    report = read_report(spark, tmp_path / "holdout_metrics")
    assert (
        max(report.log_loss, report.market_log_loss, report.stacked_log_loss)
        < report.uniform_log_loss
    )

    stacked = to_pandas(
        training.score_cards_with_market(spark, medium_data, trained=str(tmp_path))
    )
    assert len(stacked) == len(cards.drop_duplicates(["race_id", "horse"]))
    market_corr = stacked.corr(numeric_only=True).market_prob
    assert market_corr.stacked_probability > market_corr.predicted_probability


def test_cards_get_stacked_probabilities_only_in_fully_priced_races(spark, small_data):
    stacked = to_pandas(
        training.score_cards_with_market(
            spark, small_data, recipe=Recipe(params=SMALL_MODEL_PARAMS)
        )
    )
    joined = (
        run_sql(small_data, PRE_RACE_MARKET)
        .to_pandas()
        .merge(stacked, on=["race_id", "horse"], how="left")
    )
    is_priced = joined.odds.notna().groupby(joined.race_id).transform("all")
    assert 0 < is_priced.mean() < 1 and joined.predicted_probability.notna().all()
    np.testing.assert_allclose(
        joined.market_prob_y, joined.market_prob_x.where(is_priced)
    )
    assert (joined.stacked_probability.notna() == is_priced).all()
    assert_sums_to_one(joined, "stacked_probability")


def test_holdout_runners_are_ranked_by_descending_probability(spark, small_data):
    comparison = to_pandas(
        training.compare_holdout_probabilities(
            spark, small_data, recipe=Recipe(params=SMALL_MODEL_PARAMS)
        )
    )
    race_sizes = read_pandas(small_data, "race_results").race_id.value_counts()
    for race_id, race in comparison.sort_values("list_place").groupby("race_id"):
        assert list(race.list_place) == list(range(1, race_sizes[race_id] + 1))
        assert race.stacked_probability.fillna(
            race.predicted_probability
        ).is_monotonic_decreasing


def test_validation_compares_model_and_market_on_same_races_under_skew(
    spark, awkward_data, tmp_path
):
    recipe = replace(PRODUCTION, grid={}, params=SMALL_MODEL_PARAMS, holdout_share=0.6)
    with settings(spark, {HOT_GROUP_SETTING: 40}):
        scored = to_pandas(
            training.validate_against_market(
                spark, awkward_data, recipe=recipe, output=tmp_path
            )
        )
    pdf = read_pandas(awkward_data, "race_results").merge(
        scored, on=["row_id", "race_id", "horse"], validate="1:1"
    )
    assert len(pdf) == len(scored)
    is_priced = (pdf.starting_price > 0).groupby(pdf.race_id).transform("all")
    implied_prob = 1 / pdf.starting_price
    implied_total = implied_prob.groupby(pdf.race_id).transform("sum")
    np.testing.assert_allclose(
        pdf.market_prob, (implied_prob / implied_total).where(is_priced)
    )
    assert (pdf.predicted_probability.notna() == pdf.is_holdout).all()
    assert (pdf.stacked_probability.notna() == (pdf.is_holdout & is_priced)).all()
    assert_sums_to_one(pdf)
    assert_sums_to_one(pdf, "stacked_probability")

    report = read_report(spark, tmp_path / "holdout_metrics")
    evaluated = pdf[pdf.is_holdout & is_priced]
    assert report.unpriced_races == pdf.race_id[pdf.is_holdout & ~is_priced].nunique()
    assert report.log_loss == pytest.approx(
        mean_log_loss(evaluated.predicted_probability, evaluated.target)
    )
    assert report.mean_gap == pytest.approx(
        (evaluated.predicted_probability - evaluated.market_prob).abs().mean()
    )


def test_recorded_experiment_appears_on_leaderboard(spark, medium_data, tmp_path):
    recipe = replace(training.EXPERIMENT, grid=SMALL_GRID)
    record = to_pandas(
        training.record_experiment(spark, medium_data, recipe=recipe, output=tmp_path)
    )
    assert sorted(record.feature) == sorted(sets.PRODUCTION_FEATURES)
    assert (
        record.sort_values("importance_rank").importance.abs().is_monotonic_decreasing
    )
    (run,) = run_leaderboard(
        spark, {}, records_folder=f"{tmp_path}/run_record"
    ).collect()
    assert (run.feature_count, run.log_loss) == (18, record.log_loss[0])
    assert run.max_depth == json.loads(record.best_params[0])["classifier__max_depth"]
    assert f"{run.top_pick_share:.2%}" == record.model_top_pick_accuracy[0]


def test_saved_model_reproduces_scores_in_new_session(spark, awkward_data, tmp_path):
    recipe = replace(training.ON_ALL_RACES, params=SMALL_MODEL_PARAMS)
    scored = training.score_with_saved_model(
        spark, awkward_data, recipe=recipe, output=tmp_path
    )
    assert scored.where("raw_prob = raw_prob_before_saving").count() == len(
        read_rows(awkward_data, "race_cards")
    )
    rescored = training.score_cards(
        spark.newSession(), awkward_data, model=f"{tmp_path}/model"
    )
    assert_same_rows(rescored, scored.drop("raw_prob_before_saving"))
    with pytest.raises(SchemaError, match="jockey_rating"):
        WinModel.load(spark, f"{tmp_path}/model").predict(
            read_cards(spark, awkward_data).drop("jockey_rating")
        )


def test_custom_features_classifier_and_grid(spark, small_data, tmp_path):
    custom = sets.FeatureSet(
        "own",
        lambda df: df.withColumn("pedigree", F.expr("sire_rating + damsire_rating")),
    )
    learner = CustomClassifier(DecisionTreeClassifier())
    features = ["pedigree", "age", "speed_previous_run"]
    recipe = Recipe(
        features,
        custom,
        categorical=["age"],
        learner=learner,
        grid={"maxDepth": (1, 12)},
    )
    model = training.train_model(spark, small_data, recipe=recipe, output=tmp_path)
    assert model.classifier.params == {"maxDepth": 1}
    assert "age=3" in model.classifier.members[0].preparation.slot_names
    with pytest.raises(ValueError, match="feature set named own"):
        training.score_cards(spark, small_data, model=f"{tmp_path}/model")
    assert_sums_to_one(
        to_pandas(
            training.score_cards(
                spark, small_data, model=f"{tmp_path}/model", feature_set=custom
            )
        )
    )


@pytest.mark.parametrize(
    "history",
    [[], [{"race_id": race, "horse": "A", "finish_position": 2} for race in range(9)]],
)
def test_empty_or_single_class_history_gives_uniform_probabilities(
    spark, tmp_path, history
):
    data = write_tables(
        tmp_path,
        race_results=history,
        race_cards=[{"race_id": 1, "horse": name} for name in "AB"],
    )
    assert [
        row.predicted_probability
        for row in training.train_and_score(spark, data).collect()
    ] == [0.5, 0.5]
    assert [row.raw_prob for row in training.train_logistic(spark, data).collect()] == [
        None
    ] * len(history)


def test_training_handles_extreme_values(spark, small_data, tmp_path):
    rows = read_rows(small_data, "race_results")
    for row, extreme_value in zip(rows[::50], cycle([1.7e308, -1.7e308, 5e-324])):
        row |= {"days_since_last_run": extreme_value, "starting_price": extreme_value}
    data = write_tables(tmp_path, race_results=rows)
    holdout = to_pandas(
        training.validate_against_market(
            spark, data, recipe=Recipe(grid=SMALL_GRID)
        ).where("is_holdout")
    )
    assert holdout.raw_prob.between(0, 1, inclusive="neither").all()
    assert_sums_to_one(holdout, "market_prob")
    assert_sums_to_one(holdout, "stacked_probability")
