"""Streaming inference on incoming race cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.features import sets
from formbook.models.recipe import Recipe
from formbook.models.win_model import ModelTable, WinModel
from formbook.schema import NUMERIC_INPUTS, RUNNER_KEY, RUNNER_KEY_FIELDS, TABLE_FIELDS
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import DataSource, stream_table
from formbook.sources.versions import list_complete_versions, output_folder
from formbook.streaming.follow import FILES_PER_BATCH, run_foreach_batch

# Use only features of the current race, so scoring a batch never has to read historical data.
LIVE_RECIPE = Recipe(
    (*NUMERIC_INPUTS, *sets.BASIC_FEATURES), sets.BASIC, holdout_share=0.0
)

_PREDICTION_FIELDS = {
    **RUNNER_KEY_FIELDS,
    "row_id": "bigint",
    "raw_prob": "double",
    "predicted_probability": "double",
}


def stream_score_cards(
    spark: SparkSession,
    data: DataSource,
    *,
    recipe: Recipe = LIVE_RECIPE,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming race cards into ``live_predictions``, rescoring a race whenever its runners change.

    The first run trains and saves ``model``; later runs reuse it without retraining.
    """
    if recipe.feature_set.horse_steps:
        raise ValueError(
            "live scoring takes only feature sets that need no horse history"
        )
    output_dir = output_folder(spark, output)
    if not list_complete_versions(spark, f"{output_dir}/model"):
        training_table = ModelTable.read(spark, data, recipe)
        WinModel.train(training_table, recipe).save(spark, f"{output_dir}/model")
    model = WinModel.load(spark, f"{output_dir}/model", recipe.feature_set)
    cards_table = KeyedTable(
        spark, f"{output_dir}/current_cards", TABLE_FIELDS["race_cards"], RUNNER_KEY
    )
    predictions_table = KeyedTable(
        spark, f"{output_dir}/live_predictions", _PREDICTION_FIELDS, RUNNER_KEY
    )

    def process_batch(cards_df: DataFrame, batch_id: int) -> None:
        updated_cards_df = cards_table.keep_latest(batch_id, cards_df, ["row_id"])
        predictions_table.commit(
            batch_id,
            model.predict(cards_table.read(only=updated_cards_df.select("race_id"))),
        )

    run_foreach_batch(
        stream_table(spark, data, "race_cards", files_per_batch),
        process_batch,
        output_dir,
        every,
    )
    return predictions_table.read()
