"""Jobs that encode, impute and scale columns. Each saves its fitted parameters for later scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.models.preparation import Preprocessor, fill_missing, fit_fill_values
from formbook.operators.encoding import (
    Dictionaries,
    first_seen_codes,
    label_codes,
    sorted_codes,
)
from formbook.operators.reshape import name_at
from formbook.schema import NUMERIC_INPUTS, ROW_KEYS, RUNNER_KEY, text_columns
from formbook.sources.tables import DataSource, read_cards, read_results
from formbook.sources.versions import output_folder, save_document, save_table

NAME_COLUMNS = ("horse", "jockey", "trainer", "course", "going")
IMPUTED_TEXT_COLUMNS = ("course", "going", "distance_label")


def dictionary_encode(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Dictionary-encode race card names by first appearance in the historical results, then decode ``horse``.

    Null and unseen names are encoded as -1. Writes ``dictionaries``.
    """
    codes = first_seen_codes(
        read_results(spark, data, *NAME_COLUMNS), NAME_COLUMNS, "row_id"
    )
    dictionaries = Dictionaries.save(
        codes, f"{output_folder(spark, output)}/dictionaries"
    )
    encoded_df = dictionaries.encode(
        read_cards(spark, data, *NAME_COLUMNS),
        {name: f"{name}_code" for name in NAME_COLUMNS},
    )
    return dictionaries.decode(
        encoded_df.drop(*NAME_COLUMNS), "horse", "horse_code", "decoded_horse"
    )


def label_encode(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Label-encode every text column of the historical results, assigning integer codes in sorted order.

    Writes ``label_codes``.
    """
    history_df = read_results(spark, data)
    text_cols = text_columns(history_df)
    dictionaries = Dictionaries.save(
        label_codes(history_df, text_cols),
        f"{output_folder(spark, output)}/label_codes",
    )
    return dictionaries.encode_labels(
        history_df.select("row_id", *text_cols), text_cols, "_encoded"
    )


def one_hot_encode(
    spark: SparkSession,
    data: DataSource,
    *,
    columns: Sequence[str] = ("going", "course"),
    output: str | None = None,
) -> DataFrame:
    """One-hot encode race card ``columns`` using the categories in the historical results.

    Writes ``categories``, and ``indicators`` with a sparse vector per card. Returns the active indices.
    """
    output_dir = output_folder(spark, output)
    categories = Dictionaries.save(
        sorted_codes(read_results(spark, data, *columns), columns),
        f"{output_dir}/categories",
    )
    cards_df = categories.one_hot(
        read_cards(spark, data, *columns), columns, "indicators"
    )
    slot_cols = [f"{name}_slot" for name in columns]
    return save_table(cards_df.drop(*columns), f"{output_dir}/indicators").select(
        "row_id",
        F.lit(categories.width(columns)).alias("width"),
        *slot_cols,
        sum(F.isnotnull(slot_col).cast("int") for slot_col in slot_cols).alias("ones"),
    )


def impute_missing(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Impute missing race card values with medians and modes from the historical results.

    Writes ``fill_values``.
    """
    fill_values = fit_fill_values(
        read_results(spark, data, *IMPUTED_TEXT_COLUMNS, *NUMERIC_INPUTS),
        NUMERIC_INPUTS,
        IMPUTED_TEXT_COLUMNS,
    )
    save_document(spark, fill_values, f"{output_folder(spark, output)}/fill_values")
    cards_df = read_cards(spark, data, *fill_values).withColumns(
        {name: F.col(name).cast("double") for name in NUMERIC_INPUTS}
    )
    return fill_missing(cards_df, fill_values)


def standardize_features(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Impute and standardize the numeric features of the historical results.

    Writes ``preparation``, with each column's median, mean and standard deviation.
    """
    history_df = read_results(spark, data, *NUMERIC_INPUTS)
    preprocessor = Preprocessor.fit(history_df, NUMERIC_INPUTS)
    save_document(
        spark, preprocessor.to_document(), f"{output_folder(spark, output)}/preparation"
    )
    return history_df.withColumns(preprocessor.standardized())


def assemble_model_matrix(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Assemble race card feature vectors: scaled numeric features, then one-hot going, fitted on historical results.

    Writes ``preparation``, and ``card_vectors`` with one vector per card. Returns one row per vector element.
    """
    output_dir = output_folder(spark, output)
    preprocessor = Preprocessor.fit(
        read_results(spark, data, *NUMERIC_INPUTS, "going"), NUMERIC_INPUTS, ["going"]
    )
    save_document(spark, preprocessor.to_document(), f"{output_dir}/preparation")
    cards_df = read_cards(spark, data, *RUNNER_KEY, *NUMERIC_INPUTS, "going")
    vectors_df = cards_df.select(
        *ROW_KEYS, array_to_vector(preprocessor.slots()).alias("features")
    )
    long_df = save_table(vectors_df, f"{output_dir}/card_vectors").select(
        "row_id",
        F.posexplode(vector_to_array("features")).alias("slot", "feature_value"),
    )
    return long_df.select(
        "row_id",
        "slot",
        name_at(preprocessor.slot_names, "slot").alias("feature"),
        "feature_value",
    )
