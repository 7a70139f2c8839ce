"""Jobs for getting to know a history: profiles, distributions and what tells most about winning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.features import sets
from formbook.functions.calendar import parse_race_time, year_label
from formbook.operators import profile
from formbook.operators.information import (
    rank_features_by_mutual_information,
    rank_products_by_mutual_information,
)
from formbook.operators.joins import union_all
from formbook.operators.reshape import repartition_across_cores
from formbook.plans.history import clean_labelled_rows
from formbook.plans.selection import forest_importance
from formbook.racing.history import add_label
from formbook.schema import ID_COLUMNS, NUMERIC_INPUTS, numeric_columns, text_columns
from formbook.sources.tables import DataSource, read_cards, read_results
from formbook.sources.versions import output_folder, save_table
from formbook.sources.workspace import checkpoint

Job = Callable[[SparkSession, DataSource], DataFrame]


def profile_numeric_columns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Describe every numeric column of the history: type, counts, mean, spread and exact quartiles."""
    history = read_results(spark, data)
    return profile.numeric_profile(
        history, numeric_columns(history, exclude=ID_COLUMNS)
    )


def profile_text_columns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Describe every text column of the history: counts, distinct values and the commonest one."""
    history = read_results(spark, data)
    return profile.text_profile(history, text_columns(history))


def approx_quartiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the quartiles of every numeric column in one scan, to within 0.05% of the rows."""
    history = read_results(spark, data)
    return profile.approximate_quartiles(
        history, numeric_columns(history, exclude=ID_COLUMNS)
    )


def approx_distinct_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the numbers of races, horses, jockeys and trainers per year and in all."""
    counted = {
        "races": "race_id",
        "horses": "horse",
        "jockeys": "jockey",
        "trainers": "trainer",
    }
    history = read_results(spark, data, "race_time", *counted.values())
    dated = history.withColumn("year_label", year_label(parse_race_time()))
    return profile.estimate_distinct_counts(
        dated, "year_label", counted, total_label="All"
    )


def approx_frequent_values(
    spark: SparkSession, data: DataSource, *, min_share: float = 0.005
) -> DataFrame:
    """Find the values that dominate each text column, such as placeholder names and very large yards."""
    history = read_results(spark, data)
    return profile.frequent_values(history, text_columns(history), min_share)


def histograms(spark: SparkSession, data: DataSource, *, bins: int = 30) -> DataFrame:
    """Count each numeric input in equal-width bins."""
    return profile.equal_width_histograms(
        read_results(spark, data, *NUMERIC_INPUTS), NUMERIC_INPUTS, bins
    )


def density_curves(
    spark: SparkSession, data: DataSource, *, points: int = 200
) -> DataFrame:
    """Estimate a smooth density curve for each numeric input."""
    return profile.kernel_densities(
        read_results(spark, data, *NUMERIC_INPUTS), NUMERIC_INPUTS, points
    )


def input_drift(spark: SparkSession, data: DataSource, *, bins: int = 10) -> DataFrame:
    """Check before scoring whether the cards' numeric inputs still look like the history's.

    By the usual rule of thumb, a ``stability_index`` under 0.1 is no change, and one over 0.25 calls for a look.
    """
    history = read_results(spark, data, *NUMERIC_INPUTS)
    cards = read_cards(spark, data, *NUMERIC_INPUTS)
    return profile.population_stability(history, cards, NUMERIC_INPUTS, bins)


def mutual_information(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the raw pre-race columns of the complete rows by how much they tell about winning."""
    rows = clean_labelled_rows(spark, data)
    return rank_features_by_mutual_information(
        rows, "target", NUMERIC_INPUTS, text_columns(rows)
    )


def engineered_mutual_information(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the exploratory features from the complete rows, and rank them in the same way."""
    names = sets.NUMERIC_EXPLORATORY_FEATURES
    featured = sets.EXPLORATORY.build(clean_labelled_rows(spark, data))
    # At nine decimals, values that differ only by the order of summing share a bin.
    evened = featured.select(
        "target", *(F.round(F.zeroifnull(name), 9).alias(name) for name in names)
    )
    return rank_features_by_mutual_information(
        checkpoint(evened), "target", names
    ).drop("bins")


def product_feature_search(
    spark: SparkSession, data: DataSource, *, top: int = 20
) -> DataFrame:
    """Form all products of two numeric inputs, and list those that tell most about winning."""
    rows = checkpoint(
        repartition_across_cores(
            clean_labelled_rows(spark, data).select("target", *NUMERIC_INPUTS)
        )
    )
    return rank_products_by_mutual_information(rows, "target", NUMERIC_INPUTS).where(
        F.col("information_rank") <= top
    )


def history_preview(
    spark: SparkSession, data: DataSource, *, rows: int = 10
) -> DataFrame:
    """Show the first rows of the history, in the order in which they were entered."""
    return read_results(spark, data).orderBy("row_id").limit(rows)


def cleaning_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the rows, races and winners before and after incomplete rows are dropped."""
    stages = {
        "all_rows": add_label(read_results(spark, data)),
        "complete_rows": clean_labelled_rows(spark, data),
    }
    return union_all(
        rows.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct("race_id").alias("races"),
            F.zeroifnull(F.sum("target")).alias("winners"),
        )
        for stage, rows in stages.items()
    )


# Each section of the report, with the columns that say what one of its rows is about.
_SECTIONS: Sequence[tuple[Job, Sequence[str]]] = (
    (history_preview, ["row_id"]),
    (profile_numeric_columns, ["column_name"]),
    (profile_text_columns, ["column_name"]),
    (cleaning_summary, ["stage"]),
    (histograms, ["column_name", "bin_number"]),
    (mutual_information, ["feature"]),
    (engineered_mutual_information, ["feature"]),
    (forest_importance, ["feature"]),
)


def exploration_report(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Explore a new history in one run: preview, profiles, cleaning, histograms and feature rankings.

    Writes each section as a table named after its job. Returns them as one long table, with a
    number in ``number_value`` and anything else in ``text_value``.
    """
    folder = output_folder(spark, output)

    def run(section: tuple[Job, Sequence[str]]) -> DataFrame:
        job, subject = section
        return _unpivot_findings(
            save_table(job(spark, data), f"{folder}/{job.__name__}"),
            job.__name__,
            subject,
        )

    return union_all(map_concurrently(spark, run, _SECTIONS))


def _unpivot_findings(
    table: DataFrame, section: str, subject: Sequence[str]
) -> DataFrame:
    numbers = numeric_columns(table)
    findings = (
        F.struct(
            F.lit(name).alias("measure"),
            (F.col(name) if name in numbers else F.lit(None))
            .cast("double")
            .alias("number_value"),
            (F.lit(None) if name in numbers else F.col(name))
            .cast("string")
            .alias("text_value"),
        )
        for name in table.columns
        if name not in subject
    )
    about = F.concat_ws("/", *(F.col(name).cast("string") for name in subject))
    return table.select(
        F.lit(section).alias("section"),
        about.alias("subject"),
        F.inline(F.array(*findings)),
    )
