"""Specialist models for race segments with enough training races, with a general model as the fallback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently, run_concurrently
from formbook.features.sets import FeatureSet
from formbook.models.classifier import Classifier
from formbook.models.examples import choose_fit_parallelism
from formbook.models.folds import TrainingRaces
from formbook.models.win_model import ModelTable, WinModel
from formbook.operators.groups import Grouping
from formbook.operators.joins import lookup, union_all
from formbook.operators.normalize import normalize_weights
from formbook.schema import ROW_KEYS
from formbook.sources.parts import MAX_PARTS, Parts
from formbook.sources.small import collect_at_most
from formbook.sources.versions import (
    latest_version_path,
    load_document,
    mark_complete,
    new_version_path,
    save_document,
)

SEGMENT = "race_segment"
SPECIALIST_COLUMNS = ("has_specialist", "general_probability", "specialist_probability")


def race_segment(segment_col: str) -> Column:
    """Return an aggregate expression for the value of ``segment_col`` in the race's last row, as a string."""
    return F.max_by(F.col(segment_col).cast("string"), "row_id")


@dataclass(frozen=True)
class Specialists:
    """Classifiers keyed by the value of ``column``. They use the same feature values as the ``general`` model."""

    column: str
    general: WinModel
    by_segment: Mapping[str, Classifier]

    @classmethod
    def train(cls, table: ModelTable, segment_col: str, min_races: int) -> Specialists:
        """Fit a specialist for each segment with at least ``min_races`` training races.

        ``table`` must already contain the ``race_segment`` column.
        """
        spark = table.rows.sparkSession
        recipe = table.recipe
        training_df = table.training.rows
        race_counts_df = (
            training_df.where(F.isnotnull(SEGMENT))
            .groupBy(SEGMENT)
            .agg(F.count_distinct("race_id").alias("races"))
        )
        eligible_df = race_counts_df.where(F.col("races") >= min_races).select(SEGMENT)
        segments = [
            segment
            for (segment,) in collect_at_most(
                eligible_df, MAX_PARTS, "segments to specialise in"
            )
        ]
        partitions = Parts.of(training_df.where(F.col(SEGMENT).isin(segments)), SEGMENT)

        def fit_segment(segment: str) -> Classifier:
            return Classifier.fit(
                TrainingRaces(partitions.read((segment,)), recipe), recipe
            )

        parallelism = choose_fit_parallelism(
            spark, max(partitions.sizes.values(), default=0)
        )
        general, specialists = run_concurrently(
            spark,
            lambda: WinModel.train(table, recipe),
            lambda: map_concurrently(spark, fit_segment, segments, parallelism),
        )
        return cls(segment_col, general, dict(zip(segments, specialists)))

    def score(self, features_df: DataFrame, race_grouping: Grouping) -> DataFrame:
        """Replace the feature columns with both models' probabilities. These are equal where there is no specialist."""
        has_specialist = F.col(SEGMENT).isin(list(self.by_segment)).eqNullSafe(True)
        partitions = Parts.of(
            features_df.withColumn("has_specialist", has_specialist),
            F.when(has_specialist, F.col(SEGMENT)),
        )

        def score_partition(partition_key: tuple, df: DataFrame) -> DataFrame:
            df = self.general.classifier.score(df, "_general")
            specialist = self.by_segment.get(partition_key[0])
            return (
                specialist.score(df, "_own")
                if specialist
                else df.withColumn("_own", F.col("_general"))
            )

        scored_df = union_all(
            partitions.map(score_partition).values()
            or [score_partition((None,), partitions.rows)]
        )
        normalize = normalize_weights(
            {"general_probability": "_general", "specialist_probability": "_own"}
        )
        return race_grouping.apply(
            scored_df.drop(*self.general.features), normalize
        ).drop("_general", "_own")

    def predict(
        self, cards_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the race segment and both models' probabilities for each race card row."""
        race_grouping = Grouping.of(cards_df, "race_id")
        segments_df = cards_df.groupBy("race_id").agg(
            race_segment(self.column).alias(SEGMENT)
        )
        features_df = lookup(
            self.general.card_features(cards_df, history_df, race_grouping),
            segments_df,
            ["race_id"],
        )
        return self.score(features_df, race_grouping).select(
            *ROW_KEYS, SEGMENT, *SPECIALIST_COLUMNS
        )

    def save(self, spark: SparkSession, model_dir: str) -> str:
        path = new_version_path(spark, model_dir)
        segments = list(self.by_segment)
        self.general.save(spark, f"{path}/general")
        documents = map_concurrently(
            spark,
            lambda i: self.by_segment[segments[i]].save(f"{path}/{i}"),
            range(len(segments)),
        )
        save_document(
            spark,
            {"column": self.column, "specialists": dict(zip(segments, documents))},
            f"{path}/manifest",
        )
        mark_complete(spark, path)
        return path

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, feature_set: FeatureSet | None = None
    ) -> Specialists:
        path = latest_version_path(spark, model_dir)
        manifest = load_document(spark, f"{path}/manifest")
        entries = enumerate(manifest["specialists"].items())
        specialists = {
            segment: Classifier.load(f"{path}/{i}", document)
            for i, (segment, document) in entries
        }
        return cls(
            manifest["column"],
            WinModel.load(spark, f"{path}/general", feature_set),
            specialists,
        )
