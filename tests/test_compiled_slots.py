"""Test that numeric imputation, scaling and clipping use expression codegen, outside whole-stage codegen."""

import pytest

from formbook.models.examples import VectorLayout
from formbook.models.preparation import CategoryRule, NumericRule, Preprocessor


@pytest.mark.parametrize("layout", [VectorLayout.PLAIN, VectorLayout.SINGLE_PRECISION])
def test_numeric_preprocessing_avoids_interpreted_lambdas(spark, layout, capsys):
    prizes_df = spark.createDataFrame(zip([3.0, None, 1e308, -1e308]), "prize double")
    features_df = prizes_df.select(
        Preprocessor({"prize": NumericRule(2.0, 1.0, 0.25), "age": None}, {}).slots(
            layout
        )
    )
    assert [row[0] for row in features_df.collect()] == [
        [8, 0],
        [4, 0],
        [layout.largest, 0],
        [-layout.largest, 0],
    ]
    features_df.explain()
    plan = capsys.readouterr().out
    assert "transform([], " in plan and "*(1) Project" not in plan


def test_one_hot_encodes_categories_without_numeric_features(spark):
    slots = Preprocessor({}, {"going": CategoryRule(["Good", "Soft"], None)}).slots()
    assert spark.sql("SELECT 'Soft' AS going").select(slots).first()[0] == [0, 1]
