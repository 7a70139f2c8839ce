"""Tests for one-hot encoding, which should cost one lookup per row rather than an interpreted comparison per category."""

import pytest

from formbook.models.preparation import CategoryRule, _one_hot_encode


@pytest.mark.parametrize(
    "rule",
    [
        CategoryRule(["", "Good", "Soft"], None),
        CategoryRule(["Good", "Soft"], "Soft"),
        CategoryRule([], None),
    ],
)
def test_one_hot_encodes_known_categories_with_whole_stage_codegen(spark, rule, capsys):
    goings = ["", "Good", "Soft", "Heavy", None]
    encoded_df = spark.createDataFrame(zip(goings), "going string").select(
        _one_hot_encode("going", rule).alias("slots")
    )
    imputed = [rule.fill if going is None else going for going in goings]
    assert [row.slots for row in encoded_df.collect()] == [
        [category == going for category in rule.values] for going in imputed
    ]
    encoded_df.explain()
    assert "*(1) Project" in capsys.readouterr().out
