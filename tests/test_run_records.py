"""Tests that the run-record jobs match results computed with Python's JSON parser."""

import json
import math
import re
from statistics import fmean

import pytest

from formbook.plans import runs
from tests.support import read_rows, write_tables

# Synthetic records that are deliberately truncated, duplicated or wrongly typed.
EDGE_CASE_BODIES = [
    "",
    "null",
    "[{}]",
    '"{}"',
    "{}",
    ' \n{"log_loss": 0.3, "features_used": []}\t',
    '{"log_loss": 0.3',
    '{"log_loss": 0.3}{"log_loss": 0.3}',
    '{"log_loss": 0.3}, {"log_loss": 0.3}',
    '{"log_loss": 0.3}] trailing',
    '{"log_loss": 0.3,}',
    "{'log_loss': 0.3}",
    '{"log_loss": "0.3", "market_log_loss": true, "features_used": "a", "best_params": [1]}',
    '{"log_loss": NaN, "market_log_loss": 1e999, "model_top_pick_accuracy": 25.4}',
    '{"log_loss": 9, "log_loss": 1, "market_log_loss": 2, "features_used": ["a", "a", "b\\"\\u00e9", ""]}',
    '{"log_loss": 0.3, "features_used": ["a", 1, null, ["b"]], "model_top_pick_accuracy": " 5%"}',
    '{"log_loss": 3e-1, "features_used": ["a", "~c"], "model_top_pick_accuracy": "7%"}',
    '{"inner": {"log_loss": 0.1}, "best_params": {"classifier__max_depth": 5}, "model_top_pick_accuracy": "1e1%"}',
    '{"best_params": {"classifier__max_depth": "5"}, "feature_importances": "{\\"a\\": 1}"}',
    '{"best_params": {"classifier__max_depth": 5.5}, "feature_importances": null}',
    '{"feature_importances": {"b": -2, "a": 2, "c": 9, "c": "x", "d": null, "d": 0.5, "e": -Infinity, "f": {"g": 1}}}',
    json.dumps(
        {"feature_importances": {f"f{n}": (-1) ** n * (n // 2) for n in range(30)}}
    ),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request, medium_data, tmp_path_factory):
    if request.param == "sample":
        return medium_data
    records = [{"file_name": "run.json", "body": body} for body in EDGE_CASE_BODIES]
    return write_tables(tmp_path_factory.mktemp("records"), run_records=records)


@pytest.fixture(scope="module")
def records(data):
    def parse(body):
        try:
            return value_if_type(json.loads(body), dict)
        except json.JSONDecodeError:
            return None

    return {row["run_id"]: parse(row["body"]) for row in read_rows(data, "run_records")}


def value_if_type(value, expected_type):
    return value if type(value) is expected_type else None


def number(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def test_leaderboard(spark, data, records):
    losses = [
        loss
        for record in records.values()
        if (loss := number((record or {}).get("log_loss"))) is not None
    ]
    leaderboard = runs.run_leaderboard(spark, data).collect()
    assert sorted(row.run_id for row in leaderboard) == sorted(records)
    for row in leaderboard:
        record = records[row.run_id] or {}
        loss, market_loss = number(record.get("log_loss")), number(
            record.get("market_log_loss")
        )
        features = value_if_type(record.get("features_used"), list)
        accuracy_match = re.fullmatch(
            r"(\d+(\.\d+)?)%",
            value_if_type(record.get("model_top_pick_accuracy"), str) or "",
        )
        assert row[1:] == (
            records[row.run_id] is not None,
            None if features is None else len(features),
            loss,
            market_loss,
            accuracy_match and pytest.approx(float(accuracy_match[1]) / 100),
            value_if_type(
                (value_if_type(record.get("best_params"), dict) or {}).get(
                    "classifier__max_depth"
                ),
                int,
            ),
            None if None in (loss, market_loss) else loss < market_loss,
            None if loss is None else 1 + sum(other < loss for other in losses),
        ), row.run_id


def test_top_features(spark, data, records):
    expected = set()
    for run_id, record in records.items():
        importances = (
            value_if_type((record or {}).get("feature_importances"), dict) or {}
        )
        ranked = sorted(
            (-abs(value), name, value)
            for name, value in importances.items()
            if number(value) is not None
        )
        expected |= {
            (run_id, rank, name, value)
            for rank, (_, name, value) in enumerate(ranked[:20], 1)
        }
    assert sorted(
        map(tuple, runs.top_features_per_run(spark, data).collect())
    ) == sorted(expected)


def test_mean_loss_with_and_without_each_feature(spark, data, records):
    valid_runs = [
        (record["log_loss"], run_id, set(record["features_used"]))
        for run_id, record in records.items()
        if record
        and number(record.get("log_loss")) is not None
        and type(record.get("features_used")) is list
        and all(type(name) is str for name in record["features_used"])
    ]
    actual = runs.feature_worth_across_runs(spark, data).collect()
    assert sorted(row.feature for row in actual) == sorted(
        set().union(*(names for _, _, names in valid_runs))
    )
    for row in actual:
        runs_with_feature = [
            (loss, run_id) for loss, run_id, names in valid_runs if row.feature in names
        ]
        losses_without_feature = [
            loss for loss, _, names in valid_runs if row.feature not in names
        ]
        assert (row.runs_with, row.best_run_id) == (
            len(runs_with_feature),
            min(runs_with_feature)[1],
        )
        assert row.mean_loss_with == pytest.approx(
            fmean(loss for loss, _ in runs_with_feature)
        )
        assert row.mean_loss_without == (
            pytest.approx(fmean(losses_without_feature))
            if losses_without_feature
            else None
        )
