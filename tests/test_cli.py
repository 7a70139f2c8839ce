"""Test the command-line interface."""

import pytest

from formbook.catalog import jobs
from formbook.cli import main
from formbook.models.win_model import WinModel
from formbook.sources.versions import load_table
from tests.support import read_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in jobs())


def test_job_accepts_options_and_writes_result(spark, small_data, tmp_path):
    main(
        [
            "sample_runners",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
            "--set",
            "size=7",
        ]
    )
    assert load_table(spark, f"{tmp_path}/result").count() == 7


def test_training_and_scoring_are_separate_commands(spark, small_data, tmp_path):
    options = [
        "learner=logistic",
        "feature_set=basic",
        'features=["speed_rank", "going"]',
    ]
    main(
        [
            "train_model",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
            *(f"--set={option}" for option in options),
        ]
    )
    assert WinModel.load(spark, f"{tmp_path}/model").features == ("speed_rank", "going")
    main(
        [
            "score_cards",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
            "--set",
            f"model={tmp_path}/model",
        ]
    )
    assert load_table(spark, f"{tmp_path}/result").count() == len(
        read_rows(small_data, "race_cards")
    )


@pytest.mark.parametrize(
    "option", ["colour=grey", "learner=guess", 'params={"reg_alpha": 1}', "calibration"]
)
def test_invalid_option_fails_before_job_runs(option, capsys):
    with pytest.raises(SystemExit):
        main(["train_boosted_trees", "--data", "unused", "--set", option])
    assert "error" in capsys.readouterr().err
