"""Tests for the command-line interface and settings overrides."""

from __future__ import annotations

import pytest

from staycourse.cli import parse_job_options, main
from staycourse.settings import DEFAULTS


def test_cli_options_override_config_file(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        '[model]\nc = 0.5\nthreshold = 0.3\n[split]\ntest_presentations = ["2015B"]'
    )
    options = parse_job_options(
        ["step=train", "model.c=0.25", "reuse_outputs=false"], config_path
    )
    expected = DEFAULTS.override(
        model={"c": 0.25, "threshold": 0.3},
        split={"test_presentations": ("2015B",)},
        reuse_outputs=False,
    )
    assert options == {"step": "train", "settings": expected}


@pytest.mark.parametrize(
    "option",
    [
        "model.depth=3",
        "model.scaling=log",
        "model.c=0",
        "model.balancing=False",
        "features.cutoff_day=soon",
        "split.test_presentations=2015B",
        "model=3",
        "colour=red",
        "train",
    ],
)
def test_rejects_invalid_options_before_spark_starts(option):
    with pytest.raises(SystemExit, match="2"):
        main(["dropout", "nowhere", option])


def test_default_step_evaluates_model_saved_by_train_step(spark, tiny_dir, tmp_path):
    output_option = f"output_dir={tmp_path}/out"
    overrides = ["model.balancing=false", "model.scaling=none", "model.threshold=0"]
    main(["dropout", tiny_dir, "step=train", output_option, *overrides])
    main(["dropout", tiny_dir, output_option, "--save", f"{tmp_path}/metrics"])
    rows = spark.read.parquet(f"{tmp_path}/metrics").collect()
    assert {row.scope: row.recall for row in rows} == {"all": 1, "test": 1}
