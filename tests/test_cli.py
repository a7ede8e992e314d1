"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from isohyet import cli


def test_all_jobs_are_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert {
        "rain_forecast_from_csv",
        "stream_csv_ingest",
    } < cli.discover_all_jobs().keys()
    assert [
        name
        for name in cli.discover_all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_prints_job_result(spark, small_dir, capsys):
    cli.main(["target_value_counts", small_dir, "--show", "1"])
    assert "frequency_rank" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        ["head_rows", small_dir, "--count", "3", "--save", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
