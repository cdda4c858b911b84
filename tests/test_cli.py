import pytest

from gaugeflow import cli
from gaugeflow.schemas import GAUGE_READINGS_SCHEMA
from gaugeflow.sources.releases import open_release
from tests.builders import series, store, collect_sorted


def test_cli_options_are_passed_to_job_settings(spark, tmp_path, capsys):
    readings_path = store(
        tmp_path / "log", GAUGE_READINGS_SCHEMA, series("S", [1.0] * 13)
    )
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "validate-readings",
            "--readings-path",
            readings_path,
            "--folder",
            output_dir,
            "--first-year",
            "1991",
        ]
    )
    assert "quarantine" in capsys.readouterr().out
    assert collect_sorted(
        open_release(spark, output_dir).read("report"), "verdict", "n_rows"
    ) == [("good", 1), ("off_calendar", 12)]
    cli.main(["show", "--folder", output_dir, "--table", "clean"])
    assert "1991-01-15" in capsys.readouterr().out


def test_query_command_writes_result_as_parquet(spark, small_data_dir, tmp_path):
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "query",
            "--name",
            "key_multiplicities",
            "--data-dir",
            small_data_dir,
            "--output-path",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).columns == [
        "occurrences",
        "n_stations",
        "example_id",
    ]


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "audit-catalog-files",
                "--archive-folder",
                str(tmp_path / "none"),
                "--folder",
                str(tmp_path),
            ]
        )
    assert exc_info.value.code == 1
    assert "does not exist" in capsys.readouterr().err
