"""Tests for the command-line interface."""

from dockledger import cli
from dockledger.sources.store import get_current_version


def test_job_parameters_are_parsed_as_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["surgical_efficiency", "in", "--factor", "0.5"]).factor == 0.5
    assert parse(["waste_summary", "in", "--years", "2020", "2021"]).years == [
        "2020",
        "2021",
    ]
    assert parse(["daily_refresh", "in", "--strict"]).strict
    assert (
        parse(["refresh_totals", "in", "out", "--files-per-batch", "5"]).files_per_batch
        == 5
    )


def test_job_publishes_and_saves_result(spark, odd, tmp_path, output):
    save_path = str(tmp_path / "saved")
    assert (
        cli.main(["surgical_efficiency", odd, "--output", output, "--save", save_path])
        == 0
    )
    assert (
        spark.read.parquet(save_path).count()
        == get_current_version(spark, output).facts["period_count"]
    )


def test_rejected_input_logs_error_and_exits_nonzero(spark, empty, caplog):
    assert cli.main(["waste_workbook_ingest", empty]) == 1
    assert "no workbook could be loaded" in caplog.text
