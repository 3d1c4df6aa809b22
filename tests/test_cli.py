"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from spendloom import cli
from spendloom.jobs import get_all_jobs
from tests.rows import march_timestamp, march_date, stored, values


def test_parses_options_using_job_type_hints():
    def parse_job_args(*args):
        return cli.build_parser().parse_args([args[0], "data", *args[1:]])

    assert parse_job_args(
        "fresh_snapshots", "--now", "2024-03-01T12:00+02:00"
    ).now == march_timestamp(1, 10)
    assert parse_job_args("youtube_inventory", "--no-metrics").metrics is False
    assert parse_job_args(
        "google_summary_all", "--customer-ids", "1", "2"
    ).customer_ids == ["1", "2"]
    assert parse_job_args("adhoc_sql", "--parameters", '{"day": 1}').parameters == {
        "day": 1
    }


def test_now_defaults_to_current_time():
    options = cli.build_parser().parse_args(["unified_warehouse_sync", "data"])
    assert datetime.now(UTC) - options.now < timedelta(minutes=1)


def test_every_job_is_documented_in_help_and_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    parser = cli.build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_job_writes_result_to_output_path(spark, landing, tmp_path):
    landing.add("metrics_daily", stored(march_date(1), 1))
    output_path = str(tmp_path / "gaps")
    cli.main(
        [
            "backfill_gap_plan",
            landing.path,
            "--as-of",
            "2024-03-04",
            "--output",
            output_path,
        ],
        spark,
    )
    assert values(
        spark.read.parquet(output_path), "gap_start", "gap_end", "preset"
    ) == [(march_date(2), march_date(4), "LAST_7_DAYS")]


def test_invalid_argument_exits_with_error_message(spark, landing, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["meta_campaign_report", landing.path, "--preset", "SOON"], spark)
    assert exc_info.value.code == 2
    assert "Unknown date preset 'SOON'" in capsys.readouterr().err
