"""Test the supported input table formats. All clients and accounts are synthetic."""

import json

import pytest

from spendloom.plans import ingest, registries
from spendloom.sources.tables import read_table
from spendloom.streaming import event_daily, pull_monitor
from tests.rows import march_timestamp, make_event, google_row, march_date, page, values


def test_reads_report_pages_from_json_lines(spark, tmp_path):
    table_dir = tmp_path / "report_pages.jsonl"
    table_dir.mkdir()
    (table_dir / "first").write_text(
        json.dumps(
            page("google", [google_row(9, 2.5)]), default=lambda dt: dt.isoformat()
        )
    )
    assert values(ingest.google_report_rows(spark, str(tmp_path)), "spend") == [2.5]
    assert values(
        pull_monitor.stream_pull_monitor(spark, str(tmp_path)), "hour_start", "pages"
    ) == [(march_timestamp(15, 11), 1)]


def test_reads_partitioned_table(spark, landing, tmp_path):
    landing.add(
        "web_events",
        make_event("page_view", march_timestamp(1)),
        make_event("page_view", march_timestamp(2)),
    )
    landing.read("web_events").write.partitionBy("table_suffix").parquet(
        str(tmp_path / "web_events.parquet")
    )
    counts_df = event_daily.stream_event_daily(spark, str(tmp_path))
    assert values(counts_df, "metric_date", "impressions") == [
        (march_date(1), 1),
        (march_date(2), 1),
    ]


def test_read_fails_on_malformed_json_line(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "meta_videos.jsonl").write_text('{"id": "1"}\n{"id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "meta_videos").collect()


def test_reads_registry_from_single_json_object(spark, tmp_path):
    settings = {
        "Acme ": {"meta_account_id": "act_1"},
        "note": "not a client",
        "acme": {"label": "Acme Tools", "meta_account_id": 42, "project": "'own'"},
    }
    (tmp_path / "sync_registry.json").write_text(json.dumps(settings, indent=2))
    targets_df = registries.sync_client_targets(spark, str(tmp_path)).where(
        "platform = 'meta'"
    )
    assert values(targets_df) == [
        ("acme", "meta", "Acme Tools", "own", "warehouse_meta", "42")
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table web_events"):
        read_table(spark, str(tmp_path), "web_events")
