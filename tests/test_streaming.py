"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, input order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.functions.presets import DateRange
from spendloom.primitives import copies
from spendloom.streaming import (
    compaction,
    event_daily,
    incremental_sync,
    linkedin_records,
    pull_monitor,
    web_sessions,
)
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import (
    march_timestamp,
    make_event,
    google_row,
    march_date,
    page,
    make_response,
    stored,
    values,
)

ONE_DAY = DateRange(march_date(9), march_date(9))


@pytest.mark.parametrize(
    ("module", "job", "handler", "table"),
    [
        (event_daily, "stream_event_daily", "count_events", "web_events"),
        (web_sessions, "stream_web_sessions", "update_sessions", "web_events"),
        (pull_monitor, "stream_pull_monitor", "count_pages", "report_pages"),
        (incremental_sync, "stream_incremental_sync", "sync_pages", "report_pages"),
        (
            linkedin_records,
            "stream_linkedin_records",
            "update_records",
            "linkedin_responses",
        ),
    ],
)
def test_stream_matches_reference_after_reordering_compaction_and_batch_replay(
    landing, warehouse, samples, monkeypatch, module, job, handler, table
):
    sample_dir = samples / "sf0.001"
    landing.add_table(
        "metrics_daily", pq.read_table(sample_dir / "metrics_daily.parquet")
    )
    rows = pq.read_table(sample_dir / f"{table}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    for part in range(2):
        landing.add_table(table, rows.take(shuffled_indices[part::3]))
    original_handler = getattr(module, handler)

    def fail_before_commit(target, batch, batch_id, **options):
        original_handler(target, batch, batch_id, **options)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    options = {"warehouse_dir": warehouse.root.path, "files_per_batch": 1}
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(module, handler, fail_before_commit)
        landing.run(getattr(module, job), **options)
    compaction_df = landing.run(
        compaction.compact_warehouse, warehouse_dir=warehouse.root.path
    )
    assert any(values(compaction_df, "partitions_rewritten")) == (
        module not in (event_daily, pull_monitor)
    )
    landing.add_table(table, rows.take(shuffled_indices[2::3]))
    assert_tables_equal(
        landing.run(getattr(module, job), **options),
        run_reference_sql(job, str(sample_dir)),
    )


@pytest.fixture
def arrive(landing, warehouse):
    """Return a function that appends rows to a landing table and runs a streaming job to process them."""

    def run(job, table, *rows):
        landing.add(table, *rows)
        return landing.run(job, warehouse_dir=warehouse.root.path)

    return run


def test_incremental_sync_waits_for_all_pages_and_ignores_superseded_pulls(
    landing, warehouse, arrive
):
    def sync_and_get_spend(*pages):
        return values(
            arrive(incremental_sync.stream_incremental_sync, "report_pages", *pages),
            "spend",
        )

    def make_pull_page(page_no, spend, **overrides):
        return (
            page(
                "google",
                [google_row(9, spend)],
                days=ONE_DAY,
                pull_id=9,
                page_no=page_no,
                page_count=2,
            )
            | overrides
        )

    landing.add("metrics_daily", stored(march_date(9), 5))
    assert sync_and_get_spend(make_pull_page(2, 10)) == [5]
    assert values(warehouse.table(incremental_sync.UNUSED_PULLS).read(), "verdict") == [
        "incomplete"
    ]
    assert sync_and_get_spend(make_pull_page(1, 20), make_pull_page(2, 10)) == [30]
    assert sync_and_get_spend(
        page("google", [google_row(9, 7)], days=ONE_DAY, pull_id=8),
        make_pull_page(1, 20),
    ) == [30]
    assert sync_and_get_spend(make_pull_page(3, 0, status="error")) == [7]


def test_pull_invalidated_by_extra_page_is_rolled_back(landing, arrive):
    landing.add("metrics_daily", stored(march_date(9), 5))
    valid_page = page("google", [google_row(9, 8)])
    assert (
        len(
            values(
                arrive(
                    incremental_sync.stream_incremental_sync, "report_pages", valid_page
                )
            )
        )
        == 7
    )
    error_page = valid_page | {"page_no": 2, "status": "error"}
    assert values(
        arrive(incremental_sync.stream_incremental_sync, "report_pages", error_page),
        "spend",
    ) == [5]


def test_late_event_merges_sessions_across_midnight(arrive):
    def ingest_and_get_sessions(*events):
        return values(
            arrive(web_sessions.stream_web_sessions, "web_events", *events),
            "started_at",
            "ended_at",
            "events",
        )

    evening = march_timestamp(9, 23, 40)
    morning = march_timestamp(10, 0, 40)
    first_event = make_event("page_view", evening)
    last_event = make_event("page_view", morning)
    assert ingest_and_get_sessions(first_event, last_event) == [
        (evening, evening, 1),
        (morning, morning, 1),
    ]
    late_event = make_event("scroll", march_timestamp(10, 0, 10))
    assert len(ingest_and_get_sessions(late_event | {"table_suffix": "20240317"})) == 2
    assert ingest_and_get_sessions(
        late_event | {"table_suffix": "20240316"}, first_event
    ) == [(evening, morning, 3)]


def test_long_session_includes_late_events_within_and_before_it(arrive):
    session_events = [
        make_event("page_view", march_timestamp(9, 23, minutes))
        for minutes in range(0, 150, 25)
    ]
    arrive(
        web_sessions.stream_web_sessions,
        "web_events",
        *session_events,
        make_event("page_view", march_timestamp(10, 9)),
    )
    late_events = [
        make_event("purchase", march_timestamp(9, 23, minutes))
        for minutes in (-30, 10, 70)
    ]
    result = arrive(
        web_sessions.stream_web_sessions,
        "web_events",
        *late_events,
        session_events[0] | {"user_id": "not a copy"},
    )
    assert values(result, "started_at", "ended_at", "events", "conversions") == [
        (march_timestamp(9, 22, 30), march_timestamp(10, 1, 5), 10, 3),
        (march_timestamp(10, 9), march_timestamp(10, 9), 1, 0),
    ]


@pytest.mark.parametrize("crowded_rows", [copies.CROWDED_ROWS, 3])
def test_events_with_nulls_are_deduplicated_in_large_small_and_empty_batches(
    arrive, monkeypatch, crowded_rows
):
    def ingest_and_get_counts(*events):
        return values(
            arrive(web_sessions.stream_web_sessions, "web_events", *events),
            "events",
            "page_views",
        )

    monkeypatch.setattr(copies, "CROWDED_ROWS", crowded_rows)
    view = make_event("page_view", march_timestamp(9))
    unnamed_event = make_event(None, march_timestamp(9))
    other_user_click = make_event("click", march_timestamp(9), "other")
    invalid_events = [
        view | {column: None}
        for column in ("project", "user_pseudo_id", "event_timestamp")
    ]
    logged_in_view = view | {"user_id": ""}
    empty_params_view = view | {"event_params": []}
    late_view = view | {"table_suffix": "20240310"}
    assert ingest_and_get_counts(
        view, view, unnamed_event, unnamed_event, other_user_click, *invalid_events
    ) == [(1, 0), (2, 1)]
    assert ingest_and_get_counts(
        view, unnamed_event, other_user_click, logged_in_view, logged_in_view, late_view
    ) == [(1, 0), (4, 3)]
    assert ingest_and_get_counts(
        logged_in_view, empty_params_view, empty_params_view
    ) == [(1, 0), (5, 4)]
    assert ingest_and_get_counts(*invalid_events) == [(1, 0), (5, 4)]


def test_late_events_and_events_with_invalid_dates_are_quarantined(warehouse, arrive):
    on_time_event, late_event = (
        make_event("page_view", march_timestamp(1), table_suffix=shard)
        for shard in ("20240307", "20240308")
    )
    invalid_date_event = make_event(
        "page_view", march_timestamp(1), event_date="2024-03-01"
    )
    result = arrive(
        event_daily.stream_event_daily,
        "web_events",
        on_time_event,
        on_time_event,
        late_event,
        invalid_date_event,
    )
    assert values(result, "metric_date", "impressions") == [(march_date(1), 2)]
    quarantined_df = warehouse.spark.read.parquet(
        (warehouse.root / event_daily.UNCOUNTED_EVENTS).path
    )
    assert values(quarantined_df, "reason") == ["no_valid_date", "too_late"]


def test_stale_response_does_not_restore_deleted_record(arrive):
    def ingest_and_get_names(response):
        return values(
            arrive(
                linkedin_records.stream_linkedin_records, "linkedin_responses", response
            ),
            "name",
        )

    old, failure, new = (
        make_response("campaign", "7", body)
        for body in ({"name": "old"}, None, {"name": "new"})
    )
    assert [ingest_and_get_names(response) for response in (failure, old, new)] == [
        [],
        [],
        ["new"],
    ]
