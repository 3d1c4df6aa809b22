"""Tests for the options, side outputs and reruns of jobs that write daily series."""

from datetime import date
from pathlib import Path

import pytest

from spendloom.functions.presets import DateRange
from spendloom.plans import batches, destinations, sync
from spendloom.storage.warehouse import ACCOUNT_DAILY, CAMPAIGN_DAILY, METRICS_DAILY
from tests.rows import (
    MONTH,
    march_timestamp,
    entry,
    make_event,
    google_row,
    march_date,
    meta_row,
    page,
    stored,
    values,
)

TWO_DAYS = DateRange(march_date(9), march_date(10))


def test_daily_series_sums_google_rows_and_keeps_last_meta_row(landing):
    landing.add(
        "report_pages",
        page(
            "google",
            [google_row(9, 1.5), google_row(9, 2.5), google_row(14, 9)],
            days=TWO_DAYS,
        ),
        page("meta", [meta_row(9, 1.5), meta_row(9, 2.5)], days=TWO_DAYS),
        page("meta", [meta_row(9, 7)], days=DateRange(march_date(10), march_date(9))),
    )
    series_df = landing.run(sync.unified_daily_series).where("source != 'ga4'")
    assert values(series_df, "source", "metric_date", "spend") == [
        ("google", march_date(9), 4),
        ("google", march_date(10), 0),
        ("meta", march_date(9), 2.5),
        ("meta", march_date(10), 0),
    ]


def test_empty_pull_writes_zeros_and_failed_pull_writes_nothing(landing, warehouse):
    landing.add(
        "metrics_daily",
        *(
            stored(march_date(9), 5, account_id=account)
            for account in ("empty", "failed")
        ),
        stored(march_date(1), 6, account_id="empty"),
        stored(march_date(9), 7, "meta", "empty"),
    )
    landing.add(
        "report_pages",
        page("google", [], days=TWO_DAYS, account_id="empty"),
        page("google", [], days=TWO_DAYS, account_id="failed", status="error"),
    )
    for _ in range(2):
        landing.run(sync.google_warehouse_sync, warehouse_dir=warehouse.root.path)
        assert values(
            warehouse.table(METRICS_DAILY).read(),
            "source",
            "account_id",
            "metric_date",
            "spend",
        ) == [
            ("google", "empty", march_date(1), 6),
            ("google", "empty", march_date(9), 0),
            ("google", "empty", march_date(10), 0),
            ("google", "failed", march_date(9), 5),
            ("meta", "empty", march_date(9), 7),
        ]
    sync_stats = (2, march_date(9), march_date(10))
    coverage_stats = (march_date(1), march_date(10), 3)
    assert values(warehouse.latest_output("google_sync_summary")) == [
        ("google", "empty", *sync_stats, *coverage_stats)
    ]


def test_sync_filters_by_account_and_preset(landing):
    landing.add(
        "report_pages",
        *(
            page("meta", [], days=MONTH, account_id=account)
            for account in ("act_1", "2")
        ),
    )
    result = landing.run(
        sync.meta_warehouse_sync, account_id=" ACT_1", preset="last-7-days"
    )
    assert values(result, "account_id", "metric_date") == [
        ("1", march_date(day)) for day in range(9, 16)
    ]


@pytest.mark.parametrize(
    "job",
    [
        sync.linkedin_warehouse_sync,
        sync.ga4_warehouse_sync,
        sync.unified_daily_series,
        destinations.sync_all_clients,
    ],
)
def test_unknown_presets_are_rejected(landing, job):
    with pytest.raises(ValueError, match="YESTERDAY"):
        landing.run(job, preset="YESTERDAY")


def test_ga4_sync_resolves_target_by_client_key_or_dataset(landing):
    landing.add(
        "property_registry",
        entry("Shop", project="p", dataset="analytics_007"),
        entry("idle", project="q", dataset="d"),
    )
    event_names = (
        ["session_start"] * 2
        + ["page_view"] * 3
        + ["form_submit", "scroll", "Page_View"]
    )
    intraday_event = make_event(
        "page_view", march_timestamp(15), table_suffix="intraday_20240315"
    )
    landing.add(
        "web_events",
        intraday_event,
        *(make_event(name, march_timestamp(15)) for name in event_names),
    )

    def sync_and_get_latest_metrics(**target):
        result = landing.run(sync.ga4_warehouse_sync, preset="LAST_7_DAYS", **target)
        assert result.count() == 7
        return values(
            result.where("metric_date = '2024-03-15'"),
            "account_id",
            "clicks",
            "impressions",
            "conversions",
        )

    assert sync_and_get_latest_metrics(
        client_key=" SHOP ", project="q", dataset="d"
    ) == [("007", 2, 3, 1)]
    assert sync_and_get_latest_metrics(
        project="'p'", dataset="analytics_007", account_id="site"
    ) == [("site", 2, 3, 1)]
    with pytest.raises(ValueError, match="nobody"):
        sync_and_get_latest_metrics(client_key="nobody")


def test_failed_account_does_not_block_other_client_syncs(landing, warehouse):
    landing.add(
        "sync_registry",
        entry("a", project="east", google_ads_customer_id="1", meta_account_id="1"),
        entry(
            "b", project="west", google_ads_customer_id="'1'", linkedin_account_id="1"
        ),
    )
    landing.add(
        "report_pages",
        page("google", [google_row(9, 2), google_row(15, 3)]),
        page("meta", [meta_row(9, 8)]),
        page("meta", [], status="error", error="x" * 600),
    )
    for _ in range(2):
        result = landing.run(
            destinations.sync_all_clients, warehouse_dir=warehouse.root.path
        )
        assert values(
            result, "client_key", "platform", "outcome", "days_synced", "spend", "error"
        ) == [
            ("a", "google", "synced", 7, 5, None),
            ("a", "linkedin", "skipped", 0, None, None),
            ("a", "meta", "failed", 0, None, "x" * 500),
            ("b", "google", "synced", 7, 5, None),
            (
                "b",
                "linkedin",
                "failed",
                0,
                None,
                "No pull has landed for this date range",
            ),
            ("b", "meta", "skipped", 0, None, None),
        ]
    status_df = landing.run(
        destinations.destination_table_status, warehouse_dir=warehouse.root.path
    )
    assert values(
        status_df.where("project = 'east'"), "platform", "row_count", "max_date"
    ) == [
        ("google", 7, march_date(15)),
        ("linkedin", 0, None),
        ("meta", 0, None),
    ]
    layout_df = landing.run(
        destinations.ensure_warehouse_layout, warehouse_dir=warehouse.root.path
    )
    assert layout_df.count() == warehouse.catalog().count() == 12
    assert (
        sum(
            values(warehouse.destination_table("west", "warehouse_google_ads"), "spend")
        )
        == 5
    )
    campaigns_df = warehouse.destination_table("west", "warehouse_meta", CAMPAIGN_DAILY)
    assert campaigns_df.count() == 0
    assert campaigns_df.columns in values(layout_df, "column_names")


def test_daily_sync_requires_registry_and_known_client(landing):
    with pytest.raises(ValueError, match="empty"):
        landing.run(destinations.sync_all_clients)
    landing.add("sync_registry", entry("a"), entry("b"))
    with pytest.raises(ValueError, match="'c'"):
        landing.run(destinations.sync_all_clients, client_key="c")
    assert (
        values(
            landing.run(destinations.sync_all_clients, client_key=" B"), "client_key"
        )
        == ["b"] * 3
    )


def test_restatement_replaces_all_campaigns_for_account_and_day(landing, warehouse):
    def load_campaigns(*pages):
        landing.add("report_pages", *pages)
        result = landing.run(
            destinations.campaign_daily_load, warehouse_dir=warehouse.root.path
        )
        return values(result, "account_id", "metric_date", "campaign_id", "spend")

    initial_page = page(
        "google",
        [google_row(9, 1, "old"), google_row(10, 2, "old"), google_row(11, 3, "old")],
    )
    assert (
        len(
            load_campaigns(
                initial_page, page("google", [google_row(9, 4)], account_id="2")
            )
        )
        == 4
    )
    assert load_campaigns(page("google", [google_row(9, 5, "new")], days=TWO_DAYS)) == [
        ("1", march_date(9), "new", 5),
        ("1", march_date(11), "old", 3),
        ("2", march_date(9), "c", 4),
    ]


def test_report_is_returned_when_storage_fails(landing, warehouse):
    totals = [{"spend": "20"}]
    landing.add(
        "report_pages",
        *(
            page("meta", totals, level, MONTH)
            for level in ("account", "campaign", "daily")
        ),
    )
    columns = ("spend", "child_count", "stored", "days_synced", "min_date")
    assert values(landing.run(sync.report_write_through), *columns) == [
        (20, 1, True, 30, date(2024, 2, 15))
    ]

    report_only_df = landing.run(
        sync.report_write_through, store=False, warehouse_dir=warehouse.root.path
    )
    assert values(report_only_df, *columns, "error") == [
        (20, 1, False, None, None, None)
    ]

    Path(warehouse.root.path, "metrics_daily").write_text(
        "a file where the table's folder belongs"
    )
    failed_write_df = landing.run(
        sync.report_write_through, warehouse_dir=warehouse.root.path
    )
    assert values(failed_write_df, *columns) == [(20, 1, False, None, None)]
    assert "could not be stored" in values(failed_write_df, "error")[0]
    assert values(warehouse.latest_output("meta_campaign_report"), "entity_level") == [
        "account",
        "campaign",
    ]


@pytest.fixture
def loose_rows(landing):
    rows = [
        (1, march_timestamp(10), "2024-03-01", 1.0),
        (1, march_timestamp(10), "2024-03-02T08:00", 2.0),
        (1, march_timestamp(10), "2024-03-02", 3.0),
        (1, march_timestamp(10), None, 4.0),
        (2, march_timestamp(12), "2024-03-01", 5.0),
        (2, march_timestamp(12), "2024-03-03", float("nan")),
        (3, march_timestamp(9), "2024-03-02", 6.0),
    ]
    columns = ("batch_id", "received_at", "metric_date", "spend")
    account = {"source": " Meta", "account_id": "act_1"}
    records = [
        {"row_id": row_id, **account, **dict(zip(columns, row, strict=True))}
        for row_id, row in enumerate(rows)
    ]
    landing.add("metric_batches", *records, records[0])
    landing.add(
        "metrics_daily",
        stored(march_date(1), 9, "meta", synced_at=march_timestamp(14)),
        stored(march_date(1), 8),
    )
    return landing


def test_batch_upsert_is_all_or_nothing(loose_rows, warehouse):
    for _ in range(2):
        result = loose_rows.run(
            batches.upsert_metrics_daily, warehouse_dir=warehouse.root.path
        )
        assert values(result, "source", "metric_date", "spend", "synced_at") == [
            ("google", march_date(1), 8, march_timestamp(1)),
            ("meta", march_date(1), 1, march_timestamp(10)),
            ("meta", march_date(2), 3, march_timestamp(10)),
        ]
    assert (
        values(warehouse.latest_output("rejected_batches"), "batch_id", "reason")
        == [(2, "bad_measure")] * 2
    )


def test_merge_counts_follow_arrival_order(loose_rows, warehouse):
    def merge():
        counts = values(
            loose_rows.run(
                batches.merge_account_daily, warehouse_dir=warehouse.root.path
            )
        )
        assert values(warehouse.table(ACCOUNT_DAILY).read(), "dataset", "spend") == [
            ("warehouse_google_ads", 8),
            ("warehouse_meta", 1),
            ("warehouse_meta", 3),
        ]
        return counts

    assert merge() == [(1, True, 3, 0, 2), (2, False, 0, 0, 0), (3, True, 1, 1, 0)]
    assert merge() == [(1, True, 3, 0, 2), (2, False, 0, 0, 0), (3, True, 1, 0, 1)]
