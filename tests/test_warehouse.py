"""Integration tests for jobs that run sequentially against a shared warehouse."""

from datetime import date
from pathlib import Path

from spendloom.plans import (
    clients,
    destinations,
    requests,
    sync,
    trends,
    warehouse_reads,
    web,
)
from spendloom.storage.warehouse import CAMPAIGN_DAILY, METRICS_DAILY, Warehouse
from tests.compare import assert_tables_equal
from tests.rows import (
    march_timestamp,
    entry,
    make_event,
    google_row,
    march_date,
    page,
    make_request,
    stored,
    values,
)


def test_reports_reflect_synced_data(landing, warehouse):
    landing.add("sync_registry", entry("acme", google_ads_customer_id="1"))
    landing.add(
        "metrics_daily",
        stored(date(2024, 2, 14), 100),
        stored(date(2024, 2, 15), 1),
        stored(march_date(9), 5),
    )
    landing.add("report_pages", page("google", [google_row(9, 8)]))

    def run_job(job):
        return landing.run(job, warehouse_dir=warehouse.root.path)

    def get_google_drift():
        return values(
            run_job(sync.warehouse_drift).where("source = 'google'"),
            "new_days",
            "changed_days",
            "spend_change",
        )

    assert values(run_job(clients.client_channel_dashboard), "spend") == [6, 6]
    assert get_google_drift() == [(6, 1, 3)]
    run_job(sync.google_warehouse_sync)
    assert get_google_drift() == [(0, 0, 0)]
    assert values(run_job(clients.client_channel_dashboard), "spend") == [9, 9]
    assert values(
        run_job(trends.monthly_source_rollup).where("entity_level = 'total'"), "spend"
    ) == [8, 101]
    assert values(run_job(warehouse_reads.warehouse_source_status), "google_rows") == [
        9
    ]


def test_unified_sync_matches_per_source_syncs(spark, samples, warehouse, tmp_path):
    data_dir = str(samples / "sf0.001")
    per_source_warehouse = Warehouse(spark, str(tmp_path / "separate"))
    sync.unified_warehouse_sync(spark, data_dir, warehouse_dir=warehouse.root.path)
    for source in ("google", "meta", "linkedin", "ga4"):
        sync_source = getattr(sync, f"{source}_warehouse_sync")
        sync_source(
            spark,
            data_dir,
            preset="LAST_30_DAYS",
            warehouse_dir=per_source_warehouse.root.path,
        )
    assert_tables_equal(
        warehouse.table(METRICS_DAILY).read(),
        per_source_warehouse.table(METRICS_DAILY).read(),
    )


def test_requests_are_served_only_from_persisted_snapshots(landing, warehouse):
    landing.add(
        "service_requests",
        make_request(
            "meta.performance",
            {"account_id": "1"},
            requested_at=march_timestamp(15, 19, 30),
        ),
    )
    landing.run(requests.upsert_snapshots, warehouse_dir=warehouse.root.path)
    landing.add(
        "service_requests",
        make_request(
            "meta.performance",
            {"account_id": "2"},
            requested_at=march_timestamp(15, 19, 45),
        ),
    )
    assert values(
        landing.run(requests.fresh_snapshots, warehouse_dir=warehouse.root.path),
        "state",
    ) == [
        "fresh",
        "missing",
    ]


def test_ensure_layout_creates_destination_directories_and_is_idempotent(
    landing, warehouse
):
    project, dataset = "../a:b", "x=1/%"
    landing.add(
        "sync_registry",
        entry(
            "acme",
            project=project,
            bq_dataset_google=dataset,
            google_ads_customer_id="1",
        ),
    )

    def list_partition_dirs():
        return set(Path(warehouse.root.path).glob("*/project=*/dataset=*"))

    assert (
        landing.run(
            destinations.ensure_warehouse_layout, warehouse_dir=warehouse.root.path
        ).count()
        == 6
    )
    created_dirs = list_partition_dirs()
    assert len(created_dirs) == 6
    assert warehouse.destination_table(project, dataset, CAMPAIGN_DAILY).count() == 0

    landing.add("report_pages", page("google", [google_row(9, 8)]))
    landing.run(destinations.sync_all_clients, warehouse_dir=warehouse.root.path)
    assert (
        landing.run(
            destinations.ensure_warehouse_layout, warehouse_dir=warehouse.root.path
        ).count()
        == 6
    )
    assert list_partition_dirs() == created_dirs
    assert values(warehouse.destination_table(project, dataset), "spend") == [0] * 6 + [
        8
    ]


def test_incremental_load_preserves_earlier_shards(landing, warehouse):
    landing.add(
        "web_events",
        make_event("page_view", march_timestamp(1)),
        make_event("page_view", march_timestamp(9)),
    )
    landing.run(web.load_event_shards, warehouse_dir=warehouse.root.path)
    landing.add(
        "web_events",
        make_event("scroll", march_timestamp(1)),
        make_event("scroll", march_timestamp(9)),
    )
    audit_df = landing.run(
        web.load_event_shards, since=march_date(2), warehouse_dir=warehouse.root.path
    )
    assert values(audit_df, "shard_date", "row_count") == [
        (march_date(1), 1),
        (march_date(9), 2),
    ]
