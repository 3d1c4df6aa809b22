"""Tests for logged requests, snapshots, warehouse reads and ad hoc SQL. The malformed JSON is synthetic."""

import hashlib

import pytest
from pyspark.errors import ParseException

from spendloom.plans import adhoc, google, registries, requests, sync, warehouse_reads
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


def test_equivalent_json_has_same_fingerprint(landing):
    payloads = [
        '{"b": 1, "a": "\\u00e9"}',
        '{"a":"x","a":"é","b":1}',
        "[1]",
        '{"a"',
        None,
    ]
    landing.add(
        "service_requests", *(make_request("r", payload) for payload in payloads)
    )
    expected_key = hashlib.sha256('r:{"a":"é","b":1}'.encode()).hexdigest()
    assert (
        values(landing.run(requests.request_fingerprints), "request_key")
        == [None] * 3 + [expected_key] * 2
    )


def test_snapshot_is_stale_at_exact_expiry_time(landing, warehouse):
    landing.add(
        "service_requests",
        make_request(
            "default", {}, requested_at=march_timestamp(15, 19), response_json="a"
        ),
        make_request(
            "longer",
            {},
            requested_at=march_timestamp(15, 19),
            response_json="b",
            ttl_seconds=3601,
        ),
        make_request(
            "longer", {}, requested_at=march_timestamp(15, 19.5), status="error"
        ),
        *(make_request("failing", {}, status="error") for _ in range(2)),
    )
    result = landing.run(requests.fresh_snapshots, warehouse_dir=warehouse.root.path)
    assert values(result.select("route", "state", "response_json").distinct()) == [
        ("default", "stale", None),
        ("failing", "missing", None),
        ("longer", "fresh", "b"),
    ]
    assert values(warehouse.latest_output("requests_to_fetch"), "route") == [
        "default",
        "failing",
    ]


def test_snapshot_upsert_keeps_latest_response_even_if_it_expires_sooner(
    landing, warehouse
):
    def upsert_and_get_expiry_times(request):
        landing.add("service_requests", request)
        return values(
            landing.run(requests.upsert_snapshots, warehouse_dir=warehouse.root.path),
            "expires_at",
        )

    assert upsert_and_get_expiry_times(
        make_request("r", {}, requested_at=march_timestamp(1), ttl_seconds=5 * 86_400)
    ) == [march_timestamp(6)]
    assert upsert_and_get_expiry_times(
        make_request("r", {}, requested_at=march_timestamp(3), ttl_seconds=-5)
    ) == [march_timestamp(3)]
    assert upsert_and_get_expiry_times(
        make_request("r", {}, requested_at=march_timestamp(2))
    ) == [march_timestamp(3)]


def test_unknown_presets_fall_back_unless_strict(landing):
    landing.add(
        "service_requests",
        *(make_request("r", {"date_range": preset}) for preset in (None, "soon")),
        make_request("r", {}),
    )
    assert values(landing.run(requests.resolve_date_presets), "known", "preset") == [
        (False, "LAST_30_DAYS"),
        (True, "LAST_30_DAYS"),
    ]
    with pytest.raises(ValueError, match="SOON"):
        landing.run(requests.resolve_date_presets, strict=True)


def test_empty_property_registry_returns_only_default_target(landing):
    landing.add("property_registry", entry("incomplete", project="p", dataset="''"))
    landing.add(
        "service_requests",
        make_request("ga4.sync", {"client_key": "default"}),
        make_request("ga4.sync", {"account_id": "9"}),
    )
    assert values(
        landing.run(registries.event_property_targets), "client_key", "entry_no"
    ) == [("default", None)]
    assert values(
        landing.run(registries.resolve_event_targets), "resolved_by", "account_id"
    ) == [
        ("default", "814142135"),
        ("unknown_client", None),
    ]


def test_multi_account_search_writes_rows_once_per_account(landing, warehouse):
    landing.add(
        "service_requests",
        make_request("google_ads.search_many", {"customer_ids": ["1", "2", "-1"]}),
    )
    landing.add(
        "report_pages",
        *(page("google", [google_row(9, 4)], account_id=account) for account in "13"),
    )
    result = landing.run(
        google.google_multi_account_search, warehouse_dir=warehouse.root.path
    )
    assert values(result, "position", "status", "row_count", "success_count") == [
        (1, "ok", 1, 2),
        (2, "error", 0, 2),
        (3, "ok", 1, 2),
    ]
    assert values(
        warehouse.latest_output("google_search_rows"), "account_id", "spend"
    ) == [("1", 4)]


@pytest.fixture
def small_warehouse(landing):
    keys = [
        (day, source, account)
        for day in (1, 3)
        for source in ("google", "linkedin")
        for account in ("10", "9")
    ]
    landing.add(
        "metrics_daily",
        *(
            stored(march_date(day), spend, *account_key)
            for spend, (day, *account_key) in enumerate(keys)
        ),
    )
    return landing


@pytest.mark.parametrize(
    ("filters", "spends"),
    [
        ({"limit": 5}, [0, 1, 2, 3, 4]),
        ({"limit": -3}, [0]),
        ({"source": "anything", "limit": 3}, [2, 3, 6]),
        ({"account_id": "urn:li:x:9 ", "limit": 3}, [1, 3, 5]),
    ],
)
def test_logged_and_direct_reads_return_same_page(small_warehouse, filters, spends):
    full_date_range = {"from_date": "0001-01-01", "to_date": " 9999-12-31T00:00"}
    small_warehouse.add(
        "service_requests", make_request("warehouse.metrics", full_date_range | filters)
    )
    logged_df = small_warehouse.run(warehouse_reads.warehouse_metrics_reads)
    assert values(logged_df, "position", "spend") == list(enumerate(spends, start=1))
    direct_df = small_warehouse.run(warehouse_reads.warehouse_metrics_page, **filters)
    assert [row.spend for row in direct_df.collect()] == spends


def test_reads_with_invalid_dates_are_rejected(small_warehouse, warehouse):
    invalid_ranges = [
        ("2024-03-03", "2024-03-01"),
        ("2024-02-30", "2024-03-01"),
        ("2024-03-01", None),
    ]
    read_requests = (
        make_request("warehouse.metrics", {"from_date": start, "to_date": end})
        for start, end in invalid_ranges
    )
    small_warehouse.add("service_requests", *read_requests)
    assert (
        small_warehouse.run(
            warehouse_reads.warehouse_metrics_reads, warehouse_dir=warehouse.root.path
        ).count()
        == 0
    )
    assert values(warehouse.latest_output("rejected_reads"), "rejection") == [
        "from_date is after to_date",
        "from_date is missing or not a date",
        "to_date is missing or not a date",
    ]
    with pytest.raises(ValueError, match="reversed"):
        small_warehouse.run(
            warehouse_reads.warehouse_metrics_page,
            from_date=march_date(3),
            to_date=march_date(1),
        )


def test_date_gaps_are_filled_only_within_range(landing):
    landing.add("metrics_daily", stored(march_date(2), 0), stored(march_date(9), 4))
    filled_df = landing.run(
        warehouse_reads.fill_date_gaps, from_date=march_date(1), to_date=march_date(3)
    )
    assert values(filled_df, "metric_date", "spend", "filled") == [
        (march_date(day), 0, day != 2) for day in (1, 2, 3)
    ]
    assert (
        landing.run(
            warehouse_reads.fill_date_gaps,
            from_date=march_date(3),
            to_date=march_date(1),
        ).count()
        == 0
    )


def test_adhoc_sql_applies_parameters_and_row_limit(spark, landing):
    landing.add(
        "web_events",
        *(make_event(name, march_timestamp(1)) for name in ("{a}", "b", "c", "d")),
    )
    sql = "SELECT event_name FROM web_events WHERE event_name NOT IN (:skip, '{b}') ORDER BY 1 DESC -- comment"
    result = landing.run(adhoc.adhoc_sql, sql=sql, parameters={"skip": "d"}, max_rows=2)
    assert [row.event_name for row in result.collect()] == ["{a}", "c"]
    assert not spark.catalog.tableExists("web_events")


def test_adhoc_sql_reads_persisted_warehouse_tables(landing, warehouse):
    landing.add("report_pages", page("google", [google_row(9, 4)]))
    landing.run(sync.google_warehouse_sync, warehouse_dir=warehouse.root.path)
    sql = "SELECT sum(spend) AS spend, (SELECT count(*) FROM metrics_account_daily) AS delivered FROM metrics_daily;"
    assert values(
        landing.run(adhoc.adhoc_sql, sql=sql, warehouse_dir=warehouse.root.path)
    ) == [(4, 0)]


def test_adhoc_sql_allows_arbitrary_column_names(small_warehouse):
    sql = "SELECT sum(spend) * 1.5, max(spend) AS `a.b`, min(spend) AS same, max(spend) AS same FROM metrics_daily"
    assert tuple(small_warehouse.run(adhoc.adhoc_sql, sql=sql).first()) == (
        42.0,
        7.0,
        0.0,
        7.0,
    )


@pytest.mark.parametrize("max_rows", [0, 50_001])
def test_adhoc_sql_rejects_out_of_range_row_limit(landing, max_rows):
    with pytest.raises(ValueError, match="max_rows"):
        landing.run(adhoc.adhoc_sql, max_rows=max_rows)


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE web_events", "INSERT INTO web_events SELECT * FROM web_events"],
)
def test_adhoc_sql_rejects_non_query_statements(landing, statement):
    with pytest.raises(ParseException):
        landing.run(adhoc.adhoc_sql, sql=statement)
