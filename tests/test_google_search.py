"""Test user-defined Google Ads searches against hand-computed results."""

import pytest

from spendloom.operators.google_search import extract_pushdown_range
from spendloom.plans import google
from tests.rows import MONTH, WEEK, google_row, march_date, page, values


@pytest.fixture
def landed(landing):
    def with_status(row, status):
        return row | {
            "campaign": row["campaign"] | {"status": status, "labels": ["a", 1]}
        }

    accounts = [
        {"listing": "accessible", "id": f"customers/{customer_id}"}
        for customer_id in "1234"
    ]
    accounts.append(
        {"listing": "customer", "id": "1", "currency": "VND", "time_zone": "UTC"}
    )
    landing.add(
        "ad_accounts",
        *({"row_id": n, "platform": "google"} | row for n, row in enumerate(accounts)),
    )
    rows = [
        with_status(google_row(9, 1, "a", ctr=0.5), "PAUSED"),
        with_status(google_row(10, 3, "b"), "ENABLED"),
    ]
    landing.add(
        "report_pages",
        page("google", [*rows, google_row(11, 2, "c")]),
        page("google", rows, account_id="2", status="error", error="quota"),
        page("google", [], account_id="3"),
        page(
            "google",
            [{"customer": {"time_zone": "Asia/Saigon"}, "metrics": {"clicks": 30}}],
            "account",
            MONTH,
        ),
        page("google", [{"metrics": {"clicks": 7}}], "account", WEEK),
    )
    return landing


@pytest.mark.parametrize(
    ("condition", "clicks"),
    [
        ("segments.date DURING LAST_30_DAYS", [30]),
        (
            "segments.date BETWEEN '2024-03-09' AND '2024-03-15' OR metrics.clicks > 99",
            [7],
        ),
    ],
)
def test_date_filter_selects_account_summary_for_matching_range(
    landed, condition, clicks
):
    query = f"SELECT metrics.clicks FROM customer WHERE {condition}"
    assert values(landed.run(google.google_adhoc_search, query=query)) == clicks


def test_adhoc_search_queries_any_landed_field_and_reports_status_per_account(
    landed, warehouse
):
    query = """SELECT campaign.status, metrics.ctr, customer.currency_code, campaign.absent.too FROM campaign
        WHERE campaign.status IS NOT NULL AND segments.date DURING LAST_7_DAYS"""
    result = landed.run(
        google.google_adhoc_search, query=query, warehouse_dir=warehouse.root.path
    )
    assert values(result) == [
        ("ENABLED", None, "VND", None),
        ("PAUSED", 0.5, "VND", None),
    ]
    assert values(
        warehouse.latest_output("google_search_status"), "account_id", "status", "error"
    ) == [
        ("1", "ok", None),
        ("2", "error", "quota"),
        ("3", "ok", None),
        ("4", "error", "No pull has landed for this date range"),
    ]


def test_date_range_pushdown_applies_only_to_simple_queries():
    query = "SELECT a FROM campaign WHERE b != 1 AND segments.date DURING LAST_7_DAYS ORDER BY a"
    assert extract_pushdown_range(query, march_date(15)) == WEEK
    for complex_query in (
        query.replace("AND", "OR"),
        query.replace("AND", "AND NOT"),
        f"SELECT 1 FROM campaign UNION {query}",
    ):
        assert extract_pushdown_range(complex_query, march_date(15)) is None


def test_field_search_filters_sorts_and_reports_every_account(landed, warehouse):
    result = landed.run(
        google.google_field_search,
        resource="campaign",
        fields=["campaign.id", "campaign.labels"],
        where="metrics.cost_micros > 1000000",
        order_by=["0 - metrics.cost_micros"],
        warehouse_dir=warehouse.root.path,
    )
    assert values(
        result, "account_id", "row_no", "field", "value", "status", "row_count"
    ) == [
        ("1", 1, "campaign.id", "b", "ok", 2),
        ("1", 1, "campaign.labels", '["a",1]', "ok", 2),
        ("1", 2, "campaign.id", "c", "ok", 2),
        ("1", 2, "campaign.labels", None, "ok", 2),
        ("2", 0, "", None, "error", 0),
        ("3", 0, "", None, "ok", 0),
        ("4", 0, "", None, "error", 0),
    ]
    assert values(warehouse.latest_output("google_search_tallies")) == [
        ("campaign", 4, 2, 2)
    ]


def test_account_directory_fills_only_missing_fields(landed):
    result = landed.run(
        google.google_field_search, resource="customer", customer_ids=["1", " 1"]
    )
    assert values(result, "field", "value") == [
        ("customer.currency_code", "VND"),
        ("customer.descriptive_name", None),
        ("customer.time_zone", "Asia/Saigon"),
        ("metrics.cost_micros", None),
    ]
    with pytest.raises(ValueError, match="not names of fields"):
        landed.run(google.google_field_search, fields=["a[0]"])
