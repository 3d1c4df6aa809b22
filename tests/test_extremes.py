"""Very large amounts, documents and names are preserved or fail only their own account. All payloads are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

from spendloom import clock
from spendloom.plans import (
    destinations,
    google,
    ingest,
    media,
    requests,
    warehouse_reads,
)
from spendloom.storage.warehouse import ACCOUNT_DAILY
from tests.rows import (
    NOW,
    entry,
    google_row,
    march_date,
    meta_row,
    page,
    make_request,
    make_response,
    stored,
    values,
)


def test_large_amounts_and_sums_are_stored_without_precision_loss(landing, warehouse):
    large = "1000000000000.000001"
    larger = "1000000000000000"
    google_metrics = [
        {"cost_micros": int(Decimal(n) * 10**6), "conversions_value": n}
        for n in (large, larger)
    ]
    purchases = [
        {"action_type": "purchase", "value": amount} for amount in (large, larger)
    ]
    base_row = {"dateRange": {"year": 2024, "month": 3, "day": 9}}
    landing.add(
        "sync_registry",
        entry(
            "big",
            google_ads_customer_id="1",
            meta_account_id="1",
            linkedin_account_id="1",
        ),
    )
    landing.add(
        "report_pages",
        page("google", [google_row(9, 0, **metrics) for metrics in google_metrics]),
        page("google", [{"metrics": metrics} for metrics in google_metrics], "account"),
        page("meta", [meta_row(9, "1001000000000000.000001", action_values=purchases)]),
        page(
            "linkedin",
            [
                base_row | {"costInUsd": amount, "conversionValue": amount}
                for amount in (large, larger)
            ],
        ),
    )
    landing.run(destinations.sync_all_clients, warehouse_dir=warehouse.root.path)
    daily_df = warehouse.table(ACCOUNT_DAILY).read().where("metric_date = '2024-03-09'")
    assert (
        values(daily_df, "spend", "conversion_value")
        == [(Decimal("1001000000000000.000001"),) * 2] * 3
    )
    summary_df = landing.run(google.google_summary_all, customer_ids=["1"])
    assert values(summary_df, "spend", "cost_micros") == [(1.001e15, None)] * 2


def test_sync_failures_are_isolated_per_client(landing, warehouse):
    landing.add(
        "sync_registry",
        entry("fine", google_ads_customer_id="1"),
        entry("long_name", google_ads_customer_id="1", bq_dataset_google="d" * 300),
        entry("long_once_escaped", google_ads_customer_id="1", project="/" * 90),
        entry("overflow", google_ads_customer_id="2"),
    )
    overflow_rows = [google_row(9, 1, clicks=9 * 10**18)] * 2
    landing.add(
        "report_pages",
        page("google", [google_row(9, 1)]),
        page("google", overflow_rows, account_id="2"),
    )
    result = landing.run(
        destinations.sync_all_clients, warehouse_dir=warehouse.root.path
    ).where("platform = 'google'")
    invalid_name_error = "The project or dataset cannot be used as the name of a table"
    assert values(result, "client_key", "outcome", "days_synced", "error") == [
        ("fine", "synced", 7, None),
        ("long_name", "failed", 0, invalid_name_error),
        ("long_once_escaped", "failed", 0, invalid_name_error),
        ("overflow", "failed", 0, "A day's total is too large to store"),
    ]
    assert values(warehouse.table(ACCOUNT_DAILY).read(), "account_id") == ["1"] * 7


def test_accepts_large_and_deeply_nested_json_and_rejects_malformed_json(landing):
    def make_nested_json(depth: int, innermost: str, closing: str = "]}") -> str:
        return '{"a]": [1, ' * depth + innermost + closing + ", 2]}" * (depth - 1)

    cases = {
        f"[{make_nested_json(2000, '3')}, {{}}]": "good",
        f"[{make_nested_json(2000, '3', closing='}]')}]": "malformed",
        f"[{make_nested_json(2000, '3 [4]')}]": "malformed",
        f"[{make_nested_json(2000, '3')[:-900]}": "malformed",
        json.dumps([{"note": "x" * 21_000_000}]): "good",
        '[{"note": ' + "1" * 5000 + "}]": "good",
        '[],"end of document"] junk': "malformed",
        "[] []": "malformed",
        "[{'single': 1}]": "malformed",
        '[{"a": NaN}]': "malformed",
    }
    landing.add("report_pages", *(page("google", [], body=body) for body in cases))
    verdicts = values(landing.run(ingest.validate_pulls), "pull_id", "verdict")
    assert [verdict for _, verdict in verdicts] == list(cases.values())
    depths = [127, 128, 129, 20_000, 600]
    post = ", ".join(
        f'"{depth}": ' + make_nested_json(depth, f'"urn:li:video:{depth}"')
        for depth in depths
    )
    landing.add(
        "linkedin_responses", make_response("post", "p", None) | {"body": f"{{{post}}}"}
    )
    assert values(landing.run(media.linkedin_media_urns), "urn") == [
        f"urn:li:video:{depth}" for depth in depths
    ]


def test_fingerprints_preserve_arbitrary_precision_integers(landing):
    big_int = int("1" * 45)
    payloads = [
        {"b": -big_int, "a": f'"{big_int}', "c": [big_int + 1, 7]},
        {"a": big_int},
        {"a": big_int + 1},
        {"a": str(big_int)},
    ]
    landing.add(
        "service_requests",
        *(make_request("r", p) for p in payloads),
        make_request("r", f"{{{big_int}: 1}}"),
    )
    actual = values(
        landing.run(requests.request_fingerprints), "request_id", "canonical_json"
    )
    expected = [json.dumps(p, sort_keys=True, separators=(",", ":")) for p in payloads]
    assert [text for _, text in actual] == [*expected, None]


def test_job_defaults_to_current_date(landing):
    landing.add(
        "metrics_daily", stored(datetime.now(UTC).date(), 1), stored(march_date(15), 2)
    )
    assert values(landing.run(warehouse_reads.warehouse_metrics_page), "spend") == [2]
    clock.freeze_time(None)
    try:
        assert values(landing.run(warehouse_reads.warehouse_metrics_page), "spend") == [
            1
        ]
    finally:
        clock.freeze_time(NOW)
