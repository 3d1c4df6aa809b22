"""Test cross-platform client reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from spendloom.functions.presets import DateRange
from spendloom.plans import clients, destinations, media, requests, warehouse_reads
from tests.rows import (
    WEEK,
    march_timestamp,
    entry,
    make_event,
    google_row,
    make_linkedin_row,
    march_date,
    page,
    make_request,
    make_response,
    stored,
    values,
)

ALL_ACCOUNTS = {
    "google_ads_customer_id": "1",
    "meta_account_id": "act_1",
    "linkedin_account_id": "1",
}
SITE = {"project": "p", "dataset": "analytics_007"}


def test_top_campaigns_break_ties_by_platform_and_id_and_never_merge_by_name(landing):
    renamed_row = google_row(10, 4, "9") | {
        "campaign": {"id": "9", "name": "later name"}
    }
    campaign_spends = [("10", "7"), ("9", "7"), ("", "99"), ("small", "1")]
    landing.add(
        "sync_registry",
        entry("shop", **ALL_ACCOUNTS),
        entry("idle", meta_account_id="2"),
    )
    landing.add(
        "report_pages",
        page("google", [google_row(9, 50, "superseded")]),
        page("google", [renamed_row, google_row(9, 3, "9"), google_row(9, 2, "two")]),
        *(page(platform, [], "account") for platform in ("meta", "linkedin")),
        page(
            "meta",
            [
                {"campaign_id": campaign_id, "campaign_name": "same", "spend": spend}
                for campaign_id, spend in campaign_spends
            ],
            "campaign",
        ),
        page("linkedin", [make_linkedin_row(8, "Campaign:5")], "campaign"),
    )
    columns = (
        "client_key",
        "position",
        "platform",
        "campaign_id",
        "campaign_name",
        "spend",
    )
    assert values(landing.run(clients.top_campaigns_per_client), *columns) == [
        ("shop", 1, "linkedin", "5", "", 8),
        ("shop", 2, "google", "9", "later name", 7),
        ("shop", 3, "meta", "10", "same", 7),
        ("shop", 4, "meta", "9", "same", 7),
        ("shop", 5, "google", "two", "TWO", 2),
    ]


def test_request_totals_are_filtered_by_campaign_and_date_range(landing):
    adsets = [
        {"adset_id": adset_id, "campaign_id": campaign_id, "spend": "2"}
        for adset_id, campaign_id in ("a7", "b7", "c8")
    ]
    landing.add(
        "report_pages",
        page("meta", adsets, "adset"),
        page("meta", adsets, "adset", WEEK, status="error"),
        page(
            "linkedin",
            [make_linkedin_row(3, "Creative:1"), make_linkedin_row(5, "Creative:2")],
            "creative",
        ),
    )
    landing.add(
        "linkedin_responses",
        make_response("creative", "1", {"campaign": "urn:li:sponsoredCampaign:7"}),
    )
    meta_route = "meta.adsets.performance"
    linkedin_route = "linkedin.creatives.performance"
    cases = [
        (meta_route, {}, ("ok", 3, 6)),
        (
            meta_route,
            {"campaign_id": " 7 ", "date_range": "last-30-days"},
            ("ok", 2, 4),
        ),
        (meta_route, {"campaign_id": "urn:7"}, ("ok", 0, 0)),
        (meta_route, {"date_range": "LAST_7_DAYS"}, ("no_data", None, None)),
        (meta_route, {"date_range": "LENT"}, ("invalid", None, None)),
        (meta_route, {"account_id": "act_"}, ("invalid", None, None)),
        (linkedin_route, {"campaign_id": "urn:li:sponsoredCampaign:7"}, ("ok", 1, 3)),
        (linkedin_route, {"campaign_id": " "}, ("ok", 2, 8)),
    ]
    request_rows = (
        make_request(route, {"account_id": "1"} | payload)
        for route, payload, _ in cases
    )
    landing.add("service_requests", *request_rows, make_request(meta_route, "{broken"))
    result_rows = values(
        landing.run(requests.campaign_filtered_totals),
        "request_id",
        "outcome",
        "child_count",
        "spend",
    )
    assert [row[1:] for row in result_rows] == [expected for _, _, expected in cases]


def test_shared_account_is_backfilled_once_per_destination(landing):
    backfill_range = DateRange(date(2023, 1, 1), date(2023, 1, 2))
    shared_settings = {"google_ads_customer_id": "1", "project": "p"}
    datasets = {"one": "common", "two": "common", "three": "own"}
    landing.add(
        "sync_registry",
        *(
            entry(client_key, **shared_settings, bq_dataset_google=dataset)
            for client_key, dataset in datasets.items()
        ),
    )
    landing.add(
        "report_pages",
        page(
            "google",
            [google_row(9, 4) | {"segments": {"date": "2023-01-02"}}],
            days=backfill_range,
            fetched_at=march_timestamp(2),
        ),
        page("google", [], days=backfill_range, status="error"),
        page("google", [], days=backfill_range, account_id="unregistered"),
    )
    columns = ("dataset", "metric_date", "spend", "synced_at")
    assert values(landing.run(destinations.client_warehouse_backfill), *columns) == [
        (dataset, day, spend, march_timestamp(2))
        for dataset in ("common", "own")
        for day, spend in ((backfill_range.start, 0), (backfill_range.end, 4))
    ]


def test_spend_joins_site_outcomes_on_event_date(landing):
    landing.add(
        "sync_registry", entry("shop", **ALL_ACCOUNTS), entry("no_site", **ALL_ACCOUNTS)
    )
    landing.add("property_registry", entry("shop", **SITE), entry("no_ads", **SITE))
    metric_rows = (
        stored(march_date(1), 3, source, clicks=2)
        for source in ("google", "meta", "ga4")
    )
    landing.add(
        "metrics_daily",
        *metric_rows,
        stored(march_date(2), 5),
        stored(date(2024, 2, 14), 9),
    )
    visit = make_event("session_start", march_timestamp(1))
    late_event = make_event("purchase", march_timestamp(1), table_suffix="20240320")
    ignored_events = visit | {"table_suffix": "intraday_20240301"}, visit | {
        "event_date": "2024-03-01"
    }
    landing.add(
        "web_events",
        visit,
        visit,
        late_event,
        make_event("sign_up", march_timestamp(1)),
        *ignored_events,
    )
    rows = values(landing.run(clients.paid_spend_vs_site_outcomes))
    assert len(rows) == 30 and rows[0] == ("shop", date(2024, 2, 15), 0, 0, 0, 0, None)
    assert rows[15:17] == [
        ("shop", march_date(1), 6, 4, 2, 2, 3),
        ("shop", march_date(2), 5, 0, 0, 0, None),
    ]


def test_coverage_lists_stored_and_registered_accounts_once(landing):
    landing.add(
        "sync_registry",
        entry("one", meta_account_id="act_5"),
        entry("two", meta_account_id="5"),
    )
    landing.add("property_registry", entry("one", **SITE))
    landing.add("metrics_daily", stored(march_date(1), 0), stored(march_date(9), 2))
    assert values(landing.run(warehouse_reads.account_date_coverage)) == [
        ("ga4", "007", None, None, 0),
        ("google", "1", march_date(1), march_date(9), 2),
        ("meta", "5", None, None, 0),
    ]


def test_video_catalog_counts_distinct_ads_and_campaigns_for_registered_accounts(
    landing,
):
    def make_ad(row_id, ad_id, campaign_id, thumbnail_url, account_id="1"):
        creative = {"video_id": "v", "thumbnail_url": thumbnail_url}
        base_fields = {
            "row_id": row_id,
            "account_id": account_id,
            "id": ad_id,
            "status": "ACTIVE",
        }
        return base_fields | {"campaign": {"id": campaign_id}, "creative": creative}

    landing.add("sync_registry", entry("shop", **ALL_ACCOUNTS))
    ads = (
        make_ad(1, "a", "c", "z.jpg"),
        make_ad(2, "a", "", ""),
        make_ad(3, "b", "c", "b.jpg"),
        make_ad(4, "x", "y", "", account_id="2"),
    )
    landing.add("meta_ads", *ads)
    asset = {
        "id": "5",
        "type": "YOUTUBE_VIDEO",
        "youtube_video_asset": {"youtube_video_id": "abcdefghijk"},
    }
    landing.add(
        "google_media",
        {"row_id": 1, "account_id": "1", "resource": "asset", "asset": asset},
    )
    media_urns = {"1": "urn:li:video:A", "2": "urn:li:image:B"}
    creative_list = {
        "elements": [
            {"id": creative_id, "content": {"media": urn}}
            for creative_id, urn in media_urns.items()
        ]
    }
    landing.add(
        "linkedin_responses", make_response("creative_list", None, creative_list)
    )
    columns = ("platform", "video_key", "ads", "campaigns", "thumbnail_url")
    assert values(landing.run(media.client_video_catalog), *columns) == [
        (
            "google",
            "abcdefghijk",
            0,
            0,
            "https://img.youtube.com/vi/abcdefghijk/hqdefault.jpg",
        ),
        ("linkedin", "urn:li:video:A", 1, 0, ""),
        ("meta", "v", 2, 1, "b.jpg"),
    ]


def test_budget_pacing_respects_exact_thresholds_and_month_boundaries(
    landing, warehouse
):
    # Two days of month-to-date data in a 29-day February, against a budget of 290.
    spend_by_client = {
        "at_110": "22",
        "over": "22.000001",
        "at_90": "18",
        "under": "17.999999",
        "exceeded": "290.000001",
    }
    client_keys = [*spend_by_client, "no_data", "withdrawn"]
    landing.add(
        "sync_registry",
        *(entry(client_key, meta_account_id=client_key) for client_key in client_keys),
    )
    month_start = date(2024, 2, 1)
    as_of = date(2024, 2, 10)
    for client_key, spend in spend_by_client.items():
        daily_spend = {
            month_start: Decimal(spend),
            as_of: 0,
            date(2024, 2, 11): 500,
            date(2024, 1, 31): 500,
        }
        landing.add(
            "metrics_daily",
            *(
                stored(day, amount, "meta", client_key)
                for day, amount in daily_spend.items()
            ),
        )
    landing.add(
        "client_budgets",
        *(
            entry(
                f" {client_key.upper()}",
                platform="Meta ",
                month=date(2024, 2, 29),
                amount=290,
            )
            for client_key in client_keys
        ),
        entry("withdrawn", platform="meta", month=month_start, amount=-1),
        entry("over", platform="meta", month=march_date(1), amount=9999),
        entry("no_data", platform="google", month=month_start, amount=0),
        entry("stranger", platform="meta", month=month_start, amount=5),
    )
    result_df = landing.run(
        clients.budget_pacing, as_of=as_of, warehouse_dir=warehouse.root.path
    )
    assert values(
        result_df,
        "client_key",
        "platform",
        "days_stored",
        "projected_spend",
        "remaining",
        "status",
    ) == [
        ("at_110", "meta", 2, 319, 268, "on_track"),
        ("at_90", "meta", 2, 261, 272, "on_track"),
        ("exceeded", "meta", 2, pytest.approx(4205), -0.000001, "exceeded"),
        ("no_data", "google", 0, None, 0, "no_data"),
        ("no_data", "meta", 0, None, 290, "no_data"),
        ("over", "meta", 2, pytest.approx(319), 267.999999, "over"),
        ("under", "meta", 2, pytest.approx(261), 272.000001, "under"),
        ("withdrawn", "meta", 0, None, None, "no_budget"),
    ]
    assert values(warehouse.latest_output("unmatched_budgets"), "client_key") == [
        "stranger"
    ]


def test_tracking_audit_classifies_campaigns(landing):
    def make_visit(campaign_id, timestamp=march_timestamp(9), source=" Google"):
        return make_event(
            "session_start",
            timestamp,
            traffic_source={"source": source, "campaign_id": campaign_id},
        )

    landing.add(
        "sync_registry", entry("shop", **ALL_ACCOUNTS), entry("no_site", **ALL_ACCOUNTS)
    )
    landing.add("property_registry", entry("shop", **SITE), entry("no_ads", **SITE))
    clicks = {"seen": 5, "lost": 3, "idle": 0}
    landing.add(
        "report_pages",
        page(
            "google",
            [
                google_row(9, 1, campaign_id, clicks=count)
                for campaign_id, count in clicks.items()
            ],
        ),
    )
    included_visits = (
        make_visit("seen"),
        make_visit("seen"),
        make_visit(" seen ", march_timestamp(15, 23, 59)),
        make_visit(None),
        make_visit("typo"),
    )
    landing.add(
        "web_events",
        *included_visits,
        make_visit("lost", march_timestamp(16)),
        make_visit("lost", source="newsletter"),
    )
    columns = ("client_key", "campaign_id", "clicks", "visits", "finding")
    assert values(landing.run(clients.campaign_tracking_audit), *columns) == [
        ("shop", "", None, 1, "untagged"),
        ("shop", "idle", 0, 0, "ok"),
        ("shop", "lost", 3, 0, "no_visits"),
        ("shop", "seen", 5, 2, "ok"),
        ("shop", "typo", None, 1, "unreported"),
    ]
