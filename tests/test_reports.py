"""Tests for hierarchy reports, summaries and directories against hand-calculated results."""

import pytest

from spendloom.plans import google, linkedin, meta
from tests.rows import (
    HALF_YEAR,
    QUARTER,
    WEEK,
    google_row,
    make_linkedin_row,
    march_date,
    page,
    make_response,
    values,
)


def listed(platform, listing, *rows):
    return [{"platform": platform, "listing": listing, **row} for row in rows]


def with_row_ids(*rows):
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def test_google_summary_totals_successful_accounts_and_recomputes_ctr(
    landing, warehouse
):
    landing.add(
        "ad_accounts",
        *with_row_ids(
            *listed("google", "accessible", *({"id": f"customers/{n}"} for n in "123"))
        ),
    )
    landing.add(
        "report_pages",
        page(
            "google",
            [{"metrics": {"clicks": 1, "impressions": "10"}}],
            "account",
            account_id="1",
        ),
        page(
            "google",
            [{"metrics": {"clicks": 1, "impressions": "90"}}],
            "account",
            account_id="2",
        ),
        page("google", [], "account", account_id="3", status="error", error="denied"),
    )
    columns = ("account_id", "ctr", "success_count", "failure_count")
    result = landing.run(google.google_summary_all, warehouse_dir=warehouse.root.path)
    assert values(result, *columns) == [
        ("", 0.02, 2, 1),
        ("1", 0.1, 1, 0),
        ("2", 1 / 90, 1, 0),
        ("3", None, 0, 1),
    ]
    assert values(warehouse.latest_output("failed_google_accounts")) == [
        ("3", "denied")
    ]
    filtered_df = landing.run(google.google_summary_all, customer_ids=["-1-", "1"])
    assert values(filtered_df, *columns) == [("", 0.1, 1, 0), ("1", 0.1, 1, 0)]
    with pytest.raises(ValueError, match="LAST_90_DAYS"):
        landing.run(google.google_summary_all, preset="LAST_90_DAYS")


def test_google_search_applies_query_fields_filter_and_order(landing):
    landing.add(
        "report_pages",
        page("google", [google_row(9, 50, "superseded")]),
        page(
            "google",
            [
                google_row(9, 1, "a"),
                google_row(10, 3, "b"),
                google_row(11, 2, "c"),
                google_row(12, 9, "d"),
            ],
        ),
        page("google", [google_row(9, 8, "other")], account_id="2"),
    )
    landing.add(
        "google_media",
        {"row_id": 1, "account_id": "1", "resource": "asset", "asset": {"id": "5"}},
    )
    query = 'SELECT campaign.id FROM campaign WHERE campaign.name != "D" ORDER BY metrics.cost_micros DESC LIMIT 2'
    campaigns_df = landing.run(
        google.google_adhoc_search, query=query, customer_ids=[" 1"]
    )
    assert [row.id for row in campaigns_df.collect()] == ["b", "c"]
    assets_df = landing.run(
        google.google_adhoc_search,
        query="SELECT customer.id AS customer, asset.id FROM asset",
    )
    assert values(assets_df) == [("1", "5")]
    with pytest.raises(ValueError, match="must select from one of"):
        landing.run(
            google.google_adhoc_search, query="SELECT keyword.text FROM keyword"
        )


def test_google_search_supports_date_presets(landing):
    landing.add(
        "report_pages",
        page("google", [google_row(day, 1, f"day {day}") for day in (9, 10, 15)]),
    )
    query = "SELECT campaign.id FROM campaign WHERE segments.date DURING {}"
    result = landing.run(
        google.google_adhoc_search,
        query=query.format("LAST_7_DAYS"),
        as_of=march_date(16),
    )
    assert values(result) == ["day 10", "day 15"]
    with pytest.raises(ValueError, match="Unknown date preset"):
        landing.run(google.google_adhoc_search, query=query.format("LENT"))


def test_meta_report_uses_account_totals_and_breaks_ties_by_arrival_order(
    landing, warehouse
):
    campaigns = [
        {"campaign_id": name, "spend": spend}
        for name, spend in [("z", "1"), ("b", "2"), ("a", "1"), ("b", "3")]
    ]
    landing.add(
        "report_pages",
        page("meta", [{"spend": "20"}, {"spend": "99"}], "account"),
        page("meta", campaigns, "campaign"),
        page("meta", [], "campaign", status="error"),
        page("meta", campaigns, "campaign", account_id="no_totals"),
        page("meta", [], account_id="only_daily"),
    )
    result = landing.run(meta.meta_campaign_report, warehouse_dir=warehouse.root.path)
    assert values(result, "position", "id", "spend", "child_count") == [
        (0, "1", 20, 4),
        (1, "b", 3, None),
        (2, "b", 2, None),
        (3, "z", 1, None),
        (4, "a", 1, None),
    ]
    excluded_df = warehouse.latest_output("meta_campaign_report_left_out")
    assert values(excluded_df, "account_id", "good_resources") == [
        ("no_totals", ["campaign"]),
        ("only_daily", []),
    ]


def test_campaign_filter_applies_before_adset_aggregation(landing):
    adsets = [
        {"adset_id": str(n), "campaign_id": campaign, "spend": "2"}
        for n, campaign in enumerate("778")
    ]
    landing.add(
        "report_pages",
        *(page("meta", adsets, "adset", WEEK, account_id=account) for account in "12"),
    )
    result = landing.run(
        meta.meta_adset_report,
        account_id="act_2",
        campaign_id=" 7 ",
        preset="LAST_7_DAYS",
    )
    assert values(result, "account_id", "position", "spend", "child_count") == [
        ("2", 0, 4, 2),
        ("2", 1, 2, None),
        ("2", 2, 2, None),
    ]


def test_client_listing_takes_precedence_over_owned_listing(landing):
    owned = listed(
        "meta",
        "owned",
        {"id": "act_7", "name": "Owned"},
        {"account_id": "8", "business_name": "same"},
    )
    landing.add(
        "ad_accounts",
        *with_row_ids(
            *listed("meta", "client", {"id": "7", "name": "SAME"}, {"id": ""}), *owned
        ),
    )
    assert values(
        landing.run(meta.meta_account_directory),
        "position",
        "account_id",
        "name",
        "ownership",
    ) == [
        (1, "7", "SAME", "client"),
        (2, "8", "same", "owned"),
    ]


def test_linkedin_row_is_fully_attributed_to_each_referenced_campaign(landing):
    shared_row = make_linkedin_row(
        10, "Campaign:9", "Campaign:10", "Campaign:", "Creative:4", conversions=2
    )
    landing.add(
        "report_pages",
        page("linkedin", [], "account"),
        page("linkedin", [shared_row], "campaign", conversions_supported=False),
    )
    landing.add(
        "linkedin_responses",
        make_response(
            "campaign",
            "9",
            {
                "name": "Nine",
                "campaignGroup": "urn:li:group:",
                "campaignGroupUrn": "urn:li:group:50",
            },
        ),
        make_response("group_batch", None, {"results": {"50": {"name": "Fifty"}}}),
        make_response("campaign", "10", {"name": "Another account's"}, account_id="2"),
    )
    columns = ("position", "id", "name", "campaign_group_name", "spend", "conversions")
    assert values(landing.run(linkedin.linkedin_campaign_report), *columns) == [
        (0, "1", "", "", 0, 0),
        (1, "10", "", "", 10, 2),
        (2, "9", "Nine", "Fifty", 10, 2),
    ]


def test_campaigns_are_rolled_up_when_no_group_is_reported(landing):
    campaigns = [
        make_linkedin_row(spend, f"Campaign:{campaign_id}")
        for campaign_id, spend in [(1, 3), (2, 4), (3, 5)]
    ]
    landing.add(
        "report_pages",
        page("linkedin", [make_linkedin_row(20)], "account"),
        page("linkedin", [make_linkedin_row(6)], "campaign_group"),
        page("linkedin", campaigns, "campaign"),
        *(
            page("linkedin", [], level, account_id="2")
            for level in ("account", "campaign_group")
        ),
    )
    landing.add(
        "linkedin_responses",
        *(
            make_response("campaign", key, {"campaignGroup": "urn:li:group:50"})
            for key in "12"
        ),
    )
    assert values(
        landing.run(linkedin.linkedin_group_report),
        "position",
        "id",
        "spend",
        "child_count",
    ) == [
        (0, "1", 20, 2),
        (1, "3", 5, None),
        (2, "50", 7, None),
    ]


def test_creatives_can_be_filtered_by_campaign_urn(landing):
    landing.add(
        "report_pages",
        page(
            "linkedin",
            [make_linkedin_row(n, f"Creative:{n}") for n in (1, 2)],
            "creative",
        ),
    )
    landing.add(
        "linkedin_responses",
        make_response(
            "creative", "2", {"campaign": "urn:li:x:7", "intendedStatus": "PAUSED"}
        ),
    )
    result = landing.run(
        linkedin.linkedin_creative_report, campaign_id="urn:li:sponsoredCampaign:7"
    )
    assert values(result, "position", "id", "name", "spend") == [
        (0, "1", "", 2),
        (1, "2", "PAUSED", 2),
    ]


def test_group_directory_uses_first_non_empty_source_per_account(landing):
    def make_search_response(account, scope, *groups, **overrides):
        return make_response(
            "group_search",
            scope,
            {"elements": list(groups)},
            account_id=account,
            **overrides,
        )

    def make_group_page(account, date_range, group_id):
        return page(
            "linkedin",
            [make_linkedin_row(1, f"CampaignGroup:{group_id}")],
            "campaign_group",
            date_range,
            account_id=account,
        )

    landing.add(
        "report_pages",
        make_group_page("reported", HALF_YEAR, 1),
        make_group_page("reported", QUARTER, 2),
        page("linkedin", [], "account", QUARTER, account_id="reported"),
        make_group_page("seen", HALF_YEAR, 3),
    )
    landing.add(
        "linkedin_responses",
        make_search_response("seen", "account", {"id": 4}),
        make_search_response("none", "account"),
        make_search_response("none", "global_account", {"id": 5}),
        make_search_response("shared", "account", status="error"),
        make_search_response("shared", "global_account", {"name": "no id"}),
        make_search_response(
            "shared",
            "global_all",
            {"id": 6, "account": "urn:li:sponsoredAccount:shared"},
            {"id": 7, "account": "9"},
        ),
    )
    assert values(
        landing.run(linkedin.linkedin_group_directory), "account_id", "origin", "id"
    ) == [
        ("reported", "report_90", "2"),
        ("seen", "discovered", "3"),
        ("shared", "global_all", "6"),
    ]
