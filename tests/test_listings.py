"""Test directories, entity records, media links and audiences against hand-computed results."""

from datetime import date

from spendloom.plans import adhoc, batches, google, ingest, linkedin, media, meta, web
from tests.rows import (
    QUARTER,
    WEEK,
    march_timestamp,
    make_event,
    make_linkedin_row,
    march_date,
    page,
    make_response,
    values,
)

VIDEO = "abcdefghijk"


def with_row_ids(*rows: dict, **defaults: object) -> list[dict]:
    return [{"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)]


def asset(
    asset_id: str, video_id: str | None = VIDEO, kind: str = "YOUTUBE_VIDEO"
) -> dict:
    return {
        "id": asset_id,
        "type": kind,
        "youtube_video_asset": {"youtube_video_id": video_id},
    }


def make_asset_link(
    ad_id: str, clicks: int, status: str | None = None, field_type: str = "VIDEO"
) -> dict:
    return {
        "resource": "ad_group_ad_asset_view",
        "ad_group_ad": {"status": status, "ad": {"id": ad_id}},
        "ad_group_ad_asset_view": {"field_type": field_type},
        "asset": asset("5"),
        "metrics": {
            "clicks": clicks,
            "impressions": 10 * clicks,
            "cost_micros": 500_000 * clicks,
        },
    }


def test_google_accounts_use_first_lookup_and_sort_lexicographically(landing):
    raw_ids = "customers/9", " 10 ", "customers/10", "customers/", "7"
    accounts = ({"listing": "accessible", "id": raw_id} for raw_id in raw_ids)
    lookups = [
        {"id": "9", "name": "first", "currency": "EUR"},
        {"id": "9"},
        {"id": "10", "name": "x", "error": ""},
    ]
    landing.add(
        "ad_accounts",
        *with_row_ids(*accounts, *lookups, platform="google", listing="customer"),
    )
    assert values(landing.run(google.google_account_directory)) == [
        ("10", 1, "customers/10", None, None, None, "error", ""),
        ("7", 2, "customers/7", None, None, None, "ok", None),
        ("9", 3, "customers/9", "first", "EUR", None, "ok", None),
    ]


def test_linkedin_accounts_are_not_deduplicated_or_dropped(landing):
    rows = (
        {"id": " urn:li:x:7 ", "name": " A ", "status": "on"},
        {"id": "7", "name": "", "reference": "r"},
        {},
    )
    landing.add(
        "ad_accounts",
        *with_row_ids(
            *rows, {"platform": "meta"}, platform="linkedin", listing="search"
        ),
    )
    assert values(landing.run(linkedin.linkedin_account_directory)) == [
        (1, "7", " A ", "on", "", ""),
        (2, "7", "r", "", "", ""),
        (3, "", "", "", "", ""),
    ]


def test_account_id_variants_are_counted_per_platform(landing):
    raw_ids = [("google", raw) for raw in ("0-1", "0-1", " 01")] + [
        ("meta", "ACT_act_01"),
        ("linkedin", "a:"),
        ("x", ""),
    ]
    landing.add(
        "report_pages",
        *(
            page(platform, [], account_id=raw, status="error")
            for platform, raw in raw_ids
        ),
    )
    assert values(landing.run(ingest.normalize_account_ids)) == [
        ("google", " 01", "01", "01", 2),
        ("google", "0-1", "01", "01", 2),
        ("linkedin", "a:", "", "urn:li:sponsoredAccount:", 1),
        ("meta", "ACT_act_01", "act_01", "act_act_01", 1),
    ]


def test_metric_row_validation_reports_first_matching_verdict(landing):
    cases = [
        (
            {
                "spend": 999_999_999_999.0,
                "conversion_value": 0.0,
                "conversion_value_alt": 2.0,
            },
            "ok",
        ),
        ({"spend": 1e12}, "bad_measure"),
        ({"conversions": float("nan")}, "bad_measure"),
        ({"metric_date": "2024-02-30", "spend": 1e12}, "bad_date"),
        ({"metric_date_alt": None}, "undated"),
        ({"account_id": "-", "metric_date_alt": None}, "no_account"),
        ({"source": "bing"}, "bad_source"),
    ]
    defaults = {
        "source": " Google",
        "account_id": "1-2",
        "metric_date": "",
        "metric_date_alt": "2024-03-01T23:00",
    }
    rows = with_row_ids(
        *(row for row, _ in cases),
        batch_id=1,
        received_at=march_timestamp(1),
        **defaults,
    )
    landing.add("metric_batches", *rows, rows[0])
    result = values(landing.run(batches.normalize_metric_rows))
    assert [row[-1] for row in result] == [verdict for _, verdict in cases]
    assert result[0] == (
        1,
        1,
        "google",
        "12",
        march_date(1),
        999_999_999_999,
        0,
        0,
        0,
        2,
        "ok",
    )


def test_actions_are_summed_by_type_regardless_of_classification(landing):
    counts = [
        ("Purchase", "2"),
        ("purchase", "1"),
        ("lead_like", "4"),
        ("view_content", "n/a"),
        (None, ""),
    ]
    row = {
        "actions": [
            {"action_type": action_type, "value": value}
            for action_type, value in counts
        ],
        "action_values": [{"action_type": "view_content", "value": "2000000000000"}],
    }
    landing.add(
        "report_pages",
        page("meta", [row], "campaign"),
        page("meta", [row, row], "campaign"),
    )
    assert values(landing.run(meta.meta_action_breakdown).drop("account_id")) == [
        ("", "ignored", 0, 0),
        ("lead_like", "excluded", 8, 0),
        ("purchase", "counted", 6, 0),
        ("view_content", "ignored", 0, 4e12),
    ]


def test_entity_records_use_latest_response(landing):
    schedule = {"start": 86_400_000, "end": {"year": 2024, "month": 2, "day": 31}}
    landing.add(
        "linkedin_responses",
        make_response("campaign_group", "1", {"name": "old"}),
        make_response(
            "group_batch",
            None,
            {"results": {"1": {"name": "new", "runSchedule": schedule}}},
        ),
        make_response(
            "campaign", "2", {"campaignGroup": "urn:", "campaignGroupUrn": "urn:li:g:1"}
        ),
        make_response("creative", "3", {"name": "removed"}),
        make_response("creative", "3", {}, status="error"),
        make_response("creative", "", {"name": "keyless"}),
    )
    columns = (
        "kind",
        "id",
        "name",
        "parent_id",
        "run_schedule_start",
        "run_schedule_end",
    )
    assert values(landing.run(linkedin.linkedin_entity_records), *columns) == [
        ("campaign", "2", "", "1", "", ""),
        ("campaign_group", "1", "new", "", "1970-01-02", "2024-02-31"),
    ]


def test_global_group_search_filters_by_account_and_preserves_positions(landing):
    own_group = {"id": "urn:li:g:6", "account": "urn:li:a:1"}
    other_group = {"id": 5, "account": "urn:li:a:2"}
    groups = {"elements": [other_group, {"id": ""}, own_group]}
    searches = (
        make_response("group_search", scope, groups)
        for scope in ("account", "global_all", "global_active")
    )
    landing.add(
        "linkedin_responses",
        *searches,
        make_response("group_search", "global_active", groups, status="error"),
    )
    assert values(
        landing.run(linkedin.linkedin_group_search_rows), "scope", "element_no", "id"
    ) == [
        ("account", 1, "5"),
        ("account", 3, "6"),
        ("global_all", 3, "6"),
    ]


def test_groups_are_discovered_directly_and_through_campaigns(landing):
    landing.add(
        "report_pages",
        page(
            "linkedin",
            [make_linkedin_row(1, "CampaignGroup:1", "CampaignGroup:2")],
            "campaign_group",
            QUARTER,
        ),
        page(
            "linkedin",
            [make_linkedin_row(1, "CampaignGroup:8")],
            "campaign_group",
            WEEK,
        ),
        page(
            "linkedin",
            [make_linkedin_row(1, "Campaign:20", "Campaign:30", "Campaign:40")],
            "campaign",
        ),
    )
    campaigns = (
        make_response("campaign", f"{group}0", {"campaignGroup": f"urn:li:g:{group}"})
        for group in "23"
    )
    landing.add(
        "linkedin_responses",
        *campaigns,
        make_response("campaign_group", "3", {"name": "third"}),
    )
    columns = ("id", "seen_directly", "seen_via_campaign", "name")
    assert values(landing.run(linkedin.linkedin_discovered_groups), *columns) == [
        ("1", True, False, ""),
        ("2", True, True, ""),
        ("3", False, True, "third"),
    ]


def test_media_urns_match_only_whole_string_values(landing):
    post = {
        "urn:li:video:key": [
            "see urn:li:video:prose",
            {"a": [" urn:li:VIDEO:A\n"]},
            "URN:LI:video:upper",
        ]
    }
    creative = {
        "content": {"a": "urn:li:image:B", "b": "urn:li:image:B"},
        "inlineContent": "urn:li:video:text",
    }
    landing.add(
        "linkedin_responses",
        make_response("post", "p", post),
        make_response("creative", "1", creative | {"x": post}),
    )
    assert values(
        landing.run(media.linkedin_media_urns), "kind", "urn", "media_type"
    ) == [
        ("creative", "urn:li:image:B", "image"),
        ("post", "urn:li:VIDEO:A", "video"),
    ]


def test_creatives_are_deduplicated_and_fully_attributed_to_each_video(landing):
    def make_creative(creative_id, *video_ids):
        return {
            "id": creative_id,
            "content": {
                "media": [f"urn:li:video:{video_id}" for video_id in video_ids]
            },
        }

    listing = [
        make_creative("1", "A", "B"),
        make_creative("1", "A", "B"),
        make_creative("2", "A"),
        make_creative("3", "C"),
    ]
    landing.add(
        "linkedin_responses",
        make_response("creative_list", None, {"elements": listing}),
    )
    landing.add(
        "report_pages",
        page(
            "linkedin",
            [make_linkedin_row(6, "Creative:1", clicks=1, impressions=4)],
            "creative",
        ),
    )
    columns = ("video_urn", "creatives", "reported_creatives", "spend", "ctr")
    assert values(landing.run(media.linkedin_video_performance), *columns) == [
        ("urn:li:video:A", 2, 1, 6, 0.25),
        ("urn:li:video:B", 1, 1, 6, 0.25),
        ("urn:li:video:C", 1, 0, 0, 0),
    ]


def test_video_links_are_built_from_ids_and_urls(landing):
    texts = [
        f" {VIDEO}\n",
        f"https://tu.example/{VIDEO}?t=1",
        f"youtube.com/watch?v=00000000000&prev={VIDEO}",
        "zzz",
    ]
    rows = ({"asset": asset("5", text)} for text in (*texts, texts[0], None))
    landing.add("google_media", *with_row_ids(*rows, account_id="1", resource="asset"))
    url = f"https://www.youtube.com/embed/{VIDEO}"
    result = landing.run(media.youtube_video_links)
    assert values(result, "raw_text", "youtube_embed_url") == list(
        zip(texts, [url, url, url, None], strict=True)
    )


def test_youtube_source_rows_apply_source_specific_filters(landing):
    def make_video_ad(ad_id, status=None):
        ad = {
            "id": ad_id,
            "type": "VIDEO_AD",
            "video_ad": {"video": {"asset": "customers/1/assets/6"}},
        }
        return {"resource": "ad_group_ad", "ad_group_ad": {"status": status, "ad": ad}}

    assets = (
        {"resource": "asset", "asset": item}
        for item in (asset("5"), asset("6", kind="IMAGE"), asset("7", "bad"))
    )
    links = (
        make_asset_link("a", 1),
        make_asset_link("b", 1, "REMOVED"),
        make_asset_link("c", 1, field_type="HEADLINE"),
    )
    rows = with_row_ids(
        *assets,
        *links,
        make_video_ad("first"),
        make_video_ad("last"),
        make_video_ad("gone", "REMOVED"),
        account_id="1",
    )
    landing.add("google_media", *rows, *rows)
    assert values(
        landing.run(media.youtube_source_rows), "source", "row_id", "ad_id", "clicks"
    ) == [
        ("ad_group_ad_asset_view", 4, "a", 1),
        ("asset", 1, None, None),
        ("video_ad", 2, "last", None),
    ]


def test_video_performance_excludes_duplicate_and_removed_links(landing):
    links = (
        make_asset_link("a", 1),
        make_asset_link("a", 100),
        make_asset_link("b", 2),
        make_asset_link("c", 50, "REMOVED"),
    )
    landing.add("google_media", *with_row_ids(*links, account_id="1"))
    assert values(landing.run(media.youtube_video_performance)) == [
        ("1", VIDEO, 2, 1.5, 3, 30, 0, 0.1)
    ]


def test_video_families_are_connected_components_per_account(landing):
    def make_ad(ad_id, video_ids, account_id="1"):
        creative = {
            "asset_feed_spec": {
                "videos": [{"video_id": video_id} for video_id in video_ids]
            }
        }
        return {"account_id": account_id, "id": ad_id, "creative": creative}

    ads = (
        make_ad("9", "x"),
        make_ad("8", "xy"),
        make_ad("10", "y"),
        make_ad("7", "z"),
        make_ad("", "xz"),
        make_ad("1", ""),
        make_ad("2", "xz", "other"),
    )
    landing.add("meta_ads", *with_row_ids(*ads))
    assert values(landing.run(media.meta_video_families)) == [
        ("1", "10", "10", 3, 2),
        ("1", "7", "7", 1, 1),
        ("1", "8", "10", 3, 2),
        ("1", "9", "10", 3, 2),
        ("other", "2", "2", 1, 2),
    ]


def test_identity_clusters_link_logins_transitively_per_property(landing):
    logins = [
        ("c", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "y"),
        ("d", ""),
        ("e", ""),
        ("", "x"),
    ]
    other_property_event = make_event(
        "click", march_timestamp(1), "f", user_id="x", project="other"
    )
    landing.add(
        "web_events",
        *(
            make_event("click", march_timestamp(1), browser, user_id=login)
            for browser, login in logins
        ),
        other_property_event,
    )
    assert values(
        landing.run(web.visitor_identity_clusters).drop("project", "dataset")
    ) == [
        *((browser, "a", 3, 2) for browser in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
        ("f", "f", 1, 1),
    ]


def test_cohorts_are_grouped_by_first_session_week_and_channel(landing):
    paid = {"traffic_source": {"source": "google", "medium": "cpc"}}
    cross_week_events = make_event(
        "click", march_timestamp(3, 23, 50), "a"
    ), make_event("click", march_timestamp(4, 0, 10), "a")
    return_events = make_event("click", march_timestamp(11), "a", **paid), make_event(
        "click", march_timestamp(12), "a"
    )
    other_events = make_event("click", march_timestamp(1), "b"), make_event(
        "click", march_timestamp(4), "c", **paid
    )
    landing.add("web_events", *cross_week_events, *return_events, *other_events)
    assert values(
        landing.run(web.visitor_retention_cohorts).drop("project", "dataset")
    ) == [
        (date(2024, 2, 26), "direct", 0, 2, 2, 1),
        (date(2024, 2, 26), "direct", 2, 1, 2, 0.5),
        (march_date(4), "google/cpc", 0, 1, 1, 1),
    ]


def test_daily_sessions_group_by_raw_event_date(landing):
    start = make_event("session_start", march_timestamp(8))
    undated = start | {"event_date": None}
    out_of_range = make_event("session_start", march_timestamp(7))
    landing.add(
        "web_events",
        start,
        start,
        undated,
        out_of_range,
        make_event("Session_Start", march_timestamp(15), event_date="soon"),
    )
    assert values(landing.run(adhoc.adhoc_sql_daily_sessions)) == [
        (1, None, 1),
        (2, "20240308", 2),
        (3, "soon", 0),
    ]
