"""Test media inventories against hand-computed results."""

import pyarrow.compute as pc
import pytest

from spendloom.plans import linkedin, media
from spendloom.sources.pulls import assemble_pulls
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import HALF_YEAR, make_linkedin_row, page, make_response, values


def meta_ad(row_id, creative, **overrides):
    id_fields = {"row_id": row_id, "account_id": "act_1", "id": str(row_id)}
    return {**id_fields, "status": "ACTIVE", "creative": creative, **overrides}


def test_meta_creative_media_uses_only_first_non_empty_tier(landing):
    cards = [
        {"video_id": "1", "name": "card"},
        None,
        {"video_id": ""},
        {"video_id": "2"},
    ]
    carousel = {
        "name": "own",
        "object_story_spec": {"link_data": {"child_attachments": cards}},
        "asset_feed_spec": {"videos": [{"video_id": "2"}]},
    }
    story = {
        "thumbnail_url": "own.jpg",
        "object_story_spec": {
            "video_data": {"video_id": "3", "image_url": "story.jpg"}
        },
    }
    creatives = [
        carousel,
        carousel | {"video_id": "9"},
        story,
        {"thumbnail_url": "own.jpg"},
        {"name": "bare"},
        None,
    ]
    ads = [meta_ad(row_id, creative) for row_id, creative in enumerate(creatives)]
    landing.add("meta_ads", *ads, ads[0])
    columns = (
        "row_id",
        "entry_no",
        "tier",
        "video_id",
        "creative_name",
        "thumbnail_url",
    )
    assert values(landing.run(media.meta_creative_media), *columns) == [
        (0, 1, 3, "1", "card", ""),
        (0, 2, 3, "2", "own", ""),
        (0, 3, 3, "2", "own", ""),
        (1, 1, 1, "9", "own", ""),
        (2, 1, 2, "3", "", "story.jpg"),
        (3, 1, 4, "", "", "own.jpg"),
    ]


def test_meta_inventory_excludes_archived_ads_by_default(landing):
    landing.add(
        "meta_ads",
        meta_ad(1, {"image_url": "still.jpg"}),
        meta_ad(2, {"video_id": "v", "name": "own"}, campaign={"id": "7"}),
        meta_ad(3, {"video_id": "unknown"}),
        meta_ad(4, {"video_id": "v"}, effective_status="ARCHIVED"),
    )
    landing.add(
        "meta_videos",
        {
            "id": "v",
            "source": "",
            "permalink_url": "link",
            "picture": "pic",
            "title": "title",
        },
    )
    columns = ("position", "ad_id", "creative_name", "video_url", "thumbnail_url")
    expected = [(1, "2", "own", "link", "pic"), (2, "3", "", "", "")]
    assert values(landing.run(media.meta_video_inventory), *columns) == expected
    assert (
        values(landing.run(media.meta_media_inventory, campaign_id="7 "), *columns)
        == expected[:1]
    )
    assert values(landing.run(media.meta_media_inventory), "ad_id") == ["1", "2", "3"]


def test_linkedin_creatives_fall_back_to_posts_and_prefer_videos(landing):
    video_urn = "urn:li:video:V"
    image_urn = "urn:li:image:I"
    contents = [
        {"a": video_urn, "b": image_urn, "reference": "urn:li:share:1"},
        {"reference": " urn:li:share:1 "},
        {"reference": "urn:li:ugcPost:2"},
        {"reference": "urn:li:share:2"},
    ]
    creatives = [
        {"id": index, "content": content, "campaign": index}
        for index, content in enumerate(contents)
    ]
    landing.add(
        "linkedin_responses",
        make_response("creative_list", None, {"elements": creatives}),
        make_response("post", "urn:li:share:1", {"media": [image_urn]}),
        make_response("ugc_post", "2", {"media": video_urn}),
        make_response(
            "video", video_urn, {"downloadUrl": "v.mp4", "thumbnail": "v.jpg"}
        ),
        make_response("image", image_urn, {"downloadUrl": "i.jpg"}),
    )
    inventory_df = landing.run(media.linkedin_media_inventory)
    assert values(
        inventory_df, "creative_id", "video_url", "thumbnail_url", "image_url"
    ) == [
        ("0", "v.mp4", "v.jpg", ""),
        ("1", "", "i.jpg", "i.jpg"),
        ("2", "v.mp4", "v.jpg", ""),
    ]
    assert values(
        landing.run(media.linkedin_video_inventory, campaign_id="urn:li:x:2"),
        "creative_id",
    ) == ["2"]


def test_partially_failed_listing_falls_back_to_analytics(landing):
    analytics_rows = [
        make_linkedin_row(1, "Creative:9", "Creative:10", "Creative:unknown")
    ]
    landing.add("report_pages", page("linkedin", analytics_rows, "creative", HALF_YEAR))
    landing.add(
        "linkedin_responses",
        make_response("creative_list", None, {"elements": [{"id": 1}]}),
        make_response("creative_list", None, None, status="error"),
        *(
            make_response("creative", key, {"id": f"urn:li:sponsoredCreative:{key}"})
            for key in ("9", "10", "11")
        ),
    )
    assert values(
        landing.run(media.linkedin_creative_listing),
        "position",
        "origin",
        "creative_id",
    ) == [
        (1, "analytics", "10"),
        (2, "analytics", "9"),
    ]


@pytest.mark.parametrize("limit, parsed", [(1 << 20, ["2"]), (1, ["1", "2"])])
def test_skips_pulls_of_listed_accounts_when_skip_list_is_within_size_limit(
    landing, monkeypatch, limit, parsed
):
    assembled_pulls = []

    def assemble_pulls_spy(*args, **kwargs):
        assembled_pulls.append(assemble_pulls(*args, **kwargs))
        return assembled_pulls[-1]

    monkeypatch.setattr("spendloom.primitives.joins.MAX_SKIP_LIST_BYTES", limit)
    monkeypatch.setattr(
        "spendloom.operators.linkedin_media.assemble_pulls", assemble_pulls_spy
    )
    analytics_page = page(
        "linkedin", [make_linkedin_row(1, "Creative:9")], "creative", HALF_YEAR
    )
    landing.add(
        "report_pages",
        *(analytics_page | {"pull_id": n, "account_id": str(n)} for n in (1, 2)),
    )
    landing.add(
        "linkedin_responses",
        make_response("creative_list", None, {"elements": [{"id": 1}]})
        | {"account_id": "urn:li:sponsoredAccount:1"},
        *(
            make_response("creative", "9", {"id": 9}) | {"account_id": account_id}
            for account_id in "12"
        ),
    )
    listing_df = landing.run(media.linkedin_creative_listing)
    assert values(listing_df, "account_id", "origin", "creative_id") == [
        ("1", "listing", "1"),
        ("2", "analytics", "9"),
    ]
    assert values(assembled_pulls[0].pages, "account_id") == parsed


def test_youtube_inventory_deduplicates_videos_by_source_and_ad(landing):
    asset = {
        "id": "5",
        "type": "YOUTUBE_VIDEO",
        "youtube_video_asset": {"youtube_video_id": "youtu.be/abcdefghijk"},
    }

    def make_asset_link(ad_id, name, clicks):
        return {
            "resource": "ad_group_ad_asset_view",
            "ad_group_ad": {"ad": {"id": ad_id, "name": name}},
            "ad_group_ad_asset_view": {"field_type": "VIDEO"},
            "asset": asset,
            "metrics": {"clicks": clicks},
        }

    def make_video_ad(ad_id, status):
        ad = {
            "id": ad_id,
            "type": "VIDEO_AD",
            "video_ad": {"video": {"asset": "customers/1/assets/5"}},
        }
        return {"resource": "ad_group_ad", "ad_group_ad": {"status": status, "ad": ad}}

    rows = [
        *(
            make_asset_link("1", name, clicks)
            for name, clicks in [("", None), ("named", 3), ("renamed", 4)]
        ),
        make_asset_link("2", None, None),
        *(
            make_video_ad(ad_id, status)
            for ad_id, status in [("3", None), ("4", "PAUSED"), ("5", "REMOVED")]
        ),
        {"resource": "asset", "asset": asset},
    ]
    landing.add(
        "google_media",
        *(
            row | {"row_id": row_id, "account_id": "1"}
            for row_id, row in enumerate(rows)
        ),
    )
    assert values(
        landing.run(media.youtube_inventory),
        "position",
        "source",
        "ad_id",
        "ad_name",
        "clicks",
    ) == [
        (1, "ad_group_ad_asset_view", "2", None, None),
        (2, "video_ad", "4", None, None),
        (3, "asset", None, None, None),
        (4, "ad_group_ad_asset_view", "1", "named", 3),
    ]
    minimal_df = landing.run(
        media.youtube_inventory, account_assets=False, metrics=False
    )
    assert values(minimal_df, "ad_id") == ["1", "2", "4"]
    assert "clicks" not in minimal_df.columns


@pytest.mark.parametrize(
    ("job", "spelling"),
    [
        (media.youtube_inventory, " {}-"),
        (media.meta_media_inventory, "ACT_{}"),
        (media.linkedin_media_inventory, "urn:li:sponsoredAccount:{}"),
        (linkedin.linkedin_group_directory, "{}\n"),
    ],
)
def test_account_filter_returns_matching_subset_of_full_listing(
    spark, samples, job, spelling
):
    data_dir = str(samples / "sf0.001")
    full_listing = run_reference_sql(job.__name__, data_dir)
    account_id = max(full_listing["account_id"].to_pylist())
    expected = full_listing.filter(pc.field("account_id") == account_id)
    assert expected.num_rows < full_listing.num_rows
    assert_tables_equal(
        job(spark, data_dir, account_id=spelling.format(account_id)), expected
    )
