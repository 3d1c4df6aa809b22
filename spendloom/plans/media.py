"""Jobs that list the videos and images in use on the three ad platforms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.presets import DEFAULT_PRESET, resolve_preset
from spendloom.jobs import job
from spendloom.operators import (
    clients,
    linkedin_media,
    linkedin_reports,
    meta_media,
    youtube,
)
from spendloom.operators.linkedin_media import get_recent_delivery_filter
from spendloom.operators.linkedin_reports import PIVOT_FIELDS
from spendloom.operators.reports import find_available_reports
from spendloom.plans import inputs
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.overlap import meanwhile
from spendloom.sources.pulls import PullFilter, assemble_pulls
from spendloom.sources.tables import read_table


@job
def youtube_video_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build playback URLs from the YouTube video references (IDs or URLs) in Google assets.

    Returns one row per distinct reference, with the video ID and its watch, embed and thumbnail URLs. These are null
    if no ID can be extracted.
    """
    return youtube.build_video_link_lookup(read_table(spark, data_dir, "google_media"))


@job
def youtube_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every YouTube video reference from Google's ad and asset reports, before merging.

    `source` indicates whether the row is an asset linked to an ad, a classic video ad, or an account-level asset.
    """
    return youtube.get_source_rows(read_table(spark, data_dir, "google_media"))


@job
def youtube_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    account_assets: bool = True,
    metrics: bool = True,
) -> DataFrame:
    """List each Google account's YouTube videos and the ads that use them.

    Returns one row per source, ad, asset and video, with URLs, numbered in campaign, ad group and ad order.
    Account-level assets and metrics can be excluded.
    """
    media = inputs.filter_by_account(
        read_table(spark, data_dir, "google_media"), "google", account_id
    )
    return youtube.build_inventory(media, account_assets, metrics)


@job
def youtube_video_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Google's per-ad video metrics by YouTube video.

    Returns one row per account and video linked to an ad, with its ads and their summed measures.
    """
    return youtube.video_performance(read_table(spark, data_dir, "google_media"))


@job
def meta_creative_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the media referenced by each Meta ad's creative.

    Returns one row per ad row and media item. `tier` identifies the source: the creative's own video (1), its story's
    video (2), its carousel or asset feed (3), or its image (4).
    """
    return meta_media.creative_media(read_table(spark, data_dir, "meta_ads"))


@job
def meta_video_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
    videos_only: bool = True,
) -> DataFrame:
    """List the videos in each Meta account's live ads, optionally filtered to one campaign.

    Returns one row per ad and video, with preview URLs, numbered in campaign, ad set and ad order. With
    `videos_only=False`, image ads are included too.
    """
    ads, videos = (
        read_table(spark, data_dir, name) for name in ("meta_ads", "meta_videos")
    )
    media = meta_media.media_inventory(
        inputs.filter_by_account(ads, "meta", account_id),
        videos,
        videos_only,
        campaign_id,
    )
    columns = (
        "account_id",
        "position",
        "source",
        *meta_media.AD_COLUMNS,
        *meta_media.MEDIA_COLUMNS,
    )
    return with_row_number(media, ["account_id"], meta_media.INVENTORY_ORDER).select(
        *columns
    )


@job
def meta_media_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
) -> DataFrame:
    """List the videos and images in Meta ads. Equivalent to `meta_video_inventory` with `videos_only=False`."""
    return meta_video_inventory(
        spark,
        data_dir,
        account_id=account_id,
        campaign_id=campaign_id,
        videos_only=False,
    )


@job
def meta_video_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Meta ad variants into connected components linked by shared videos.

    Returns one row per ad with a video. `family_id` is the smallest ad ID in the cluster. Clusters never span accounts.
    """
    return meta_media.cluster_ads_by_shared_video(
        read_table(spark, data_dir, "meta_ads")
    )


def _load_responses_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "linkedin_responses"), read_table(
        spark, data_dir, "report_pages"
    )


@job
def linkedin_media_urns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all video and image URNs from LinkedIn creatives and posts, at any nesting depth.

    Returns one row per valid response and distinct URN. URNs embedded in free text or used as keys are ignored.
    """
    return linkedin_media.extract_response_media(
        read_table(spark, data_dir, "linkedin_responses")
    )


@job
def linkedin_creative_listing(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """List each LinkedIn account's creatives, falling back to analytics if the listing is invalid or empty.

    `origin` is 'listing' if the listing is non-empty and all its pages are valid. Otherwise it is 'analytics', covering
    the creatives that had delivery in the last 180 days and could be looked up.
    """
    responses, pages = _load_responses_and_pages(spark, data_dir)
    creatives = linkedin_media.creatives(
        responses, pages, get_recent_delivery_filter(as_of)
    )
    columns = ("account_id", "position", "origin", *linkedin_media.CREATIVE_COLUMNS)
    return with_row_number(
        creatives, ["account_id"], linkedin_media.LISTING_ORDER
    ).select(*columns)


@job
def linkedin_video_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
    videos_only: bool = True,
    as_of: date | None = None,
) -> DataFrame:
    """List the videos in each LinkedIn account's creatives, optionally filtered to one campaign.

    Returns one row per creative and video, with download URLs, numbered in campaign and creative order. A creative
    without its own media inherits the media of the post it promotes. With `videos_only=False`, images are listed for
    creatives that have no video.
    """
    responses, pages = _load_responses_and_pages(spark, data_dir)
    responses = inputs.filter_by_account(responses, "linkedin", account_id)
    delivery_filter = get_recent_delivery_filter(as_of, account_id)
    media = linkedin_media.build_media_inventory(
        responses, pages, delivery_filter, videos_only, campaign_id
    )
    columns = (
        "account_id",
        "position",
        "source",
        *linkedin_media.CREATIVE_COLUMNS,
        *linkedin_media.MEDIA_COLUMNS,
    )
    return with_row_number(
        media, ["account_id"], linkedin_media.INVENTORY_ORDER
    ).select(*columns)


@job
def linkedin_media_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """List LinkedIn videos and images. Equivalent to `linkedin_video_inventory` with `videos_only=False`."""
    return linkedin_video_inventory(
        spark,
        data_dir,
        account_id=account_id,
        campaign_id=campaign_id,
        videos_only=False,
        as_of=as_of,
    )


@job
def linkedin_video_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Aggregate LinkedIn creative metrics by video.

    Returns one row per account and video. A creative's metrics are attributed in full to each of its videos, so rows
    are not additive.
    """
    pull_filter = PullFilter(
        ["linkedin"], ["creative"], [resolve_preset(preset, as_of)]
    )

    def compute_creative_metrics(pages: DataFrame) -> DataFrame:
        pulls = assemble_pulls(pages, pull_filter, fields=PIVOT_FIELDS)
        return linkedin_reports.compute_creative_totals(
            pulls, find_available_reports(pulls, ["creative"])
        )

    responses, pages = _load_responses_and_pages(spark, data_dir)
    with meanwhile(compute_creative_metrics, pages) as metrics_future:
        videos = linkedin_media.build_media_inventory(
            responses, pages, get_recent_delivery_filter(as_of)
        )
    return linkedin_media.compute_video_performance(videos, metrics_future.result())


@job
def client_video_catalog(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Combine each client's Google, Meta and LinkedIn videos into one catalog.

    Returns one row per client, platform and video, with preview URLs and the number of ads and campaigns that use it.
    """
    return clients.build_video_catalog(
        inputs.load_client_accounts(spark, data_dir),
        youtube.merge_videos(read_table(spark, data_dir, "google_media")),
        meta_media.media_inventory(
            read_table(spark, data_dir, "meta_ads"),
            read_table(spark, data_dir, "meta_videos"),
        ),
        linkedin_media.build_media_inventory(
            *_load_responses_and_pages(spark, data_dir),
            get_recent_delivery_filter(as_of),
        ),
    )
