"""Extract video and image assets from Meta ads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from spendloom.functions.ids import normalize_meta_account_id
from spendloom.functions.meta import extract_creative_media
from spendloom.functions.text import first_non_empty, null_to_empty
from spendloom.primitives.components import assign_components

# The statuses of ads that are running or may run again.
LIVE_STATUSES = (
    "ACTIVE",
    "PAUSED",
    "CAMPAIGN_PAUSED",
    "ADSET_PAUSED",
    "PENDING_REVIEW",
    "DISAPPROVED",
)

AD_COLUMNS = (
    "ad_id",
    "ad_name",
    "ad_status",
    "campaign_id",
    "campaign_name",
    "adset_id",
    "adset_name",
)
MEDIA_COLUMNS = (
    "creative_id",
    "creative_name",
    "media_type",
    "video_id",
    "video_url",
    "thumbnail_url",
    "image_url",
)
INVENTORY_ORDER = ("campaign_name", "adset_name", "ad_name", "row_id", "entry_no")


def _explode_media_entries(ads: DataFrame, *extra_columns: Column) -> DataFrame:
    entries = ads.select(
        "*", posexplode(extract_creative_media(col("creative"))).alias("place", "entry")
    )
    return entries.select(
        "row_id",
        (col("place") + 1).cast("bigint").alias("entry_no"),
        normalize_meta_account_id("account_id").alias("account_id"),
        "entry.tier",
        when(col("entry.video_id") != "", "video")
        .otherwise("image")
        .alias("media_type"),
        "entry.video_id",
        null_to_empty("creative.id").alias("creative_id"),
        first_non_empty("entry.name", "creative.name").alias("creative_name"),
        first_non_empty("entry.thumbnail_url", "creative.thumbnail_url").alias(
            "thumbnail_url"
        ),
        null_to_empty("creative.image_url").alias("image_url"),
        *extra_columns,
    )


def creative_media(ads: DataFrame) -> DataFrame:
    """Return one row per distinct ad listing row and creative video or image, regardless of ad status."""
    return _explode_media_entries(ads).distinct()


def media_inventory(
    ads: DataFrame,
    videos: DataFrame,
    videos_only: bool = True,
    campaign_id: str | None = None,
) -> DataFrame:
    """Return the media of live ads with campaign details. Video metadata only fills fields the creative lacks."""
    status = first_non_empty("effective_status", "status")
    live_ads = ads.where(status.isin(*LIVE_STATUSES))
    if campaign_id and campaign_id.strip():
        live_ads = live_ads.where(col("campaign.id") == campaign_id.strip())
    fields = (
        "id",
        "name",
        status,
        "campaign.id",
        "campaign.name",
        "adset.id",
        "adset.name",
    )
    entries = _explode_media_entries(
        live_ads,
        *(
            null_to_empty(field).alias(name)
            for name, field in zip(AD_COLUMNS, fields, strict=True)
        ),
    )
    if videos_only:
        entries = entries.where("media_type = 'video'")
    video_metadata = videos.where("id != ''").select(
        col("id").alias("video_id"),
        first_non_empty("source", "permalink_url").alias("video_url"),
        "picture",
        "title",
    )
    enriched_columns = {
        "source": lit("meta_ad"),
        "video_url": null_to_empty("video_url"),
        "thumbnail_url": first_non_empty("thumbnail_url", "picture"),
        "creative_name": first_non_empty("creative_name", "title"),
    }
    return (
        entries.distinct()
        .join(video_metadata, "video_id", "left")
        .withColumns(enriched_columns)
        .select(
            "account_id", "source", *AD_COLUMNS, *MEDIA_COLUMNS, "row_id", "entry_no"
        )
    )


def cluster_ads_by_shared_video(ads: DataFrame) -> DataFrame:
    """Group each account's video ads into connected components (`family_id`) linked by shared videos."""
    ad_videos = _explode_media_entries(
        ads.where("id != ''"), col("id").alias("ad_id")
    ).where("media_type = 'video'")
    components = assign_components(
        ad_videos, ["account_id"], member="ad_id", tie="video_id"
    )
    return components.withColumnsRenamed(
        {"first_member": "family_id", "members": "ads", "ties": "videos"}
    )
