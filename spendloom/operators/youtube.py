"""YouTube videos in Google accounts, extracted from ad-to-asset links, classic video ads and account assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from spendloom.functions.ids import normalize_google_account_id
from spendloom.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    click_through_rate,
    from_micros,
    null_to_zero,
)
from spendloom.functions.text import non_empty, null_to_empty, extract_resource_id
from spendloom.functions.youtube import LINK_FORMATS, video_id, build_video_urls
from spendloom.primitives.joins import join_summary
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.picking import (
    first_non_empty_or_blank,
    union_with_label,
    last_per_key,
)

SOURCES = ("ad_group_ad_asset_view", "video_ad", "asset")
METRICS = ("impressions", "clicks", "cost_micros", "conversions")

_RAW_VIDEO_ID_FIELD = "asset.youtube_video_asset.youtube_video_id"
_AD_FIELDS = {
    "campaign_id": "campaign.id",
    "campaign_name": "campaign.name",
    "ad_group_id": "ad_group.id",
    "ad_group_name": "ad_group.name",
    "ad_id": "ad_group_ad.ad.id",
    "ad_name": "ad_group_ad.ad.name",
    "ad_status": "ad_group_ad.status",
}
_TEXT_COLUMNS = (
    *_AD_FIELDS,
    "asset_id",
    "asset_name",
    "asset_field_type",
    "youtube_video_id",
    "youtube_video_title",
)


def build_video_link_lookup(media: DataFrame) -> DataFrame:
    """Map each distinct raw video id string to its parsed id and video URLs."""
    raw_ids = (
        media.select(col(_RAW_VIDEO_ID_FIELD).alias("raw_text")).dropna().distinct()
    )
    return raw_ids.withColumn("youtube_video_id", video_id("raw_text")).withColumns(
        build_video_urls("youtube_video_id")
    )


def _normalize_source_rows(media: DataFrame, account_assets: bool) -> DataFrame:
    resource = col("resource")
    non_removed = media.where(~col("ad_group_ad.status").eqNullSafe("REMOVED"))
    account_id = normalize_google_account_id("account_id").alias("account_id")
    ad_columns = [col(field).alias(name) for name, field in _AD_FIELDS.items()]
    field_type = col("ad_group_ad_asset_view.field_type")
    asset_columns = [
        "row_id",
        account_id,
        col("asset.id").alias("asset_id"),
        col("asset.name").alias("asset_name"),
        video_id(_RAW_VIDEO_ID_FIELD).alias("youtube_video_id"),
        "asset.youtube_video_asset.youtube_video_title",
    ]
    asset_links = non_removed.where(
        (resource == "ad_group_ad_asset_view")
        & field_type.isin("YOUTUBE_VIDEO", "VIDEO")
    )
    assets = media.where(resource == "asset")
    video_ads = non_removed.where(
        (resource == "ad_group_ad") & (col("ad_group_ad.ad.type") == "VIDEO_AD")
    ).select(
        "row_id",
        account_id,
        extract_resource_id("ad_group_ad.ad.video_ad.video.asset").alias("asset_id"),
        *ad_columns,
    )
    asset_key = ["account_id", "asset_id"]
    last_ads = last_per_key(
        video_ads.where("asset_id != ''"), asset_key, ["row_id"]
    ).drop("row_id")
    rows_by_source = {
        "ad_group_ad_asset_view": asset_links.select(
            *asset_columns,
            *ad_columns,
            field_type.alias("asset_field_type"),
            "metrics.*",
        ),
        "video_ad": join_summary(
            assets.select(*asset_columns, lit("VIDEO").alias("asset_field_type")),
            last_ads,
            asset_key,
        ),
    }
    if account_assets:
        rows_by_source["asset"] = assets.where(
            col("asset.type") == "YOUTUBE_VIDEO"
        ).select(*asset_columns)
    videos = union_with_label("source", rows_by_source).dropna(
        subset="youtube_video_id"
    )
    return videos.select("source", "row_id", "account_id", *_TEXT_COLUMNS, *METRICS)


def get_source_rows(media: DataFrame) -> DataFrame:
    """Return distinct video rows from all three sources in a common schema, keeping the last video ad per asset."""
    return _normalize_source_rows(media, account_assets=True).distinct()


def merge_videos(media: DataFrame, account_assets: bool = True) -> DataFrame:
    """Deduplicate to one row per account, source, ad, asset and video.

    Text columns take the first non-empty value. Metrics come from the first row that has any and are never summed.
    """
    has_metrics = coalesce(*METRICS).isNotNull()
    return (
        _normalize_source_rows(media, account_assets)
        .groupBy(
            "account_id",
            "source",
            "youtube_video_id",
            null_to_empty("ad_id").alias("ad_key"),
            null_to_empty("asset_id").alias("asset_key"),
        )
        .agg(
            *(
                first_non_empty_or_blank(name, "row_id")
                for name in _TEXT_COLUMNS
                if name != "youtube_video_id"
            ),
            min_by(struct(*METRICS), when(has_metrics, col("row_id"))).alias("metrics"),
            F.min("row_id").alias("row_id"),
        )
        .withColumns(build_video_urls("youtube_video_id"))
        .select(
            "account_id", "source", *_TEXT_COLUMNS, *LINK_FORMATS, "metrics.*", "row_id"
        )
    )


def build_inventory(
    media: DataFrame, account_assets: bool = True, include_metrics: bool = True
) -> DataFrame:
    """Return the deduplicated videos, numbered within each account in campaign, ad group and ad order."""
    sort_columns = [
        *(
            null_to_empty(name)
            for name in (
                "campaign_name",
                "ad_group_name",
                "ad_name",
                "youtube_video_id",
            )
        ),
        array_position(lit(list(SOURCES)), col("source")),
        "row_id",
    ]
    columns = (
        "account_id",
        "position",
        "source",
        *_TEXT_COLUMNS,
        *LINK_FORMATS,
        *(METRICS if include_metrics else ()),
    )
    return with_row_number(
        merge_videos(media, account_assets), ["account_id"], sort_columns
    ).select(*columns)


def video_performance(media: DataFrame) -> DataFrame:
    """Sum the metrics of linked ads per account and video. Duplicate links are counted once."""
    asset_links = merge_videos(media, account_assets=False).where(
        col("source") == "ad_group_ad_asset_view"
    )
    return (
        asset_links.groupBy("account_id", "youtube_video_id")
        .agg(
            count_distinct(non_empty("ad_id")).alias("ads"),
            from_micros(null_to_zero(F.sum("cost_micros"))).alias("spend"),
            null_to_zero(F.sum("clicks")).alias("clicks"),
            null_to_zero(F.sum("impressions")).alias("impressions"),
            null_to_zero(F.sum(col("conversions").try_cast(TOTAL_DECIMAL_TYPE))).alias(
                "conversions"
            ),
        )
        .withColumn("ctr", click_through_rate())
    )
