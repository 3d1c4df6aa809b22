"""LinkedIn creatives and their video and image assets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    size,
    when,
)

from spendloom.functions.ids import normalize_linkedin_account_id
from spendloom.functions.linkedin import media_type, extract_pivot_ids
from spendloom.functions.measures import (
    DELIVERY_MEASURES,
    click_through_rate,
    null_to_zero,
)
from spendloom.functions.presets import resolve_preset
from spendloom.functions.text import null_to_empty, extract_urn_id
from spendloom.operators.linkedin_reports import (
    PIVOT_FIELDS,
    filter_by_campaign,
    with_entity_fields,
)
from spendloom.primitives.joins import join_summary, build_broadcast_exclusions
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.sources import linkedin_responses as answers
from spendloom.sources.pulls import PullFilter, assemble_pulls

CREATIVE_COLUMNS = ("creative_id", "creative_name", "creative_status", "campaign_id")
MEDIA_COLUMNS = (
    "campaign_name",
    "media_type",
    "video_urn",
    "video_url",
    "thumbnail_url",
    "image_url",
)

# Listed creatives keep their listing order; creatives discovered in analytics sort by the ID reported there.
LISTING_ORDER = ("seen_as", "response_id", "place")
INVENTORY_ORDER = (
    "campaign_name",
    "creative_name",
    "creative_id",
    *LISTING_ORDER,
    "urn",
)


def get_recent_delivery_filter(
    as_of: date, account_id: str | None = None
) -> PullFilter:
    """Return a filter for the pulls used to discover an account's creatives when its listing fails."""
    return PullFilter(
        ["linkedin"],
        ["creative"],
        [resolve_preset("LAST_180_DAYS", as_of)],
        accounts=account_id,
    )


def extract_response_media(responses: DataFrame) -> DataFrame:
    """Return one row per distinct media URN in each usable creative or post response."""
    parsed_responses = union_by_name(
        answers.parse_creative_responses(responses, media=True)
        .withColumn("urns", col("creative.urns"))
        .drop("creative"),
        answers.parse_post_responses(responses),
    )
    urns = parsed_responses.select(
        "response_id", explode_outer("urns").alias("urn"), "account_id", "kind"
    )
    return urns.dropna(subset="urn").withColumn("media_type", media_type("urn"))


def creatives(
    responses: DataFrame,
    pages: DataFrame,
    delivery_filter: PullFilter,
    media: bool = False,
) -> DataFrame:
    """Return each account's creatives from its listing if complete and non-empty, else from `delivery_filter` pulls.

    See `get_recent_delivery_filter`. With `media`, rows also include the creative's own media `urns` and promoted
    `post`. Pulls and lookups for accounts with a complete listing are filtered out before parsing.
    """
    listings = stage(answers.parse_creative_listings(responses, media))
    is_complete = bool_and("usable") & (count("place") > 0)
    listed_accounts = (
        listings.groupBy("account_id")
        .agg(is_complete.alias("is_whole"))
        .where("is_whole")
    )
    excluded_accounts = build_broadcast_exclusions(listed_accounts, "account_id")
    recent_pulls = assemble_pulls(
        pages, delivery_filter, fields=PIVOT_FIELDS, skipped=excluded_accounts
    )
    lookups = responses.join(
        excluded_accounts.toDF("listed"),
        normalize_linkedin_account_id("account_id") == col("listed"),
        "left_anti",
    )
    discovered_ids = (
        recent_pulls.rows_of(
            recent_pulls.current().join(listed_accounts, "account_id", "left_anti")
        )
        .select(
            "account_id",
            explode(extract_pivot_ids("pivot_values", "creative")).alias("entity_key"),
        )
        .distinct()
    )
    discovered_creatives = answers.resolve_lookups(
        answers.parse_creative_responses(lookups, media)
    ).join(discovered_ids, ["account_id", "entity_key"])
    return (
        union_by_name(
            join_summary(
                listings, listed_accounts, ["account_id"], "left_semi"
            ).withColumn("origin", lit("listing")),
            discovered_creatives.withColumns(
                {"origin": lit("analytics"), "seen_as": col("entity_key")}
            ),
        )
        .select("account_id", "origin", *LISTING_ORDER, "creative.*")
        .where("creative_id != ''")
    )


def _with_post_media(creative_rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Set each creative's media URNs from its promoted post. Legacy UGC posts match only on the URN's ID suffix."""

    def build_post_lookup(kind: str, join_key: str) -> DataFrame:
        columns = (col("entity_key").alias(join_key), col("urns").alias(f"{kind}_urns"))
        return posts.where(col("kind") == kind).select("account_id", *columns)

    urns = coalesce(
        "post_urns", when(col("post").contains("ugcPost"), col("ugc_post_urns"))
    )
    return (
        creative_rows.withColumn("post_id", extract_urn_id("post"))
        .join(build_post_lookup("post", "post"), ["account_id", "post"], "left")
        .join(
            build_post_lookup("ugc_post", "post_id"), ["account_id", "post_id"], "left"
        )
        .withColumn("urns", urns)
        .select(creative_rows.columns)
    )


def build_media_inventory(
    responses: DataFrame,
    pages: DataFrame,
    delivery_filter: PullFilter,
    videos_only: bool = True,
    campaign_id: str | None = None,
) -> DataFrame:
    """Return one row per creative and media asset. Unless `videos_only`, creatives with no video use their images."""
    creative_rows = stage(
        filter_by_campaign(
            creatives(responses, pages, delivery_filter, media=True), campaign_id
        )
    )
    posts = answers.resolve_lookups(answers.parse_post_responses(responses))
    records = answers.get_entity_records(responses, ["campaign"], schedules=False)
    has_media = size("urns") > 0
    post_creatives = creative_rows.where(~has_media & (col("post") != ""))
    video_urns = F.filter("urns", lambda urn: media_type(urn) == "video")
    selected_urns = (
        video_urns
        if videos_only
        else when(size(video_urns) > 0, video_urns).otherwise(col("urns"))
    )
    media = (
        union_by_name(
            creative_rows.where(has_media), _with_post_media(post_creatives, posts)
        )
        .withColumn("urn", explode(selected_urns))
        .withColumn("media_type", media_type("urn"))
    )
    media = join_summary(
        media,
        answers.parse_media_assets(responses),
        ["account_id", "media_type", "urn"],
        "left",
    )
    is_video = col("media_type") == "video"
    download_url = col("download_url")
    return with_entity_fields(
        media, records, "campaign", "campaign_id", campaign_name="name"
    ).select(
        "account_id",
        lit("linkedin_creative").alias("source"),
        *CREATIVE_COLUMNS,
        "campaign_name",
        "media_type",
        null_to_empty(when(is_video, col("urn"))).alias("video_urn"),
        null_to_empty(when(is_video, download_url)).alias("video_url"),
        null_to_empty(when(is_video, col("thumbnail")).otherwise(download_url)).alias(
            "thumbnail_url"
        ),
        null_to_empty(when(~is_video, download_url)).alias("image_url"),
        *LISTING_ORDER,
        "urn",
    )


def compute_video_performance(
    videos: DataFrame, creative_report: DataFrame
) -> DataFrame:
    """Sum creative metrics per video. A creative's metrics are attributed in full to each of its videos."""
    creative_metrics = creative_report.select(
        "account_id", col("id").alias("creative_id"), *DELIVERY_MEASURES
    )
    return (
        videos.select("account_id", "video_urn", "creative_id")
        .distinct()
        .join(creative_metrics, ["account_id", "creative_id"], "left")
        .groupBy("account_id", "video_urn")
        .agg(
            count("*").alias("creatives"),
            count("spend").alias("reported_creatives"),
            *(null_to_zero(F.sum(name)).alias(name) for name in DELIVERY_MEASURES),
        )
        .withColumn("ctr", click_through_rate())
    )
