"""Cross-platform reports per client.

Facts are always aggregated per account before the join to the client registry. An account shared by several clients
then counts in full for each, and the join fans out to only one row per client.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from spendloom.functions.dates import start_of_day
from spendloom.functions.events import PROPERTY_KEY, in_daily_shard, has_event_name
from spendloom.functions.measures import (
    DELIVERY_MEASURES,
    click_through_rate,
    safe_divide,
    sum_columns,
    zero_fill_columns,
)
from spendloom.functions.presets import DateRange
from spendloom.functions.text import (
    trim_and_lower,
    non_empty,
    null_to_empty,
    trim_whitespace,
)
from spendloom.operators import daily, linkedin_reports, meta_reports
from spendloom.operators.directories import PLATFORM_ACCOUNT_KEY
from spendloom.operators.reports import find_available_reports
from spendloom.operators.sessions import filter_identified_events
from spendloom.operators.trends import paid
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import union_with_label
from spendloom.settings import AD_SOURCES
from spendloom.sources.pulls import Pulls, PullFilter

CAMPAIGN_FIELDS = (*daily.CAMPAIGN_FIELDS, *linkedin_reports.PIVOT_FIELDS)


def _filter_paid_metrics(metrics: DataFrame, date_range: DateRange) -> DataFrame:
    return (
        paid(metrics)
        .where(date_range.holds("metric_date"))
        .withColumnRenamed("source", "platform")
    )


def build_channel_dashboard(
    accounts: DataFrame, metrics: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute each client's totals and efficiency metrics per platform, plus a rollup row with platform 'all'."""
    totals = (
        _filter_paid_metrics(metrics, date_range)
        .groupBy(*PLATFORM_ACCOUNT_KEY)
        .agg(*sum_columns())
    )
    rollup = (
        join_summary(accounts, totals, PLATFORM_ACCOUNT_KEY, "left")
        .groupingSets(
            [["client_key", "platform"], ["client_key"]], "client_key", "platform"
        )
        .agg(*sum_columns())
        .select(
            "client_key",
            coalesce("platform", lit("all")).alias("platform"),
            *zero_fill_columns(),
        )
    )
    client_spend = F.max(when(col("platform") == "all", col("spend"))).over(
        Window.partitionBy("client_key")
    )
    return rollup.withColumns(
        {
            "ctr": click_through_rate(),
            "cost_per_conversion": safe_divide("spend", "conversions"),
            "return_on_spend": safe_divide("conversion_value", "spend"),
            "spend_share": safe_divide("spend", client_spend),
        }
    )


def join_spend_and_outcomes(
    targets: DataFrame,
    properties: DataFrame,
    metrics: DataFrame,
    events: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Join daily ad spend and clicks with site sessions and conversions for each client in both registries."""
    delivery = (
        _filter_paid_metrics(metrics, date_range)
        .join(targets, list(PLATFORM_ACCOUNT_KEY))
        .groupBy("client_key", "metric_date")
        .agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("ad_clicks"))
    )
    in_range = col("event_date").between(
        f"{date_range.start:%Y%m%d}", f"{date_range.end:%Y%m%d}"
    )
    traffic = daily.aggregate_daily_traffic(
        events.where(in_range & in_daily_shard())
    ).withColumnsRenamed({"clicks": "sessions", "conversions": "site_conversions"})
    return (
        properties.join(targets.select("client_key").distinct(), "client_key")
        .select(
            "client_key", *PROPERTY_KEY, explode(date_range.days()).alias("metric_date")
        )
        .join(traffic, [*PROPERTY_KEY, "metric_date"], "left")
        .join(delivery, ["client_key", "metric_date"], "left")
        .select(
            "client_key",
            "metric_date",
            *zero_fill_columns(["spend", "ad_clicks", "sessions", "site_conversions"]),
        )
        .withColumn("cost_per_conversion", safe_divide("spend", "site_conversions"))
    )


def get_campaign_pull_filters(date_range: DateRange) -> list[PullFilter]:
    """Return filters for the pulls that `compute_campaign_totals` needs, to be assembled with `CAMPAIGN_FIELDS`."""
    return [
        PullFilter(["google"], ["daily"], overlapping=date_range),
        PullFilter(["meta", "linkedin"], ["account", "campaign"], [date_range]),
    ]


def compute_campaign_totals(
    pulls: Pulls, linkedin_records: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return one row per platform, account and campaign, with the campaign name and totals over the date range."""
    levels = ("account", "campaign")
    google = pulls.only("google", "daily")
    meta = pulls.only("meta", *levels)
    linkedin = pulls.only("linkedin", *levels)

    def aggregate_by_campaign(df: DataFrame, name_agg: Column) -> DataFrame:
        grouped = df.where("campaign_id != ''").groupBy("account_id", "campaign_id")
        return grouped.agg(
            null_to_empty(name_agg).alias("campaign_name"),
            *sum_columns(DELIVERY_MEASURES),
        )

    by_platform = {
        "google": aggregate_by_campaign(
            daily.get_campaign_daily_metrics(
                google, daily.get_latest_pull_per_day(google, date_range)
            ),
            max_by("campaign_name", "metric_date"),
        ),
        "meta": aggregate_by_campaign(
            meta_reports.get_insight_rows(
                meta, find_available_reports(meta, levels), "campaign"
            ),
            min_by("campaign_name", struct(*meta_reports.spend_desc_order())),
        ),
        "linkedin": linkedin_reports.get_campaign_rows(
            linkedin, find_available_reports(linkedin, levels), linkedin_records
        ).withColumnsRenamed({"id": "campaign_id", "name": "campaign_name"}),
    }
    campaigns = union_with_label("platform", by_platform)
    return campaigns.select(
        *PLATFORM_ACCOUNT_KEY, "campaign_id", "campaign_name", *DELIVERY_MEASURES
    )


def get_top_campaigns_by_spend(
    accounts: DataFrame, campaigns: DataFrame, top_n: int
) -> DataFrame:
    """Return each client's `top_n` campaigns by spend.

    Only an account's top campaigns can rank in a client's top N, and Spark applies the rank limit before the shuffle.
    """

    def keep_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        spend_window = Window.partitionBy(*partition_cols).orderBy(
            desc("spend"), "platform", "campaign_id"
        )
        return df.withColumn("position", row_number().over(spend_window)).where(
            col("position") <= top_n
        )

    candidates = join_summary(
        accounts, keep_top_n(campaigns, *PLATFORM_ACCOUNT_KEY), PLATFORM_ACCOUNT_KEY
    )
    return keep_top_n(candidates, "client_key").select(
        "client_key",
        col("position").cast("bigint"),
        "platform",
        "campaign_id",
        "campaign_name",
        *DELIVERY_MEASURES,
    )


def build_video_catalog(
    accounts: DataFrame, youtube: DataFrame, meta: DataFrame, linkedin: DataFrame
) -> DataFrame:
    """Return each client's distinct videos across the three platform inventories, with URLs and usage counts."""
    youtube_renames = {
        "youtube_video_id": "video_key",
        "youtube_watch_url": "video_url",
        "youtube_thumbnail_url": "thumbnail_url",
    }
    inventories = {
        "google": youtube.withColumnsRenamed(youtube_renames),
        "meta": meta.withColumnsRenamed({"video_id": "video_key"}),
        "linkedin": linkedin.withColumnsRenamed(
            {"video_urn": "video_key", "creative_id": "ad_id"}
        ),
    }
    video_usage = union_with_label("platform", inventories)
    videos = video_usage.groupBy(*PLATFORM_ACCOUNT_KEY, "video_key").agg(
        count_distinct(non_empty("ad_id")).alias("ads"),
        count_distinct(non_empty("campaign_id")).alias("campaigns"),
        *(
            null_to_empty(F.min(non_empty(name))).alias(name)
            for name in ("video_url", "thumbnail_url")
        ),
    )
    return accounts.join(videos, list(PLATFORM_ACCOUNT_KEY)).select(
        "client_key",
        "platform",
        "video_key",
        "ads",
        "campaigns",
        "video_url",
        "thumbnail_url",
    )


def audit_campaign_tracking(
    targets: DataFrame,
    properties: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Reconcile platform-reported campaigns with tracked paid site visits for each client in both registries."""
    campaign_key = ["client_key", "platform", "campaign_id"]
    platform = trim_and_lower("traffic_source.source")
    event_time = col("event_timestamp")
    in_range = (event_time >= start_of_day(date_range.start)) & (
        event_time < start_of_day(date_range.end + timedelta(1))
    )
    session_starts = filter_identified_events(events).where(
        has_event_name("session_start") & in_range & platform.isin(*AD_SOURCES)
    )
    tracking_cols = (
        platform.alias("platform"),
        null_to_empty(trim_whitespace("traffic_source.campaign_id")).alias(
            "campaign_id"
        ),
    )
    visits = (
        session_starts.distinct()
        .groupBy(*PROPERTY_KEY, *tracking_cols)
        .agg(count("*").alias("visits"))
    )
    tracked = join_summary(
        properties.join(targets.select("client_key").distinct(), "client_key"),
        visits,
        PROPERTY_KEY,
    )
    reported = join_summary(
        targets.join(properties, "client_key", "left_semi"),
        campaigns,
        PLATFORM_ACCOUNT_KEY,
    )
    finding = (
        when(col("campaign_id") == "", "untagged")
        .when(isnull("spend"), "unreported")
        .when((col("clicks") > 0) & (col("visits") == 0), "no_visits")
        .otherwise("ok")
    )
    joined = reported.select(*campaign_key, "spend", "clicks").join(
        tracked.select(*campaign_key, "visits"), campaign_key, "full"
    )
    return joined.fillna({"visits": 0}).withColumn("finding", finding)
