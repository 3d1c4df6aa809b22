"""Last-touch attribution of site conversions to ad campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, struct, when

from spendloom.functions import events as event
from spendloom.functions.dates import (
    SECONDS_PER_HOUR,
    periods_since_epoch,
    add_seconds,
    start_of_day,
)
from spendloom.functions.events import PROPERTY_KEY, VISITOR_KEY
from spendloom.functions.measures import TOTAL_DECIMAL_TYPE, null_to_zero, sum_columns
from spendloom.functions.presets import DateRange
from spendloom.functions.text import trim_and_lower, trim_whitespace
from spendloom.operators.directories import PLATFORM_ACCOUNT_KEY
from spendloom.operators.sessions import filter_identified_events
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.settings import AD_SOURCES

LOOK_BACK_HOURS = 720


def attribute_last_touch(
    events: DataFrame, date_range: DateRange, look_back_hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Sum conversions and revenue per property and campaign over the UTC date range; platform is 'none' if unattributed."""
    start = start_of_day(date_range.start)
    end = start_of_day(date_range.end + timedelta(1))
    event_time = col("event_timestamp")
    events = filter_identified_events(events).where(
        (event_time >= start - timedelta(hours=look_back_hours)) & (event_time < end)
    )
    conversions = _with_last_touch(
        _extract_conversions(events.where(event_time >= start)),
        _extract_touchpoints(events),
    )
    within_look_back = event_time <= add_seconds(
        "touch.event_timestamp", look_back_hours * SECONDS_PER_HOUR
    )
    return conversions.groupBy(
        *PROPERTY_KEY,
        when(within_look_back, col("touch.platform"))
        .otherwise("none")
        .alias("platform"),
        when(within_look_back, col("touch.campaign_id"))
        .otherwise("")
        .alias("campaign_id"),
    ).agg(*sum_columns(["conversions", "revenue"]))


def join_credits_with_spend(
    attributed: DataFrame,
    properties: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Join the attributed conversions of each client's property with its campaign spend, which is null if unknown."""
    return (
        attributed.join(
            properties.select("client_key", *PROPERTY_KEY), list(PROPERTY_KEY)
        )
        .join(accounts, ["client_key", "platform"], "left")
        .join(
            campaigns.select(*PLATFORM_ACCOUNT_KEY, "campaign_id", "spend"),
            [*PLATFORM_ACCOUNT_KEY, "campaign_id"],
            "left",
        )
        .select(
            "client_key", "platform", "campaign_id", "conversions", "revenue", "spend"
        )
    )


def _extract_touchpoints(events: DataFrame) -> DataFrame:
    platform = trim_and_lower("traffic_source.source")
    campaign_id = trim_whitespace("traffic_source.campaign_id")
    touch = struct(
        "event_timestamp", platform.alias("platform"), campaign_id.alias("campaign_id")
    )
    paid_visits = events.where((campaign_id != "") & platform.isin(*AD_SOURCES))
    return paid_visits.select(*VISITOR_KEY, "event_timestamp", touch.alias("touch"))


def _extract_conversions(events: DataFrame) -> DataFrame:
    double_value, int_value = (
        event.get_event_param("value")[field] for field in ("double_value", "int_value")
    )
    revenue = when(double_value.isNull(), int_value).otherwise(
        double_value.try_cast(TOTAL_DECIMAL_TYPE)
    )
    deduplicated = events.where(event.is_conversion()).distinct()
    return deduplicated.select(
        *VISITOR_KEY, "event_timestamp", null_to_zero(revenue).alias("revenue")
    )


def _with_last_touch(conversions: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Run a two-level as-of join that limits skew: each per-visitor sort covers one minute, or one row per minute."""
    timeline = stage(
        union_by_name(conversions, touchpoints)
        .groupBy(*VISITOR_KEY, "event_timestamp")
        .agg(
            F.min("touch").alias("touch"),
            count("revenue").alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("minute", periods_since_epoch("event_timestamp", 60))
    )
    visitor_minute_key = [*VISITOR_KEY, "minute"]
    last_touch = last("touch", ignorenulls=True)
    prior_minutes_window = (
        Window.partitionBy(*VISITOR_KEY)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conversion_minutes = (
        timeline.groupBy(visitor_minute_key)
        .agg(F.max("touch").alias("touch"), F.max("conversions").alias("conversions"))
        .withColumn("earlier_touch", last_touch.over(prior_minutes_window))
        .where("conversions > 0")
        .select(*visitor_minute_key, "earlier_touch")
    )
    minute_window = Window.partitionBy(visitor_minute_key).orderBy("event_timestamp")
    return (
        timeline.join(conversion_minutes, visitor_minute_key)
        .withColumn("touch", coalesce(last_touch.over(minute_window), "earlier_touch"))
        .where("conversions > 0")
    )
