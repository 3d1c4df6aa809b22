"""Sessionization and session-based reports.

Events can be heavily skewed toward one visitor, such as a crawler, so they are never sorted per visitor. They are
pre-aggregated into time slots as long as the session timeout. A visitor's events in one slot all belong to the same
session, and a visitor has at most 48 slots a day, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    first,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    trunc,
    unix_micros,
    when,
)

from spendloom.functions import events as event
from spendloom.functions.dates import (
    periods_since_epoch,
    add_seconds,
    start_of_day,
    to_utc_date,
)
from spendloom.functions.events import PROPERTY_KEY, VISITOR_KEY
from spendloom.functions.measures import (
    exact_sum,
    null_to_zero,
    safe_divide,
    sum_columns,
    zero_fill_columns,
)
from spendloom.primitives.copies import deduplicate
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage

TIMEOUT_SECONDS = 30 * 60

SESSION_COUNT_COLUMNS = ("events", "page_views", "conversions")
SESSION_ATTRIBUTES = ("channel", "landing_page", "device_category")

# The GA4 purchase funnel events, in order.
VIEW = "view_item"
CART = "add_to_cart"
CHECKOUT = "begin_checkout"
PURCHASE = "purchase"


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep daily shard events with a non-empty `user_pseudo_id`. Exact duplicates are not removed."""
    return events.where(event.in_daily_shard() & (col("user_pseudo_id") != ""))


def started_on_or_after(start_date: date | None) -> Column:
    """Return a predicate for sessions that started on or after `start_date`; always true if it is None."""
    return col("started_at") >= start_of_day(start_date) if start_date else lit(True)


def _time_slot() -> Column:
    return periods_since_epoch("event_timestamp", TIMEOUT_SECONDS).alias("slot")


def _with_time_slot(events: DataFrame) -> DataFrame:
    """Add `slot` only if it is missing, so that Spark can reuse any existing partitioning on it."""
    return events if "slot" in events.columns else events.select("*", _time_slot())


def deduplicate_events(events: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Deduplicate events on `dedup_keys`, partitioning by visitor and slot. The keys must include the timestamp."""
    return deduplicate(_with_time_slot(events), [*VISITOR_KEY, "slot"], dedup_keys)


def _with_session_number(intervals: DataFrame) -> DataFrame:
    """Assign a per-visitor `session` number to each activity interval (`started_at` to `ended_at`)."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at")
    latest_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_timeout = col("started_at") <= add_seconds(latest_end, TIMEOUT_SECONDS)
    with_start_flag = intervals.withColumn(
        "opens_session", ~within_timeout.eqNullSafe(True)
    )
    return with_start_flag.withColumn(
        "session", count_if("opens_session").over(visitor_window)
    )


def _aggregate_session_slots(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate events per visitor and slot, and assign each slot its `session` number."""
    bounds = (
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
    )
    return _with_session_number(
        _with_time_slot(events).groupBy(*VISITOR_KEY, "slot").agg(*bounds, *aggregates)
    )


def _aggregate_sessions(slots: DataFrame, *aggregates: Column) -> DataFrame:
    bounds = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    return (
        slots.groupBy(*VISITOR_KEY, "session").agg(*bounds, *aggregates).drop("session")
    )


def _count_aggregates() -> list[Column]:
    counts = (
        F.count("*"),
        count_if(event.has_event_name("page_view")),
        count_if(event.is_conversion()),
    )
    return [
        count.alias(name)
        for name, count in zip(SESSION_COUNT_COLUMNS, counts, strict=True)
    ]


def _earliest_non_null(name: str) -> Column:
    """Aggregate a column to its earliest non-null value in the slot, breaking ties by the smallest value."""
    return F.min(when(col(name).isNotNull(), struct("event_timestamp", name)))[
        name
    ].alias(name)


def _first_non_null_across_slots(name: str) -> Column:
    """Aggregate a column to its first non-null value. Ordering by `started_at` avoids shuffling the slot numbers."""
    return min_by(name, when(col(name).isNotNull(), col("started_at")))


def compute_session_counts(events: DataFrame) -> DataFrame:
    """Return each session's start, end and counts. Every input row is counted, so deduplicate the events first."""
    return _aggregate_sessions(
        _aggregate_session_slots(events, *_count_aggregates()),
        *sum_columns(SESSION_COUNT_COLUMNS),
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge `compute_session_counts` results for disjoint events where sessions overlap or are within the timeout."""
    return _aggregate_sessions(
        _with_session_number(partial_sessions), *sum_columns(SESSION_COUNT_COLUMNS)
    )


def _with_session_attributes(events: DataFrame) -> DataFrame:
    landing_page = when(event.has_event_name("page_view"), event.page())
    return filter_identified_events(events).withColumns(
        {"channel": event.channel(), "landing_page": landing_page}
    )


def _sessionize_with_attributes(events: DataFrame) -> DataFrame:
    slots = _aggregate_session_slots(
        events, *_count_aggregates(), *map(_earliest_non_null, SESSION_ATTRIBUTES)
    )
    sessions = _aggregate_sessions(
        slots,
        *sum_columns(SESSION_COUNT_COLUMNS),
        *(
            _first_non_null_across_slots(name).alias(name)
            for name in SESSION_ATTRIBUTES
        ),
    )
    return sessions.fillna({"channel": "direct"})


def build_sessions(events: DataFrame) -> DataFrame:
    """Sessionize exported events, adding counts, channel, landing page and device. Exact duplicates count once."""
    # Serializing the parameters to JSON keeps deduplication exact, and strings compare much faster than nested values.
    serialized_events = _with_session_attributes(events).withColumn(
        "event_params", to_json("event_params")
    )
    return _sessionize_with_attributes(
        deduplicate_events(serialized_events, events.columns)
    )


def build_session_outcomes(events: DataFrame) -> DataFrame:
    """Build sessions with attributes and a `converted` flag instead of counts, which avoids costly deduplication."""
    return (
        _sessionize_with_attributes(_with_session_attributes(events))
        .withColumn("converted", col("conversions") > 0)
        .drop(*SESSION_COUNT_COLUMNS)
    )


def build_funnel(events: DataFrame, since: date | None = None) -> DataFrame:
    """Count the sessions that reach view, cart, checkout and purchase in that order, per property and channel.

    Uses two aggregations instead of sorting each session's events. A session completes the funnel if its first cart
    after its first view is no later than its last checkout before its last purchase.
    """
    event_time = col("event_timestamp")

    def get_step_time(step: str, condition: Column | None = None) -> Column:
        return when(
            (
                event.has_event_name(step)
                if condition is None
                else event.has_event_name(step) & condition
            ),
            event_time,
        )

    events = filter_identified_events(events)
    session_window = Window.partitionBy(*VISITOR_KEY, "session")
    slots = _aggregate_session_slots(
        events.withColumn("channel", event.channel()),
        _earliest_non_null("channel"),
        F.min(get_step_time(VIEW)).alias("first_view"),
        F.max(get_step_time(PURCHASE)).alias("last_purchase"),
    )
    slots = stage(
        slots.select(
            *VISITOR_KEY,
            "slot",
            "session",
            "opens_session",
            coalesce(
                _first_non_null_across_slots("channel").over(session_window),
                lit("direct"),
            ).alias("channel"),
            F.min("first_view").over(session_window).alias("first_view"),
            F.max("last_purchase").over(session_window).alias("last_purchase"),
            F.min("started_at").over(session_window).alias("started_at"),
        ).where(started_on_or_after(since))
    )
    first_cart = F.min(get_step_time(CART, event_time >= col("first_view")))
    funnel_progress = (
        events.where(col("event_name").isin(CART, CHECKOUT))
        .select(*VISITOR_KEY, _time_slot(), "event_name", "event_timestamp")
        .join(slots.dropna(subset="first_view"), [*VISITOR_KEY, "slot"])
        .groupBy(*VISITOR_KEY, "session", "channel")
        .agg(
            first_cart.isNotNull().alias("carted"),
            (first_cart <= F.max(get_step_time(CHECKOUT))).alias("checked_out"),
            (
                first_cart
                <= F.max(get_step_time(CHECKOUT, event_time <= col("last_purchase")))
            ).alias("purchased"),
        )
    )
    session_starts = slots.where("opens_session").withColumns(
        {"sessions": lit(True), "viewed": isnotnull("first_view")}
    )
    counts = (
        count_if(name).alias(name)
        for name in ("sessions", "viewed", "carted", "checked_out", "purchased")
    )
    return (
        union_by_name(session_starts, funnel_progress)
        .groupBy(*PROPERTY_KEY, "channel")
        .agg(*counts)
    )


def build_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly visitor retention for cohorts defined by acquisition week and channel."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at")
    cohort_keys = (*PROPERTY_KEY, "cohort_week", "channel")
    visits = sessions.withColumn(
        "week", trunc(to_utc_date("started_at"), "week")
    ).select(
        *VISITOR_KEY,
        first("week").over(visitor_window).alias("cohort_week"),
        first("channel").over(visitor_window).alias("channel"),
        "week",
    )
    return (
        visits.distinct()
        .groupBy(
            *cohort_keys,
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", safe_divide("visitors", "cohort_size"))
    )


def build_page_report(events: DataFrame) -> DataFrame:
    """Aggregate views, visitors, engagement, entrances and exits per property and viewed page."""
    page_keys = [*PROPERTY_KEY, "page"]
    is_view = event.has_event_name("page_view") & isnotnull("page")
    derived_columns = {
        "page": event.page(),
        "engaged": event.get_event_param("engagement_time_msec")["int_value"],
    }
    distinct_events = (
        filter_identified_events(events)
        .withColumns(derived_columns | {"event_params": to_json("event_params")})
        .distinct()
    )
    events = stage(
        distinct_events.select(
            *VISITOR_KEY, "event_timestamp", "event_name", *derived_columns
        )
    )

    def get_first_view_by(sort_key: Column, name: str) -> Column:
        return F.min(when(is_view, struct(sort_key.alias("order"), "page"))).alias(name)

    event_micros = unix_micros("event_timestamp")
    converted = bool_or(event.is_conversion()).alias("converted")
    slots = _aggregate_session_slots(
        events,
        get_first_view_by(event_micros, "first"),
        get_first_view_by(-event_micros, "last"),
        converted,
    )
    entrance_exit_pages = array(F.min("first")["page"], F.min("last")["page"]).alias(
        "ends"
    )
    is_entrance = col("end") == 0
    entrance_exit_counts = (
        _aggregate_sessions(
            slots, entrance_exit_pages, bool_or("converted").alias("converted")
        )
        .select(*PROPERTY_KEY, "converted", posexplode("ends").alias("end", "page"))
        .groupBy(page_keys)
        .agg(
            count_if(is_entrance).alias("entrances"),
            count_if(~is_entrance).alias("exits"),
            count_if(is_entrance & col("converted")).alias("converted_entrances"),
        )
    )
    traffic = events.groupBy(page_keys).agg(
        count_if(is_view).alias("views"),
        count_distinct(when(is_view, col("user_pseudo_id"))).alias("visitors"),
        (null_to_zero(exact_sum("engaged")).cast("double") / 1000).alias(
            "engagement_seconds"
        ),
    )
    counts = zero_fill_columns(["entrances", "exits", "converted_entrances"])
    viewed_pages = traffic.where("views > 0").join(
        entrance_exit_counts, page_keys, "left"
    )
    return viewed_pages.select(
        *page_keys, "views", "visitors", *counts, "engagement_seconds"
    )
