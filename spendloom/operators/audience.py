"""Identity resolution, visitor reach, top pages and data quality checks for the event export."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    to_json,
    try_divide,
    when,
)

from spendloom.functions import events as event
from spendloom.functions.dates import parse_compact_date
from spendloom.functions.events import PROPERTY_KEY
from spendloom.functions.measures import null_to_zero
from spendloom.functions.presets import DateRange
from spendloom.functions.text import non_empty
from spendloom.operators.sessions import filter_identified_events
from spendloom.primitives.components import assign_components

REACH_WINDOW_DAYS = (1, 7, 30)

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_PRECISION = 14

# A frequent-items sketch with m slots has a maximum error of 3.5 / m of the total. Using this value divided by
# `min_share` as m keeps the error below a quarter of `min_share`.
_SKETCH_SLOTS_PER_PAGE = 15
_MIN_PAGE_SHARE = 0.0001


def resolve_identities(events: DataFrame) -> DataFrame:
    """Cluster the browsers in each property into connected components linked by shared logins."""
    logins = filter_identified_events(events).withColumn("login", non_empty("user_id"))
    clusters = assign_components(
        logins, PROPERTY_KEY, member="user_pseudo_id", tie="login"
    )
    return clusters.withColumnsRenamed(
        {"first_member": "cluster_id", "members": "browsers", "ties": "logins"}
    )


def estimate_visitor_reach(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Estimate distinct visitors per property over rolling 1, 7 and 30-day windows ending on each date in the range.

    Events are read once into a sketch per property and day; the windows are unions of those sketches.
    """
    input_range = DateRange(
        date_range.start - timedelta(max(REACH_WINDOW_DAYS) - 1), date_range.end
    )
    dated_events = (
        filter_identified_events(events)
        .withColumn("day", parse_compact_date("event_date"))
        .dropna(subset="day")
    )
    # Group out-of-range events under a null day, so properties with no events in any window still report zeros.
    sketches = dated_events.groupBy(
        *PROPERTY_KEY, when(input_range.holds("day"), col("day")).alias("day")
    ).agg(hll_sketch_agg("user_pseudo_id", _SKETCH_PRECISION).alias("sketch"))
    age_days = datediff("metric_date", "day")
    unions = {
        length: hll_union_agg(when(age_days.between(0, length - 1), col("sketch")))
        for length in REACH_WINDOW_DAYS
    }
    return (
        sketches.withColumn("metric_date", explode(date_range.days()))
        .groupBy(*PROPERTY_KEY, "metric_date")
        .agg(
            *(
                hll_sketch_estimate(union).alias(f"visitors_{length}d")
                for length, union in unions.items()
            )
        )
    )


def find_top_pages(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find pages with at least `min_share` of their property's page views, using one bounded sketch per property.

    The sketch never underestimates, so no qualifying page is missed, and it overestimates by less than `min_share` / 4.
    """
    if not _MIN_PAGE_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must be between {_MIN_PAGE_SHARE} and 1, not {min_share}"
        )
    top_pages = expr(
        f"approx_top_k(page, {int(2 / min_share)}, {int(_SKETCH_SLOTS_PER_PAGE / min_share)})"
    )
    page_views = events.where(
        event.has_event_name("page_view") & event.in_daily_shard()
    ).withColumn("page", event.page())
    return (
        page_views.groupBy(*PROPERTY_KEY)
        .agg(top_pages.alias("leaders"), count("page").alias("total_views"))
        .select(*PROPERTY_KEY, inline("leaders").alias("page", "views"), "total_views")
        .where(
            col("page").isNotNull() & (try_divide("views", "total_views") >= min_share)
        )
    )


def audit_shards(events: DataFrame) -> DataFrame:
    """Count total rows, distinct rows, invalid dates and late-arriving rows per property and daily shard."""
    serialized = events.withColumn("event_params", to_json("event_params"))
    row_counts = serialized.groupBy(serialized.columns).agg(count("*").alias("copies"))
    daily_counts = row_counts.groupBy(*PROPERTY_KEY, "table_suffix", "event_date").agg(
        F.sum("copies").alias("copies"), count("*").alias("originals")
    )
    days_late = datediff(event.shard_date(), parse_compact_date("event_date"))
    return daily_counts.groupBy(
        *PROPERTY_KEY, event.shard_date().alias("shard_date")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum("originals").alias("distinct_rows"),
        null_to_zero(F.sum(when(days_late.isNull(), col("copies")))).alias(
            "invalid_dates"
        ),
        null_to_zero(F.sum(when(days_late > 0, col("copies")))).alias("late_rows"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )
