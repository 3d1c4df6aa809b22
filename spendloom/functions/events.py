"""Field extractors and predicates for exported GA4 events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count_if,
    get,
    lit,
    substring_index,
)

from spendloom.functions.dates import parse_compact_date
from spendloom.functions.presets import DateRange
from spendloom.functions.text import trim_and_lower, non_empty, null_to_empty

PROPERTY_KEY = ("project", "dataset")
VISITOR_KEY = (*PROPERTY_KEY, "user_pseudo_id")

# The GA4 events that count as conversions.
CONVERSION_EVENTS = ("purchase", "generate_lead", "sign_up", "form_submit")


def has_event_name(event_name: str) -> Column:
    """Check whether the event name matches exactly."""
    return col("event_name") == event_name


def is_conversion() -> Column:
    """Check whether the event is a conversion."""
    return col("event_name").isin(*CONVERSION_EVENTS)


def traffic_aggregates() -> list[Column]:
    """Return aggregates that map site traffic to warehouse measures: sessions to clicks, page views to impressions."""
    return [
        count_if(has_event_name("session_start")).alias("clicks"),
        count_if(has_event_name("page_view")).alias("impressions"),
        count_if(is_conversion()).alias("conversions"),
    ]


def shard_date() -> Column:
    """Return the date of the event's shard, or null for an intraday shard."""
    return parse_compact_date("table_suffix")


def in_daily_shard() -> Column:
    """Check whether the event is in a completed daily shard. The string range lets the scan prune intraday shards."""
    return (
        col("table_suffix").between("00010101", "99991231") & shard_date().isNotNull()
    )


def in_shard_range(date_range: DateRange) -> Column:
    """Check whether the event's shard is in the date range, comparing strings to allow predicate pushdown."""
    return col("table_suffix").between(
        f"{date_range.start:%Y%m%d}", f"{date_range.end:%Y%m%d}"
    )


def get_event_param(key: str) -> Column:
    """Return the value struct of the first event parameter with this key, or null."""
    position = array_position("event_params.key", key).cast("int")
    return get("event_params", position - 1)["value"]


def page() -> Column:
    """Return the event's page URL without its query string and fragment, or null."""
    location = get_event_param("page_location")["string_value"]
    return non_empty(substring_index(substring_index(location, "?", 1), "#", 1))


def channel() -> Column:
    """Return the `source/medium` of an event that starts a session, or null."""
    source = non_empty(trim_and_lower("traffic_source.source"))
    return concat(
        source, lit("/"), null_to_empty(trim_and_lower("traffic_source.medium"))
    )
