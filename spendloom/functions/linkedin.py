"""LinkedIn's analytics fields, URNs and run schedules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    forall,
    format_string,
    lower,
    transform,
    try_variant_get,
    when,
)

from spendloom.functions.dates import SECONDS_PER_DAY, date_from_parts
from spendloom.functions.documents import variant_to_number, extract_string_values
from spendloom.functions.evaluation import bind_once
from spendloom.functions.text import (
    ColumnOrName,
    null_to_empty,
    extract_urn_id,
    trim_whitespace,
)

# Candidate fields for an analytics row's cost and conversion value, in order of precedence.
COST_FIELDS = ("costInUsd", "costInLocalCurrency", "spend", "totalSpend")
VALUE_FIELDS = ("conversionValueInUsd", "conversionValue")

# Fields that are summed to get an analytics row's conversions.
CONVERSION_FIELDS = (
    "conversions",
    "externalWebsiteConversions",
    "viralExternalWebsiteConversions",
    "leadGenerationMailContactInfoShares",
    "oneClickLeadFormOpens",
    "oneClickLeads",
    "opens",
)

# Substrings that identify a pivot URN's entity level. The campaign marker also matches campaign group URNs.
PIVOT_MARKERS = {
    "campaign_group": "sponsoredCampaignGroup",
    "campaign": "sponsoredCampaign",
    "creative": "sponsoredCreative",
}

_URN_PREFIX = "urn:li:"
_DATE_PARTS = ("year", "month", "day")
_MILLIS_AT_YEAR_10000 = 253_402_300_800_000


def parse_analytics_date(date_range: Column) -> Column:
    """Parse an analytics row's date from `dateRange.start`, or from `dateRange` itself if `start` is null."""
    start = date_range["start"]
    return when(
        start.isNotNull(), date_from_parts(*(start[part] for part in _DATE_PARTS))
    ).otherwise(date_from_parts(*(date_range[part] for part in _DATE_PARTS)))


def extract_pivot_ids(pivot_values: ColumnOrName, level: str) -> Column:
    """Extract the non-empty ids for an entity level from a row's pivot URNs, keeping duplicates."""
    urns = F.filter(pivot_values, lambda urn: urn.contains(PIVOT_MARKERS[level]))
    return array_remove(transform(urns, lambda urn: extract_urn_id(urn)), "")


def conversion_measures_if_supported(is_supported: Column) -> dict[str, Column]:
    """Return both conversion measures, set to 0 where the response's API version does not report conversions."""
    return {
        name: when(is_supported, col(name)).otherwise(0)
        for name in ("conversions", "conversion_value")
    }


def parse_schedule_date(value: Column) -> Column:
    """Format a run schedule's start or end as YYYY-MM-DD, or return "" if the variant contains no date.

    LinkedIn sends either epoch milliseconds or a year/month/day object. The object is formatted as is, even if it is
    not a valid calendar date.
    """

    def format_parts(parts: Column) -> Column:
        return when(
            forall(parts, lambda part: part != 0),
            format_string("%04d-%02d-%02d", *_unpack_array(parts, 3)),
        )

    def format_millis(millis: Column) -> Column:
        day = date_from_unix_date(floor(millis / (1000 * SECONDS_PER_DAY)).cast("int"))
        return when((millis > 0) & (millis < _MILLIS_AT_YEAR_10000), day.cast("string"))

    fields = F.array(
        *(try_variant_get(value, f"$.{part}", "variant") for part in _DATE_PARTS)
    )
    date_parts = transform(fields, lambda field: variant_to_number(field, "bigint"))
    return null_to_empty(
        coalesce(
            bind_once(variant_to_number(value), format_millis),
            bind_once(date_parts, format_parts),
        )
    )


def _unpack_array(array: Column, count: int) -> list[Column]:
    return [array[i] for i in range(count)]


def media_type(urn: ColumnOrName) -> Column:
    """Return 'video' or 'image' for a media URN, or null for any other URN."""
    lowercase_urn = lower(urn)
    return when(lowercase_urn.contains(":video:"), "video").when(
        lowercase_urn.rlike(":(image|digitalmediaasset):"), "image"
    )


def extract_media_urns(document: Column) -> Column:
    """Extract the distinct video and image URNs that appear as whole string values at any depth of a variant."""
    candidates = transform(
        extract_string_values(document, containing=_URN_PREFIX),
        lambda text: trim_whitespace(text),
    )
    urns = F.filter(
        candidates,
        lambda text: text.startswith(_URN_PREFIX) & media_type(text).isNotNull(),
    )
    return coalesce(array_distinct(urns), F.array())


def extract_creative_media_urns(creative: Column) -> Column:
    """Extract the media URNs from a creative's `content` and `inlineContent`, both read as maps of variants."""
    return extract_media_urns(F.array(creative["content"], creative["inlineContent"]))
