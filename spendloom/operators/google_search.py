"""Expose landed Google data in the platform's nested schema so that Google Ads queries can run against it."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_variant_get,
)

from spendloom.functions.documents import with_typed_json
from spendloom.functions.ids import normalize_google_account_id
from spendloom.functions.measures import null_to_zero
from spendloom.functions.presets import DateRange, resolve_preset
from spendloom.operators.daily import get_latest_pull_per_day
from spendloom.operators.google_reports import ROW_FIELDS, pull_status
from spendloom.primitives.joins import join_summary
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.picking import last_per_key, union_by_name
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import (
    PULL_ORDER,
    Pulls,
    PullFilter,
    assemble_pulls,
    failure_message,
)
from spendloom.sources.report_bodies import GoogleRawJsonFormat

# Maps each Google report name to the resource name of its landed pages.
REPORT_RESOURCES = {"campaign": "daily", "customer": "account"}
MEDIA_RESOURCES = ("asset", "ad_group_ad", "ad_group_ad_asset_view")
RESOURCES = (*REPORT_RESOURCES, *MEDIA_RESOURCES)

# Fields that fall back to the account directory when missing from the raw row.
DIRECTORY_FIELDS = {
    "customer.currency_code": "currency_code",
    "customer.time_zone": "time_zone",
}

_FIELD_PATTERN = re.compile(r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*")
_FIELD_REFERENCE_PATTERN = re.compile(
    r"\b(?:customer|campaign|segments|metrics|bidding_strategy)\w*(?:\.[a-z_]\w*)+"
)
_DATE_FILTER_PATTERN = re.compile(
    r"""\b(?P<table>\w+\.)?segments\.date\s+
    (?:DURING\s+(?P<preset>\w+)|BETWEEN\s+['"](?P<start>[\d-]{10})['"]\s+AND\s+['"](?P<end>[\d-]{10})['"])""",
    re.IGNORECASE | re.VERBOSE,
)


def extract_resources(query: str) -> list[str]:
    """Return the resources a query selects from, so others can be skipped. Raises ValueError if there are none."""
    resources = [
        name
        for name in RESOURCES
        if re.search(rf"\b(FROM|JOIN)\s+{name}\b", query, re.IGNORECASE)
    ]
    if not resources:
        raise ValueError(f"The query must select from one of {', '.join(RESOURCES)}")
    return resources


def _parse_date_filter(date_filter: re.Match, as_of: date) -> DateRange:
    if date_filter["preset"]:
        return resolve_preset(date_filter["preset"], as_of)
    return DateRange(
        date.fromisoformat(date_filter["start"]), date.fromisoformat(date_filter["end"])
    )


def extract_pushdown_range(query: str, as_of: date) -> DateRange | None:
    """Return the date filter's range if the query is simple enough for safe predicate pushdown, otherwise None."""
    filters = list(_DATE_FILTER_PATTERN.finditer(query))
    keywords = re.findall(
        r"\b(?:SELECT|WHERE|OR|NOT|CASE|JOIN)\b|!(?!=)", query.upper()
    )
    is_simple_query = keywords == ["SELECT", "WHERE"] and re.search(
        r"(?i)\b(WHERE|AND)\s+segments\.date\b", query
    )
    return (
        _parse_date_filter(filters[0], as_of)
        if is_simple_query and len(filters) == 1
        else None
    )


def resolve_date_filters(query: str, as_of: date) -> str:
    """Rewrite Google date filters as Spark SQL predicates.

    Undated rows are totals for their pull's range and match only that exact range. An unknown preset raises ValueError.
    """

    def to_sql_predicate(date_filter: re.Match) -> str:
        date_range = _parse_date_filter(date_filter, as_of)
        segments = f"{date_filter['table'] or ''}segments"
        start = f"DATE '{date_range.start}'"
        end = f"DATE '{date_range.end}'"
        same_range = (
            f"{segments}.range_start = {start} AND {segments}.range_end = {end}"
        )
        return f"coalesce({segments}.date BETWEEN {start} AND {end}, {same_range})"

    return _DATE_FILTER_PATTERN.sub(to_sql_predicate, query)


def assemble_report_pulls(pages: DataFrame, pull_filter: PullFilter) -> Pulls:
    """Assemble the matching Google pulls with their known fields and the full raw row in `landed`."""
    return assemble_pulls(
        pages,
        pull_filter,
        fields=(*ROW_FIELDS, "landed"),
        formats={"google": GoogleRawJsonFormat()},
    )


def get_media_rows(
    resource: str, media: DataFrame, customer_ids: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of an ad or asset resource, optionally filtered to `customer_ids`."""
    rows = media.where(col("resource") == resource).withColumn(
        "account_id", normalize_google_account_id("account_id")
    )
    if customer_ids:
        rows = rows.where(
            col("account_id").isin(
                *(normalize_google_account_id(lit(raw_id)) for raw_id in customer_ids)
            )
        )
    customer = struct(col("account_id").alias("id"))
    return (
        rows.distinct()
        .withColumn("customer", customer)
        .drop("row_id", "account_id", "resource")
    )


def get_report_rows(
    resource: str, pulls: Pulls, directory: DataFrame, query: str
) -> DataFrame:
    """Return report rows with the known fields and any others the query references. `customer.id` is the account ID.

    'campaign' returns rows from the latest valid pull per date, and 'customer' returns undated rows from the latest
    valid pull per range. Extra metrics are doubles, other extra fields are strings, and missing values are null.
    """
    if resource == "campaign":
        rows = pulls.unjudged_rows().join(
            get_latest_pull_per_day(pulls), ["pull_id", "metric_date"], "left_semi"
        )
    else:
        rows = pulls.rows_of(pulls.current()).withColumn(
            "metric_date", lit(None).cast("date")
        )
    fields = {
        "customer.id": col("account_id"),
        "customer.descriptive_name": col("descriptive_name"),
        "campaign.id": col("campaign_id"),
        "campaign.name": col("campaign_name"),
        "segments.date": col("metric_date"),
        **{f"segments.{name}": col(name) for name in ("range_start", "range_end")},
        **{
            f"metrics.{name}": col(name)
            for name in ("impressions", "clicks", "cost_micros")
        },
        "metrics.conversions": col("conversions").cast("double"),
        "metrics.conversions_value": col("conversion_value").cast("double"),
    }
    if extra_fields := [
        name for name in _FIELD_REFERENCE_PATTERN.findall(query) if name not in fields
    ]:
        account_details = directory.select("account_id", *DIRECTORY_FIELDS.values())
        rows = _parse_raw_row(
            join_summary(rows, account_details, ["account_id"], "left")
        )
        fields |= {name: _extract_typed_field(name) for name in extra_fields}
    return rows.select(*_build_nested_columns(fields))


def _parse_raw_row(df: DataFrame) -> DataFrame:
    return with_typed_json(df, "landed", "landed")


def _extract_field(field: str) -> Column:
    """Extract a raw field as a string, serializing non-string values as JSON. Null or missing fields yield null."""
    raw_value = try_variant_get("landed", f"$.{field}", "string")
    return (
        coalesce(raw_value, DIRECTORY_FIELDS[field])
        if field in DIRECTORY_FIELDS
        else raw_value
    )


def _extract_typed_field(field: str) -> Column:
    return (
        _extract_field(field).try_cast("double")
        if field.startswith("metrics.")
        else _extract_field(field)
    )


def _build_nested_columns(fields: dict[str, Column]) -> list[Column]:
    """Build nested struct columns from a mapping of dotted field paths to values."""
    groups: dict[str, dict[str, Column]] = {}
    for name, value in fields.items():
        head, _, rest = name.partition(".")
        groups.setdefault(head, {})[rest] = value

    def build_column(group: dict[str, Column]) -> Column:
        leaf_value = group.pop("", None)
        return struct(*_build_nested_columns(group)) if group else leaf_value

    return [build_column(group).alias(head) for head, group in groups.items()]


def get_account_outcomes(accounts: DataFrame, pulls: Pulls) -> DataFrame:
    """Return each account with the `status`, `row_count`, `error` and `pull_id` of its latest pull."""
    latest_pulls = last_per_key(pulls.verdicts(), ["account_id"], PULL_ORDER)
    return accounts.join(latest_pulls, "account_id", "left").select(
        *accounts.columns,
        pull_status(),
        null_to_zero("row_count").alias("row_count"),
        failure_message().alias("error"),
        "pull_id",
    )


def validate_fields(fields: Iterable[str]) -> None:
    """Raise ValueError unless every entry is a well-formed field name, such as `campaign.status`."""
    if invalid_fields := [
        field for field in fields if not _FIELD_PATTERN.fullmatch(field)
    ]:
        raise ValueError(f"These are not names of fields: {', '.join(invalid_fields)}")


def query_field_values(
    outcomes: DataFrame,
    pulls: Pulls,
    fields: Sequence[str],
    where: str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the report rows for `get_account_outcomes` to one row per field. Empty accounts get a placeholder row.

    `where` and `order_by` are Spark SQL over any fields, with numeric metrics. They recompute `row_no` and `row_count`.
    """
    rows = (
        pulls.numbered_rows()
        .select("pull_id", "row_no", "landed")
        .join(outcomes, "pull_id")
    )
    rows = _parse_raw_row(rows)
    if where or order_by:
        referenced_fields = {
            name: _extract_typed_field(name)
            for name in _FIELD_REFERENCE_PATTERN.findall(
                " ".join([where or "", *order_by])
            )
        }
        filtered = rows.select("*", *_build_nested_columns(referenced_fields)).where(
            where or "true"
        )
        ordered = with_row_number(
            filtered, ["account_id"], [*map(expr, order_by), "row_no"]
        )
        counts = stage(
            filtered.groupBy("account_id").agg(count("*").alias("row_count"))
        )
        rows = (
            ordered.drop("row_count")
            .join(counts, "account_id")
            .withColumn("row_no", col("position"))
        )
        outcomes = (
            outcomes.drop("row_count")
            .join(counts, "account_id", "left")
            .fillna({"row_count": 0})
        )
    field_structs = (
        struct(lit(name).alias("field"), _extract_field(name).alias("value"))
        for name in dict.fromkeys(fields)
    )
    unpivoted = rows.select(
        "account_id",
        "row_no",
        inline(array(*field_structs)),
        "status",
        "row_count",
        "error",
    )
    placeholders = outcomes.where("row_count = 0").withColumns(
        {"row_no": lit(0), "field": lit("")}
    )
    return union_by_name(unpivoted, placeholders).select(unpivoted.columns)
