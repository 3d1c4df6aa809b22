"""Normalization of account ids and source names, which arrive in inconsistent formats."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when

from spendloom.functions.text import (
    ColumnOrName,
    as_column,
    first_non_empty,
    trim_and_lower,
    null_to_empty,
    extract_urn_id,
    trim_and_unquote,
    trim_whitespace,
)

# The prefix that each platform's API expects on a normalized account id.
API_PREFIXES = {"google": "", "meta": "act_", "linkedin": "urn:li:sponsoredAccount:"}


def select_by_source(
    source: ColumnOrName, exprs_by_source: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that selects the value for the row's source, or null for an unmapped source."""
    source = as_column(source)
    (first_name, first_expr), *remaining = exprs_by_source.items()
    case_expr = when(source == first_name, first_expr)
    for name, expr in remaining:
        case_expr = case_expr.when(source == name, expr)
    return case_expr


def normalize_google_account_id(raw_id: ColumnOrName) -> Column:
    """`111-222-3333` becomes `1112223333`."""
    return null_to_empty(replace(trim_whitespace(raw_id), lit("-")))


def normalize_meta_account_id(raw_id: ColumnOrName) -> Column:
    """Strip the case-insensitive `act_` prefix, so `act_42` becomes `42`."""
    return extract_urn_id(regexp_replace(trim_whitespace(raw_id), r"(?i)\Aact_", ""))


def normalize_linkedin_account_id(raw_id: ColumnOrName) -> Column:
    """`urn:li:sponsoredAccount:42` becomes `42`."""
    return extract_urn_id(raw_id)


def normalize_account_id(source: ColumnOrName, raw_id: ColumnOrName) -> Column:
    """Normalize an account id from the given source to its warehouse form, or "" if no id remains."""
    return select_by_source(
        source,
        {
            "google": normalize_google_account_id(raw_id),
            "meta": normalize_meta_account_id(raw_id),
        },
    ).otherwise(extract_urn_id(raw_id))


def to_api_account_id(platform: ColumnOrName, account_id: ColumnOrName) -> Column:
    """Format a normalized account id for the platform's API."""
    return concat(
        select_by_source(
            platform, {name: lit(prefix) for name, prefix in API_PREFIXES.items()}
        ),
        account_id,
    )


def resolve_property_account_id(
    explicit_id: ColumnOrName, dataset: ColumnOrName
) -> Column:
    """Return a GA4 property's warehouse account id: the explicit id, falling back to the number in its dataset name."""
    return first_non_empty(
        trim_and_unquote(explicit_id), regexp_replace(dataset, r"\Aanalytics_", "")
    )


def normalize_source_filter(source: ColumnOrName) -> Column:
    """Normalize the source filter of a warehouse read. Unknown names default to linkedin."""
    name = trim_and_lower(source)
    return when(name.isin("google", "ga4", "meta"), name).otherwise("linkedin")
