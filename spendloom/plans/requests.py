"""Jobs that process the reporting service's request log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_contains_key

from spendloom.functions.dates import to_utc_date
from spendloom.functions.presets import PRESETS, resolve_preset
from spendloom.jobs import job
from spendloom.operators import linkedin_reports, meta_reports, snapshots
from spendloom.operators.reports import find_available_reports
from spendloom.operators.request_answers import (
    CHILD_REPORT_ROUTES,
    compute_filtered_totals,
    with_date_range,
)
from spendloom.operators.snapshots import DEFAULT_TTL_SECONDS
from spendloom.plans import inputs
from spendloom.primitives.picking import union_with_label
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import PullFilter
from spendloom.sources.requests import parse_valid_requests
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import SNAPSHOTS, Warehouse


def _load_fingerprinted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.with_fingerprint(read_table(spark, data_dir, "service_requests"))


@job
def resolve_date_presets(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Resolve each logged request's date preset to a date range as of the request date.

    Returns one row per valid request with a `date_range` argument. An unknown preset falls back to the last 30 days
    with `known` set to false, or raises ValueError if `strict` is set.
    """
    requests = parse_valid_requests(read_table(spark, data_dir, "service_requests"))
    requests_with_preset = requests.where(map_contains_key("arguments", "date_range"))
    resolved_requests = with_date_range(
        requests_with_preset, to_utc_date("requested_at"), strict
    )
    return resolved_requests.select(
        "request_id", "as_of", "preset", "known", "range_start", "range_end"
    )


@job
def request_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint logged requests to identify duplicates regardless of JSON key order, whitespace or escaping.

    Returns one row per request, with its canonical JSON and `request_key`, the SHA-256 hash of that JSON and the route.
    Both are null if the request is not a JSON object.
    """
    return _load_fingerprinted_requests(spark, data_dir).select(
        "request_id", "route", "canonical_json", "request_key"
    )


@job
def upsert_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttl: int = DEFAULT_TTL_SECONDS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cache the latest successful response to each distinct request to avoid refetching it.

    Returns the snapshot table: one row per route and request key, with its expiry time. Failed or older responses
    never overwrite a snapshot. Changes are appended and later compacted by `compact_warehouse`.
    """
    latest_snapshots = snapshots.get_latest_snapshots(
        _load_fingerprinted_requests(spark, data_dir), default_ttl
    )
    table = Warehouse(spark, warehouse_dir).table(SNAPSHOTS)
    table.create()
    table.append_newer(latest_snapshots)
    return table.read()


@job
def fresh_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttl: int = DEFAULT_TTL_SECONDS,
    now: datetime | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Check whether each logged request can be served from an unexpired snapshot.

    `state` is 'fresh' (with the cached response), 'stale' or 'missing'. Snapshots are read from the warehouse if
    `upsert_snapshots` has written any, and otherwise derived from the request log. Distinct requests without a fresh
    snapshot are written to the side output `requests_to_fetch`.
    """
    requests = stage(
        _load_fingerprinted_requests(spark, data_dir).drop("request_json", "error")
    )
    latest_snapshots = inputs.read_table_or_fallback(
        snapshots.get_latest_snapshots(requests, default_ttl), SNAPSHOTS, warehouse_dir
    )
    Warehouse(spark, warehouse_dir).side_output(
        "requests_to_fetch",
        snapshots.requests_to_fetch(latest_snapshots, requests, now),
    )
    return snapshots.look_up_cached_responses(latest_snapshots, requests, now)


@job
def campaign_filtered_totals(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute the totals for all logged Meta ad set and LinkedIn creative requests.

    Returns one row per parseable request. `outcome` is 'invalid' for an unknown preset or missing account, 'no_data' if
    its date range has no valid pull, and otherwise 'ok', with the totals for its account or campaign.
    """
    date_ranges = [resolve_preset(preset, as_of) for preset in PRESETS]
    pulls = inputs.load_pulls(
        spark,
        data_dir,
        PullFilter(["meta"], ["adset"], date_ranges),
        PullFilter(["linkedin"], ["creative"], date_ranges),
        fields=(*meta_reports.ADSET_FIELDS, *linkedin_reports.PIVOT_FIELDS),
    )
    meta_pulls = pulls.only("meta", "adset")
    linkedin_pulls = pulls.only("linkedin", "creative")
    records = inputs.linkedin_records(spark, data_dir, "creative")
    reports = {
        "meta": find_available_reports(meta_pulls, ["adset"]),
        "linkedin": find_available_reports(linkedin_pulls, ["creative"]),
    }
    child_rows = {
        "meta": meta_reports.get_insight_rows(meta_pulls, reports["meta"], "adset"),
        "linkedin": linkedin_reports.get_creative_rows(
            linkedin_pulls, reports["linkedin"], records
        ),
    }
    requests = parse_valid_requests(
        read_table(spark, data_dir, "service_requests"), *CHILD_REPORT_ROUTES
    )
    resolved_requests = with_date_range(requests, lit(as_of))
    return compute_filtered_totals(
        resolved_requests,
        union_with_label("platform", reports),
        union_with_label("platform", child_rows),
    )
