"""Jobs that read the unified table and check its completeness."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.functions.presets import DateRange, resolve_preset
from spendloom.jobs import job
from spendloom.operators import coverage, reads, snapshots
from spendloom.plans import inputs
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.sources.requests import parse_valid_requests
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import SNAPSHOTS, Warehouse


def _load_registered_ad_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_client_accounts(spark, data_dir).withColumnRenamed(
        "platform", "source"
    )


def _resolve_date_range(
    preset: str, from_date: date | None, to_date: date | None, as_of: date
) -> DateRange:
    default_range = resolve_preset(preset, as_of)
    return DateRange(from_date or default_range.start, to_date or default_range.end)


@job
def warehouse_metrics_page(
    spark: SparkSession,
    data_dir: str,
    *,
    from_date: date | None = None,
    to_date: date | None = None,
    source: str | None = None,
    account_id: str | None = None,
    limit: int = reads.DEFAULT_LIMIT,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read one page of daily metrics by date, source and account. The date range defaults to the last 30 days.

    The limit is clamped between 1 and 20,000. A reversed range raises ValueError.
    """
    days = _resolve_date_range("LAST_30_DAYS", from_date, to_date, as_of)
    metrics = inputs.daily_metrics(spark, data_dir, warehouse_dir, days)
    return reads.get_metrics_page(
        metrics, days.start, days.end, source, account_id, limit
    )


@job
def warehouse_metrics_reads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Serve all logged `warehouse.metrics` requests at once, each as `warehouse_metrics_page` would.

    One row per request and row of its page, with `position` from 1. Requests with missing, impossible or reversed dates
    go to the side output `rejected_reads` with the reason.
    """
    requests = parse_valid_requests(
        read_table(spark, data_dir, "service_requests"), "warehouse.metrics"
    )
    parsed = stage(reads.parse_read_requests(requests))
    with Warehouse(spark, warehouse_dir).writing(
        "rejected_reads", parsed.select("request_id", "rejection").dropna()
    ):
        return reads.get_metrics_pages(
            partial(inputs.daily_metrics, spark, data_dir, warehouse_dir), parsed
        )


@job
def warehouse_source_status(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row of warehouse counts: daily rows in total and per source, and stored snapshots."""
    requests = snapshots.with_fingerprint(
        read_table(spark, data_dir, "service_requests")
    )
    logged_keys = (
        snapshots.filter_cacheable_requests(requests)
        .select(*snapshots.SNAPSHOT_KEY)
        .distinct()
    )
    stored_snapshots = inputs.read_table_or_fallback(
        logged_keys, SNAPSHOTS, warehouse_dir
    )
    return coverage.count_warehouse_rows(
        inputs.daily_metrics(spark, data_dir, warehouse_dir), stored_snapshots
    )


@job
def account_date_coverage(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the date coverage of each account's stored history.

    One row per account with its first date, last date and day count. Registered accounts without data are included.
    """
    site_accounts = inputs.load_client_properties(spark, data_dir).withColumn(
        "source", lit("ga4")
    )
    registered_accounts = union_by_name(
        _load_registered_ad_accounts(spark, data_dir), site_accounts
    )
    return coverage.compute_date_coverage(
        inputs.daily_metrics(spark, data_dir, warehouse_dir), registered_accounts
    )


@job
def fill_date_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    from_date: date | None = None,
    to_date: date | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return a gap-filled daily series of every stored account and registered ad account, for charting.

    The date range defaults to the last 90 days; a reversed range returns no rows. Missing days are zero-filled and have
    `filled` set to true.
    """
    metrics = inputs.daily_metrics(spark, data_dir, warehouse_dir)
    accounts = union_by_name(metrics, _load_registered_ad_accounts(spark, data_dir))
    return coverage.fill_missing_days(
        metrics,
        accounts,
        _resolve_date_range("LAST_90_DAYS", from_date, to_date, as_of),
    )


@job
def backfill_gap_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List the date gaps to backfill in each account's history.

    One row per contiguous range of missing days between the account's first date and `as_of`. `preset` is the shortest
    trailing preset that reaches back to the gap, or null if none does.
    """
    return coverage.find_date_gaps(
        inputs.daily_metrics(spark, data_dir, warehouse_dir), as_of
    )
