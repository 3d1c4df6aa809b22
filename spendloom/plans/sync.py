"""Jobs that sync the daily series of all four sources into the unified table `metrics_daily`."""

import logging
from contextlib import AbstractContextManager
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, left, lit

from spendloom.functions.measures import MEASURES
from spendloom.functions.presets import DEFAULT_PRESET, DateRange, resolve_preset
from spendloom.jobs import job
from spendloom.operators import daily, linkedin_reports, meta_reports, registries
from spendloom.operators.coverage import count_pending_changes, summarize_sync
from spendloom.operators.directories import PLATFORM_ACCOUNT_KEY
from spendloom.operators.reports import find_available_reports
from spendloom.plans import inputs
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.picking import union_with_label, last_per_key, union_by_name
from spendloom.primitives.scratch import stage
from spendloom.settings import AD_SOURCES, MAX_ERROR_LENGTH
from spendloom.sources.pulls import Pulls, PullFilter, failure_message, is_valid_pull
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import METRICS_DAILY, Warehouse

log = logging.getLogger(__name__)

_REPORTED_PLATFORMS = ("meta", "linkedin")
_REPORT_LEVELS = ("account", "campaign")


def _opening(warehouse: Warehouse, data_dir: str) -> AbstractContextManager:
    """Seed a new warehouse from the input table `metrics_daily`, concurrently with the `with` block."""
    return meanwhile(
        warehouse.table(METRICS_DAILY).seed,
        read_table(warehouse.spark, data_dir, "metrics_daily"),
    )


def _upsert_source(warehouse: Warehouse, source: str, series: DataFrame) -> DataFrame:
    """Upsert one source's series, write the side output `<source>_sync_summary` and return the source's rows."""
    table = warehouse.table(METRICS_DAILY)
    upserted = table.upsert(series)
    stored = table.read(source=[source])
    warehouse.side_output(f"{source}_sync_summary", summarize_sync(upserted, stored))
    return stored.drop("source", "pull_id")


def _sync_platform(
    warehouse: Warehouse,
    data_dir: str,
    platform: str,
    account_id: str | None,
    preset: str | None,
    as_of: date,
) -> DataFrame:
    """Sync one ad platform, writing its invalid pulls to the side output `<platform>_pulls_set_aside`."""
    days = resolve_preset(preset, as_of) if preset else None
    pull_filter = PullFilter(
        [platform], ["daily"], overlapping=days, accounts=account_id
    )
    with _opening(warehouse, data_dir):
        pulls = inputs.load_pulls(
            warehouse.spark, data_dir, pull_filter, fields=daily.SERIES_FIELDS
        )
    with warehouse.writing(f"{platform}_pulls_set_aside", pulls.set_aside()):
        return _upsert_source(
            warehouse,
            platform,
            daily.to_warehouse_schema(daily.get_latest_daily_metrics(pulls, days)),
        )


@job
def google_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert Google's daily metrics into the unified table, summing across campaigns per day.

    The latest valid pull that covers a day overwrites the stored day, with zeros if it has no rows for it. Without an
    account or preset, every account and landed day is synced. Returns all Google rows after the sync. The side outputs
    are `google_sync_summary` and `google_pulls_set_aside`.
    """
    return _sync_platform(
        Warehouse(spark, warehouse_dir), data_dir, "google", account_id, preset, as_of
    )


@job
def meta_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert Meta's daily metrics into the unified table, keeping a pull's last row per day.

    The latest valid pull that covers a day overwrites the stored day, with zeros if it has no rows for it. Without an
    account or preset, every account and landed day is synced. Returns all Meta rows after the sync. The side outputs
    are `meta_sync_summary` and `meta_pulls_set_aside`.
    """
    return _sync_platform(
        Warehouse(spark, warehouse_dir), data_dir, "meta", account_id, preset, as_of
    )


@job
def linkedin_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert LinkedIn's daily metrics into the unified table, summing rows per day.

    The latest valid pull that covers a day overwrites the stored day, with zeros if it has no rows for it. Without an
    account or preset, every account and landed day is synced. Returns all LinkedIn rows after the sync. The side
    outputs are `linkedin_sync_summary` and `linkedin_pulls_set_aside`.
    """
    return _sync_platform(
        Warehouse(spark, warehouse_dir), data_dir, "linkedin", account_id, preset, as_of
    )


@job
def ga4_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    client_key: str | None = None,
    project: str | None = None,
    dataset: str | None = None,
    account_id: str | None = None,
    stored_events: bool = False,
    preset: str = DEFAULT_PRESET,
    now: datetime | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert daily site traffic into the unified table, mapping sessions to clicks and page views to impressions.

    Every registered property is synced, unless one is selected by `client_key`, or by `project` and `dataset` with an
    optional `account_id`. Only shards in the preset's date range are read, and a day without events is stored as zeros.
    With `stored_events`, events are read from the warehouse's event table, so `load_event_shards` must have run first.
    Returns all GA4 rows after the sync. The side output is `ga4_sync_summary`.
    """
    days = resolve_preset(preset, now.date())
    registry = read_table(spark, data_dir, "property_registry")
    if client_key or project or dataset or account_id:
        targets = registries.resolve_event_target(
            registry, client_key, project, dataset, account_id
        )
    else:
        targets = _get_site_accounts(registry)
    events = inputs.load_site_events(
        spark, data_dir, warehouse_dir if stored_events else None
    )
    series = daily.build_event_series(events, targets, days)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(METRICS_DAILY).seed(read_table(spark, data_dir, "metrics_daily"))
    return _upsert_source(warehouse, "ga4", series.withColumn("synced_at", lit(now)))


def _get_site_accounts(registry: DataFrame) -> DataFrame:
    """Deduplicate properties by warehouse account, keeping the last registry entry."""
    return last_per_key(
        registries.get_property_targets(registry), ["account_id"], ["entry_no"]
    )


def _load_source_series(
    spark: SparkSession, data_dir: str, days: DateRange
) -> DataFrame:
    """Load all four sources' series for the date range from landed pages and events. GA4 rows have no `synced_at`."""
    pull_filter = PullFilter(AD_SOURCES, ["daily"], overlapping=days)
    pulls = inputs.load_pulls(spark, data_dir, pull_filter, fields=daily.SERIES_FIELDS)
    site_accounts = _get_site_accounts(read_table(spark, data_dir, "property_registry"))
    return union_by_name(
        daily.to_warehouse_schema(daily.get_latest_daily_metrics(pulls, days)),
        daily.build_event_series(
            read_table(spark, data_dir, "web_events"), site_accounts, days
        ),
    )


@job
def unified_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Return recent daily metrics from all four sources in a common schema, without accessing the warehouse.

    One row per source, account and day. For ad sources, `pull_id` identifies the originating pull. A day covered by a
    valid pull but with no ad delivery has zeros, whereas a day that no valid pull covers is unknown and has no row.
    """
    series = _load_source_series(spark, data_dir, resolve_preset(preset, as_of))
    return series.select("source", "account_id", "metric_date", *MEASURES, "pull_id")


@job
def unified_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    now: datetime | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Sync all four sources into the unified table in one write, and report each account's synced days and coverage.

    Stores the same rows as the four per-source syncs over the same date range, but reads the pages and rewrites each
    week only once.
    """
    days = resolve_preset(preset, now.date())
    warehouse = Warehouse(spark, warehouse_dir)
    with _opening(warehouse, data_dir):
        series = _load_source_series(spark, data_dir, days)
    table = warehouse.table(METRICS_DAILY)
    upserted = table.upsert(
        series.withColumn("synced_at", coalesce("synced_at", lit(now)))
    )
    return summarize_sync(upserted, table.read())


@job
def warehouse_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Dry-run a sync, reporting per account how many days would be inserted or updated, and the metric deltas."""
    days = resolve_preset(preset, as_of)
    stored = inputs.daily_metrics(spark, data_dir, warehouse_dir, days)
    return count_pending_changes(_load_source_series(spark, data_dir, days), stored)


@job
def report_write_through(
    spark: SparkSession,
    data_dir: str,
    *,
    store: bool = True,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the Meta and LinkedIn campaign reports, and upsert the daily metrics of the reported accounts.

    The reports are the side outputs `meta_campaign_report` and `linkedin_campaign_report`. The result has one row per
    reported account, with its total and sync status. An upsert failure is recorded in `error` and does not affect the
    reports. If `store` is false, the warehouse tables are not modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pull_filter = PullFilter(
        _REPORTED_PLATFORMS, [*_REPORT_LEVELS, "daily"], [resolve_preset(preset, as_of)]
    )
    fields = (*daily.CAMPAIGN_FIELDS, *linkedin_reports.PIVOT_FIELDS)
    with meanwhile(
        stage, inputs.linkedin_records(spark, data_dir, "campaign_group", "campaign")
    ) as records_future:
        pulls = inputs.load_pulls(spark, data_dir, pull_filter, fields=fields)
    totals = _write_campaign_reports(warehouse, pulls, records_future.result())

    daily_pulls = pulls.selected(PullFilter(resources=["daily"]))
    attempts = stage(
        totals.join(daily_pulls.latest(), list(PLATFORM_ACCOUNT_KEY), "left")
    )
    series = daily.to_warehouse_schema(
        daily.build_pull_series(daily_pulls, attempts.where(is_valid_pull()))
    )
    summary, upsert_error = (
        _try_upsert(warehouse, data_dir, series)
        if store
        else (_build_empty_sync_summary(series), None)
    )
    return attempts.join(
        summary.withColumnRenamed("source", "platform"),
        list(PLATFORM_ACCOUNT_KEY),
        "left",
    ).select(
        *totals.columns,
        isnotnull("days_synced").alias("stored"),
        *summary.drop("source", "account_id", "range_start", "range_end").columns,
        left(
            coalesce(failure_message(), lit(upsert_error)), lit(MAX_ERROR_LENGTH)
        ).alias("error"),
    )


def _write_campaign_reports(
    warehouse: Warehouse, pulls: Pulls, records: DataFrame
) -> DataFrame:
    """Write both campaign reports as side outputs and return each account's total."""
    meta_pulls = pulls.only("meta", *_REPORT_LEVELS)
    linkedin_pulls = pulls.only("linkedin", *_REPORT_LEVELS)

    def write_meta_report(reports: DataFrame) -> DataFrame:
        return warehouse.side_output(
            "meta_campaign_report", meta_reports.campaign_report(meta_pulls, reports)
        )

    with meanwhile(
        write_meta_report, find_available_reports(meta_pulls, _REPORT_LEVELS)
    ) as meta_future:
        report = linkedin_reports.build_campaign_report(
            linkedin_pulls,
            find_available_reports(linkedin_pulls, _REPORT_LEVELS),
            records,
        )
        linkedin_report = warehouse.side_output("linkedin_campaign_report", report)
    combined_reports = union_with_label(
        "platform", {"meta": meta_future.result(), "linkedin": linkedin_report}
    )
    return combined_reports.where("position = 0").select(
        *PLATFORM_ACCOUNT_KEY, "spend", "child_count"
    )


def _try_upsert(
    warehouse: Warehouse, data_dir: str, series: DataFrame
) -> tuple[DataFrame, str | None]:
    """Upsert the series. Return the sync summary and None, or an empty summary and the error message on failure."""
    table = warehouse.table(METRICS_DAILY)
    try:
        table.seed(read_table(warehouse.spark, data_dir, "metrics_daily"))
        upserted = table.upsert(series)
        return summarize_sync(upserted, table.read(source=_REPORTED_PLATFORMS)), None
    except (PySparkException, Py4JJavaError, OSError) as exc:
        log.exception("The daily series could not be stored")
        return (
            _build_empty_sync_summary(series),
            f"The daily series could not be stored: {exc}",
        )


def _build_empty_sync_summary(series: DataFrame) -> DataFrame:
    return summarize_sync(series, series).limit(0)
