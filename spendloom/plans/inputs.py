"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.functions.ids import normalize_account_id
from spendloom.functions.presets import DateRange
from spendloom.operators import registries
from spendloom.sources.linkedin_responses import get_entity_records
from spendloom.sources.pulls import Pulls, PullFilter, assemble_pulls
from spendloom.sources.tables import read_table
from spendloom.storage.table import TableSpec
from spendloom.storage.warehouse import (
    EVENTS,
    METRICS_DAILY,
    Warehouse,
    week_partition_filter,
)


def read_table_or_fallback(
    fallback: DataFrame,
    spec: TableSpec,
    warehouse_dir: str | None,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Read `fallback`'s columns from a warehouse table, or return `fallback` if the table is unavailable or empty."""
    if warehouse_dir is None:
        return fallback
    table = Warehouse(fallback.sparkSession, warehouse_dir).table(spec)
    return (
        fallback
        if table.is_empty()
        else table.read(partition_filter).select(fallback.columns)
    )


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    days: DateRange | None = None,
) -> DataFrame:
    """Load the current unified daily metrics, optionally filtered to a date range."""
    seed_metrics = read_table(spark, data_dir, "metrics_daily")
    if days is None:
        return read_table_or_fallback(seed_metrics, METRICS_DAILY, warehouse_dir)
    return read_table_or_fallback(
        seed_metrics, METRICS_DAILY, warehouse_dir, week_partition_filter(days)
    ).where(days.holds("metric_date"))


def load_site_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Load the daily shards written to the warehouse by `load_event_shards`, falling back to the raw export."""
    table = Warehouse(spark, warehouse_dir).table(EVENTS) if warehouse_dir else None
    return (
        read_table(spark, data_dir, "web_events")
        if table is None or table.is_empty()
        else table.read()
    )


def load_pulls(
    spark: SparkSession,
    data_dir: str,
    *pull_filters: PullFilter,
    fields: Sequence[str] = ()
) -> Pulls:
    """Assemble matching pulls from the landed report pages, parsing `fields` in addition to the measures."""
    return assemble_pulls(
        read_table(spark, data_dir, "report_pages"), *pull_filters, fields=fields
    )


def filter_by_account(
    df: DataFrame, platform: str, account_id: str | None
) -> DataFrame:
    """Filter a platform's landed rows to one account by normalized ID, or return all rows if none is given."""
    if not account_id:
        return df
    return df.where(
        normalize_account_id(lit(platform), "account_id")
        == normalize_account_id(lit(platform), lit(account_id))
    )


def linkedin_records(
    spark: SparkSession,
    data_dir: str,
    *entity_kinds: str,
    schedules: bool = False,
    account_id: str | None = None
) -> DataFrame:
    """Load the current LinkedIn records of the given entity kinds, optionally filtered to one account."""
    responses = filter_by_account(
        read_table(spark, data_dir, "linkedin_responses"), "linkedin", account_id
    )
    return get_entity_records(responses, entity_kinds, schedules)


def load_client_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registered ad accounts as (client_key, platform, account_id) rows."""
    return registries.get_client_accounts(read_table(spark, data_dir, "sync_registry"))


def load_client_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each client's registered web property."""
    return registries.get_property_targets(
        read_table(spark, data_dir, "property_registry")
    )
