"""Jobs that create and load the destination tables configured in the client registry."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    count_distinct,
    isnotnull,
    isnull,
    left,
    lit,
    when,
)

from spendloom.functions.measures import null_to_zero
from spendloom.functions.presets import resolve_preset
from spendloom.jobs import job
from spendloom.operators import daily
from spendloom.operators.directories import PLATFORM_ACCOUNT_KEY
from spendloom.operators.registries import get_client_targets, filter_by_client
from spendloom.plans import inputs
from spendloom.primitives.joins import join_summary
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.scratch import stage
from spendloom.settings import AD_SOURCES, MAX_ERROR_LENGTH
from spendloom.sources.pulls import (
    PullFilter,
    assemble_pulls,
    failure_message,
    is_valid_pull,
)
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import (
    ACCOUNT_DAILY,
    CAMPAIGN_DAILY,
    DESTINATION,
    PLATFORM_DESTINATION,
    Warehouse,
    with_default_destination,
    is_valid_destination,
)


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(get_client_targets(read_table(spark, data_dir, "sync_registry")))


def _upsert_to_destinations(
    warehouse: Warehouse, targets: DataFrame, series: DataFrame
) -> DataFrame:
    """Upsert each account's series once into each of its distinct destinations and return the rows written."""
    routes = (
        targets.where(is_valid_destination())
        .select(*DESTINATION, *PLATFORM_ACCOUNT_KEY)
        .distinct()
    )
    return warehouse.table(ACCOUNT_DAILY).upsert(
        daily.to_warehouse_schema(series).join(routes, list(PLATFORM_ACCOUNT_KEY))
    )


@job
def ensure_warehouse_layout(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the tables required by the client registry. Existing tables keep their rows.

    Returns one row per destination and table, with its columns, partitioning, clustering and client count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    targets = get_client_targets(read_table(spark, data_dir, "sync_registry"))
    destinations = stage(
        targets.groupBy(*DESTINATION).agg(
            count_distinct("client_key").alias("client_count")
        )
    )
    warehouse.ensure_layout(destinations)
    return (
        warehouse.catalog().drop("column_types").join(destinations, list(DESTINATION))
    )


@job
def sync_all_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    client_key: str | None = None,
    preset: str = "LAST_7_DAYS",
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled daily sync, loading the past week of each client's ad accounts into its destination tables.

    Returns one row per client and platform, with an `outcome` of 'synced', 'skipped' (no account) or 'failed'. Only an
    account's latest pull for this exact date range is used. If that pull is invalid or cannot be stored, the account
    keeps its existing rows and the other accounts still sync. An empty registry or an unknown client raises ValueError.
    """
    pull_filter = PullFilter(AD_SOURCES, ["daily"], [resolve_preset(preset, as_of)])
    targets = _load_targets(spark, data_dir)
    if targets.isEmpty():
        raise ValueError("The client registry is empty")
    pages = read_table(spark, data_dir, "report_pages")
    if client_key and client_key.strip():
        targets = filter_by_client(targets, client_key)
        account_ids = [
            target.account_id
            for target in targets.take(len(AD_SOURCES))
            if target.account_id
        ]
        pull_filter = replace(pull_filter, accounts=account_ids)
        pages = pages.where(lit(bool(account_ids)))

    warehouse = Warehouse(spark, warehouse_dir)
    with meanwhile(warehouse.ensure_layout, targets):
        pulls = assemble_pulls(pages, pull_filter, fields=daily.SERIES_FIELDS)
        latest_pulls = stage(pulls.latest())
    # A pull has no more days than the preset, so each window partition is small.
    all_days_storable = bool_and(daily.is_storable()).over(
        Window.partitionBy("pull_id")
    )
    series = (
        daily.build_pull_series(pulls, latest_pulls.where(is_valid_pull()))
        .withColumn("whole", all_days_storable)
        .where("whole")
    )
    written_rows = _upsert_to_destinations(warehouse, targets, series)

    route_key = [*PLATFORM_DESTINATION, "account_id"]
    totals = written_rows.groupBy(route_key).agg(
        count("*").alias("days_synced"), F.sum("spend").alias("spend")
    )
    outcome = (
        when(isnull("account_id"), "skipped")
        .when(isnotnull("days_synced"), "synced")
        .otherwise("failed")
    )
    error = coalesce(
        failure_message(),
        when(
            ~is_valid_destination(),
            "The project or dataset cannot be used as the name of a table",
        ),
        lit("A day's total is too large to store"),
    )
    return join_summary(
        targets.join(latest_pulls, list(PLATFORM_ACCOUNT_KEY), "left"),
        totals,
        route_key,
        "left",
    ).select(
        "client_key",
        "platform",
        *DESTINATION,
        "account_id",
        outcome.alias("outcome"),
        null_to_zero("days_synced").alias("days_synced"),
        "spend",
        when(outcome == "failed", left(error, lit(MAX_ERROR_LENGTH))).alias("error"),
    )


def _backfill(warehouse: Warehouse, data_dir: str, targets: DataFrame) -> None:
    pull_filter = PullFilter(AD_SOURCES, ["daily"])
    with meanwhile(warehouse.ensure_layout, targets):
        pulls = inputs.load_pulls(
            warehouse.spark, data_dir, pull_filter, fields=daily.SERIES_FIELDS
        )
    _upsert_to_destinations(warehouse, targets, daily.get_latest_daily_metrics(pulls))


@job
def client_warehouse_backfill(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the clients' destination tables with all landed history, for example for a new client or warehouse.

    An account shared by several clients is stored once per destination. Returns the full contents of the tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _backfill(warehouse, data_dir, _load_targets(spark, data_dir))
    return warehouse.table(ACCOUNT_DAILY).read()


@job
def destination_table_status(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the row count and date range of each client account table.

    Returns one row per project, dataset and platform in the registry. A missing table is reported as empty. If
    `warehouse_dir` is given, the job is read-only; otherwise the statistics come from a dry-run backfill.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    targets = _load_targets(spark, data_dir)
    if warehouse_dir is None:
        _backfill(warehouse, data_dir, targets)
    table_key = list(PLATFORM_DESTINATION)
    table_stats = (
        warehouse.table(ACCOUNT_DAILY)
        .read()
        .groupBy(table_key)
        .agg(
            count("*").alias("rows"),
            F.min("metric_date").alias("min_date"),
            F.max("metric_date").alias("max_date"),
        )
    )
    registered_tables = (
        targets.select(table_key).distinct().join(table_stats, table_key, "left")
    )
    return registered_tables.select(
        *table_key, null_to_zero("rows").alias("row_count"), "min_date", "max_date"
    )


@job
def campaign_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load Google's daily campaign metrics into the default destination and return that table.

    A restated day replaces all of the account's campaign rows for that day, including campaigns that are no longer
    reported, so campaigns always sum to the account total. Without a preset, every landed day is loaded.
    """
    date_range = resolve_preset(preset, as_of) if preset else None
    pull_filter = PullFilter(["google"], ["daily"], overlapping=date_range)
    pulls = inputs.load_pulls(
        spark, data_dir, pull_filter, fields=daily.CAMPAIGN_FIELDS
    )
    latest_pulls = daily.get_latest_pull_per_day(pulls, date_range)
    table = Warehouse(spark, warehouse_dir).table(CAMPAIGN_DAILY)
    restated_days = with_default_destination(
        latest_pulls.select(*daily.ACCOUNT_DAY_KEY)
    )
    table.replace(
        with_default_destination(daily.get_campaign_daily_metrics(pulls, latest_pulls)),
        scope=restated_days,
    )
    return table.read().drop(*PLATFORM_DESTINATION)
