"""Incremental sync of ad platform metrics into the unified warehouse table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    trunc,
    when,
)

from spendloom.functions.dates import to_utc_date
from spendloom.functions.ids import normalize_account_id
from spendloom.jobs import job
from spendloom.operators.daily import (
    SERIES_FIELDS,
    to_warehouse_schema,
    get_latest_daily_metrics,
)
from spendloom.operators.trends import paid
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.picking import last_per_key, union_by_name
from spendloom.primitives.scratch import stage
from spendloom.settings import AD_SOURCES
from spendloom.sources.pulls import Pulls, PullFilter, assemble_pulls
from spendloom.sources.tables import SCHEMAS, read_table, stream_table
from spendloom.storage.table import Table, TableSpec
from spendloom.storage.warehouse import METRICS_DAILY, Warehouse
from spendloom.streaming.runner import build_batch_writer, run_streams

_SYNC_SELECTION = PullFilter(AD_SOURCES, ["daily"])

# Log of all pages received, since a later batch can complete or invalidate a pull. Bodies are dropped for pulls that
# are excluded from the sync.
LANDED_PAGES = TableSpec(
    "landed_pages",
    f"{SCHEMAS['report_pages']}, batch_id bigint, landed_month date",
    key=(),
    partition_by=("landed_month",),
    cluster_by=("pull_id", "page_no"),
    derived={"landed_month": lambda: trunc(to_utc_date("landed_at"), "month")},
)

# Pulls rejected in each batch. An 'incomplete' pull is applied in the batch that delivers its last missing page.
UNUSED_PULLS = TableSpec(
    "unused_pulls",
    """pull_id bigint, platform string, account_id string, fetched_at timestamp, pages bigint, verdict string,
    error string, batch_id bigint""",
    key=("batch_id", "pull_id"),
    partition_by=("batch_id",),
    cluster_by=("pull_id",),
)

_VERSION_COLUMNS = ("synced_at", "pull_id")


def sync_pages(
    warehouse: Warehouse, pages: DataFrame, batch_id: int, opening: DataFrame
) -> None:
    """Validate each pull in the micro-batch using all its pages so far, and upsert the daily metrics of valid pulls.

    A row is only ever replaced by a newer version, so the sync is idempotent and independent of arrival order.
    """
    page_log = warehouse.table(LANDED_PAGES)
    metrics = warehouse.table(METRICS_DAILY)
    page_log.append(
        _drop_unused_bodies(pages).withColumn("batch_id", lit(batch_id)), shuffle=False
    )
    pull_pages = page_log.read().where(col("batch_id") == batch_id)
    if batch_id > 0:
        pull_pages = _get_logged_pull_pages(pull_pages, page_log)
        reopened_pulls = _find_reopened_pulls(pull_pages, batch_id)
        if not reopened_pulls.isEmpty():
            _recompute_affected_days(reopened_pulls, metrics, page_log.read(), opening)
    pulls = _assemble_daily_pulls(pull_pages)
    rejected_pulls = pulls.set_aside().withColumn("batch_id", lit(batch_id))
    with meanwhile(warehouse.table(UNUSED_PULLS).load_partitions, rejected_pulls):
        metrics.upsert(
            to_warehouse_schema(get_latest_daily_metrics(pulls)),
            newest_by=_VERSION_COLUMNS,
        )


def _drop_unused_bodies(pages: DataFrame) -> DataFrame:
    """Null out `body` for pulls that are not daily ad reports, as determined by their first page."""
    excluded_ids = stage(
        pages.where((col("page_no") == 1) & ~_SYNC_SELECTION.condition())
        .select("pull_id")
        .distinct()
    )
    flagged_pages = pages.join(
        excluded_ids.withColumn("unused", lit(True)), "pull_id", "left"
    )
    return flagged_pages.withColumn("body", when(isnull("unused"), col("body")))


def _get_logged_pull_pages(new_pages: DataFrame, page_log: Table) -> DataFrame:
    """Return all logged pages of the pulls in `new_pages`. The log is sorted by ID, so only their ID range is read."""
    pull_ids = stage(new_pages.select("pull_id").distinct())
    range_filter = col("pull_id").between(
        *pull_ids.agg(F.min("pull_id"), F.max("pull_id")).first()
    )
    return page_log.read().where(range_filter).join(pull_ids, "pull_id", "left_semi")


def _assemble_daily_pulls(pages: DataFrame) -> Pulls:
    return assemble_pulls(pages, _SYNC_SELECTION, fields=SERIES_FIELDS)


def _find_reopened_pulls(pages: DataFrame, batch_id: int) -> DataFrame:
    """Return pulls that had already reached their `page_count` and now have a new page, which may invalidate them."""
    is_earlier = col("batch_id") < batch_id
    first_seen = pages.groupBy("pull_id", "page_no", "page_count").agg(
        F.min("batch_id").alias("batch_id")
    )
    is_reopened = (
        count_if(is_earlier) >= greatest(F.min("page_count"), lit(1))
    ) & bool_or(~is_earlier)
    return (
        first_seen.groupBy("pull_id")
        .agg(is_reopened.alias("reopened"))
        .where("reopened")
    )


def _recompute_affected_days(
    pulls: DataFrame, metrics: Table, landed: DataFrame, opening: DataFrame
) -> None:
    """Recompute the daily rows sourced from `pulls`, using the seed rows and all logged pages for their accounts."""
    metrics.recover()
    key_columns = list(METRICS_DAILY.key)
    affected_keys = stage(
        metrics.read().join(pulls, "pull_id", "left_semi").select(key_columns)
    )
    normalized_pages = landed.withColumns(
        {
            "source": col("platform"),
            "account_id": normalize_account_id("platform", "account_id"),
        }
    )
    candidate_pull_ids = normalized_pages.join(
        affected_keys, ["source", "account_id"], "left_semi"
    ).select("pull_id")
    recomputed = to_warehouse_schema(
        get_latest_daily_metrics(
            _assemble_daily_pulls(
                landed.join(candidate_pull_ids, "pull_id", "left_semi")
            )
        )
    )
    candidates = union_by_name(opening, recomputed).join(
        affected_keys, key_columns, "left_semi"
    )
    metrics.replace(
        last_per_key(candidates, key_columns, _VERSION_COLUMNS), scope=affected_keys
    )


@job
def stream_incremental_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sync ad platform metrics into the unified table as report pages arrive, and return the ad platform rows.

    A pull is applied once it is complete and valid; other pulls are recorded in the `unused_pulls` table. A pull only
    replaces rows synced at or before its fetch time, so arrival order does not matter.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seed_rows = read_table(spark, data_dir, "metrics_daily")
    metrics = warehouse.table(METRICS_DAILY)
    metrics.seed(seed_rows)
    pages = stream_table(spark, data_dir, "report_pages", files_per_batch)
    run_streams(
        warehouse,
        every,
        incremental_sync=build_batch_writer(
            warehouse, pages, partial(sync_pages, opening=seed_rows)
        ),
    )
    return paid(metrics.read()).drop("pull_id")
