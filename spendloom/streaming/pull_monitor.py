"""Hourly monitoring metrics for report page ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spendloom.functions.dates import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_utc_date,
    truncate_to_utc_hour,
)
from spendloom.jobs import job
from spendloom.sources.tables import stream_table
from spendloom.storage.table import TableSpec
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.runner import build_batch_writer, run_streams

SEEN_PAGES = TableSpec(
    "seen_pages",
    """pull_id bigint, page_no int, platform string, status string, fetched_at timestamp, landed_at timestamp,
    fetch_date date""",
    key=("pull_id", "page_no"),
    partition_by=("fetch_date",),
    cluster_by=("pull_id", "page_no"),
    derived={"fetch_date": lambda: to_utc_date("fetched_at")},
)
PULL_HOURS = TableSpec(
    "pull_hours",
    """platform string, hour_start timestamp, pages bigint, failed_pages bigint, late_pages bigint,
    last_landed_at timestamp, fetch_date date""",
    key=("platform", "hour_start"),
    partition_by=("fetch_date",),
    cluster_by=("platform", "hour_start"),
    derived={"fetch_date": lambda: to_utc_date("hour_start")},
)


def count_pages(warehouse: Warehouse, pages: DataFrame, batch_id: int) -> None:
    """Record a micro-batch of pages and recompute the hourly counts for the affected dates.

    Pages are upserted by key, so redelivered pages are not double-counted.
    """
    page_metadata = pages.select(
        "pull_id", "page_no", "platform", "status", "fetched_at", "landed_at"
    ).distinct()
    seen_pages = warehouse.table(SEEN_PAGES)
    upserted_pages = seen_pages.upsert(page_metadata)
    hourly_counts = (
        seen_pages.partitions_of(upserted_pages)
        .groupBy("platform", truncate_to_utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("pages"),
            count_if(col("status") != "ok").alias("failed_pages"),
            count_if(
                col("landed_at") > add_seconds("fetched_at", SECONDS_PER_HOUR)
            ).alias("late_pages"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    warehouse.table(PULL_HOURS).load_partitions(hourly_counts)


@job
def stream_pull_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor incoming report pages for early signs of platform outages and delivery delays.

    Returns one row per platform and UTC fetch hour with total, failed and late page counts. A page is late if it
    arrived more than an hour after it was fetched. Redelivered pages are counted once.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pages = stream_table(spark, data_dir, "report_pages", files_per_batch).drop(
        "body", "error"
    )
    run_streams(
        warehouse, every, pull_monitor=build_batch_writer(warehouse, pages, count_pages)
    )
    return warehouse.table(PULL_HOURS).read()
