"""Daily traffic counts per web property."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull, lit, when

from spendloom.functions.dates import parse_compact_date
from spendloom.functions.evaluation import pushdown_barrier
from spendloom.functions.events import (
    PROPERTY_KEY,
    in_daily_shard,
    shard_date,
    traffic_aggregates,
)
from spendloom.functions.measures import sum_columns
from spendloom.jobs import job
from spendloom.settings import LOOK_BACK_DAYS
from spendloom.sources.tables import stream_table
from spendloom.storage.table import TableSpec
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.runner import build_batch_writer, run_streams

EVENT_DAILY = TableSpec(
    "event_daily",
    """project string, dataset string, metric_date date, clicks bigint, impressions bigint, conversions bigint,
    batch_id bigint""",
    key=(*PROPERTY_KEY, "metric_date"),
    partition_by=("metric_date",),
    cluster_by=PROPERTY_KEY,
)

# Warehouse directory that stores the full records of events that are too late or have no valid date.
UNCOUNTED_EVENTS = "uncounted_events"

_COUNT_COLUMNS = ("clicks", "impressions", "conversions")


def _days_late() -> Column:
    return datediff(shard_date(), parse_compact_date("event_date"))


def count_events(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of events to the daily counts. The lateness filter runs after aggregation, once per group."""
    counts = (
        events.groupBy(*PROPERTY_KEY, "event_date", "table_suffix")
        .agg(*traffic_aggregates())
        .withColumn("days_late", pushdown_barrier(_days_late()))
        .where(col("days_late") < LOOK_BACK_DAYS)
        .groupBy(*PROPERTY_KEY, parse_compact_date("event_date").alias("metric_date"))
        .agg(*sum_columns(_COUNT_COLUMNS), lit(batch_id).alias("batch_id"))
    )
    warehouse.table(EVENT_DAILY).merge(counts, _merge_counts_idempotently)


def get_uncounted_events(events: DataFrame) -> DataFrame:
    """Return the events in daily shards that `count_events` excludes, with a `reason` column."""
    reason = when(isnull("days_late"), "no_valid_date").when(
        col("days_late") >= LOOK_BACK_DAYS, "too_late"
    )
    return (
        events.where(
            ~col("event_date").eqNullSafe(col("table_suffix")) & in_daily_shard()
        )
        .withColumn("days_late", _days_late())
        .withColumn("reason", reason)
        .where(isnotnull("reason"))
    )


def _merge_counts_idempotently(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counts to the stored totals. Each row tracks its last `batch_id`, so replays are not double-counted."""
    new_counts = counts.join(stored, [*EVENT_DAILY.key, "batch_id"], "left_anti")
    return (
        stored.unionByName(new_counts)
        .groupBy(*EVENT_DAILY.key)
        .agg(*sum_columns(_COUNT_COLUMNS), F.max("batch_id").alias("batch_id"))
    )


@job
def stream_event_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate web traffic by property and day as event files arrive, and return the counts.

    An event is counted if its shard date is at most six days after its event date. Other events are written to the
    `uncounted_events` Parquet table with a reason. They use a separate stream so aggregation reads only five columns.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = stream_table(spark, data_dir, "web_events", files_per_batch)
    counts_writer = build_batch_writer(
        warehouse,
        events.select(*PROPERTY_KEY, "table_suffix", "event_date", "event_name"),
        count_events,
    )
    uncounted_writer = (
        get_uncounted_events(events)
        .writeStream.format("parquet")
        .option("path", (warehouse.root / UNCOUNTED_EVENTS).path)
    )
    run_streams(
        warehouse, every, event_daily=counts_writer, uncounted_events=uncounted_writer
    )
    return warehouse.table(EVENT_DAILY).read().drop("batch_id")
