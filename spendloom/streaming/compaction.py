"""Compaction for tables that accumulate small files with every micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import job
from spendloom.storage.warehouse import SNAPSHOTS, Warehouse
from spendloom.streaming.incremental_sync import LANDED_PAGES
from spendloom.streaming.linkedin_records import LINKEDIN_RECORDS
from spendloom.streaming.web_sessions import SESSION_EVENTS, SESSIONS, compact_sessions


@job
def compact_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact small files in the append-only tables and drop superseded versions, without changing query results.

    Returns one row per table with the number of partitions rewritten. Run it only while no job is writing to them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    default_compaction_specs = (
        SNAPSHOTS,
        LINKEDIN_RECORDS,
        LANDED_PAGES,
        SESSION_EVENTS,
    )
    rewritten_counts = {
        spec.name: warehouse.table(spec).compact() for spec in default_compaction_specs
    }
    rewritten_counts[SESSIONS.name] = compact_sessions(warehouse.table(SESSIONS))
    return spark.createDataFrame(
        list(rewritten_counts.items()), "table_name string, partitions_rewritten bigint"
    )
