"""Streaming updates to the LinkedIn campaign group, campaign and creative dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from spendloom.jobs import job
from spendloom.primitives.picking import last_per_key
from spendloom.sources.linkedin_responses import RECORD_KEY, parse_entity_candidates
from spendloom.sources.tables import stream_table
from spendloom.storage.table import TableSpec
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.runner import build_batch_writer, run_streams

# Number of hash buckets, which are the unit of compaction. Must not change once the table has been created.
ACCOUNT_BUCKETS = 32

LINKEDIN_RECORDS = TableSpec(
    "linkedin_records",
    """account_id string, kind string, id string, response_id bigint, name string, status string,
    intended_status string, parent_id string, run_schedule_start string, run_schedule_end string, usable boolean,
    bucket int""",
    key=RECORD_KEY,
    partition_by=("bucket",),
    cluster_by=RECORD_KEY,
    derived={"bucket": lambda: pmod(F.hash("account_id"), ACCOUNT_BUCKETS)},
    versioned_by=("response_id",),
)


def update_records(warehouse: Warehouse, responses: DataFrame, batch_id: int) -> None:
    """Append the latest record for each entity. Unusable records are kept as tombstones that mask older versions."""
    latest_records = last_per_key(
        parse_entity_candidates(responses), RECORD_KEY, ["response_id"]
    )
    warehouse.table(LINKEDIN_RECORDS).append(latest_records)


@job
def stream_linkedin_records(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally materialize `linkedin_entity_records` as responses arrive, in any order, and return the result."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses = stream_table(spark, data_dir, "linkedin_responses", files_per_batch)
    run_streams(
        warehouse,
        every,
        linkedin_records=build_batch_writer(warehouse, responses, update_records),
    )
    return warehouse.table(LINKEDIN_RECORDS).read().where("usable").drop("usable")
