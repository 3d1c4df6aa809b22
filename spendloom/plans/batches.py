"""Jobs that ingest batches of raw daily metric rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.jobs import job
from spendloom.operators import batches
from spendloom.operators.batches import BATCH_ORDER, DAY_KEY
from spendloom.operators.trends import paid
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.picking import last_per_key
from spendloom.primitives.scratch import stage
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import (
    ACCOUNT_DAILY,
    METRICS_DAILY,
    Warehouse,
    with_default_destination,
)


@job
def normalize_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and validate daily rows from upstream systems without storing them.

    Returns one typed row per input row. Its `verdict` is the first match among 'bad_source', 'no_account', 'undated',
    'bad_date', 'bad_measure' and 'ok'.
    """
    return batches.normalize_rows(read_table(spark, data_dir, "metric_batches")).drop(
        "received_at"
    )


@job
def upsert_metrics_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert batches from upstream systems into the unified table and return that table.

    Keeps the latest received row per account and day, and skips undated rows. Any other validation error rejects the
    whole batch, which is written to the side output `rejected_batches` with the reason.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(METRICS_DAILY)
    with meanwhile(table.seed, read_table(spark, data_dir, "metrics_daily")):
        rows = stage(
            batches.normalize_rows(read_table(spark, data_dir, "metric_batches"))
        )
        validation_results = batches.validate_batches(rows)
        warehouse.side_output(
            "rejected_batches", batches.get_rejected_rows(rows, validation_results)
        )
    table.upsert(
        last_per_key(
            batches.get_accepted_rows(rows, validation_results),
            DAY_KEY,
            ["received_at", "batch_id", "row_id"],
        )
    )
    return table.read().drop("pull_id")


@job
def merge_account_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming batches into each ad platform's default account table and summarize each batch.

    Returns one row per batch: whether it was accepted, and the counts of rows written and days inserted and updated.
    The result is equivalent to applying the batches in arrival order, but they are merged in a single write.
    """
    table = Warehouse(spark, warehouse_dir).table(ACCOUNT_DAILY)
    with meanwhile(
        table.seed,
        _with_default_destination(read_table(spark, data_dir, "metrics_daily")),
    ):
        rows = stage(
            batches.normalize_rows(read_table(spark, data_dir, "metric_batches"))
        )
        validation_results = batches.validate_batches(rows)
        accepted_rows = stage(
            _with_default_destination(
                batches.get_accepted_rows(rows, validation_results)
            )
        )
    existing_rows = table.partitions_of(accepted_rows).withColumnRenamed(
        "platform", "source"
    )
    upsert_counts = stage(
        batches.compute_upsert_counts(accepted_rows, validation_results, existing_rows)
    )
    table.upsert(last_per_key(accepted_rows, DAY_KEY, [*BATCH_ORDER, "row_id"]))
    return upsert_counts


def _with_default_destination(rows: DataFrame) -> DataFrame:
    return with_default_destination(paid(rows).withColumn("platform", col("source")))
