"""Batch ingestion of raw daily rows from external systems. Each batch is accepted or rejected as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from spendloom.functions.dates import parse_date_prefix
from spendloom.functions.ids import normalize_account_id
from spendloom.functions.measures import (
    INPUT_DECIMAL_TYPE,
    MEASURES,
    null_to_zero,
    zero_fill_columns,
)
from spendloom.functions.text import first_non_empty, trim_and_lower, non_empty
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import union_by_name
from spendloom.settings import SOURCES

DAY_KEY = ("source", "account_id", "metric_date")
BATCH_ORDER = ("batch_received_at", "batch_id")


def normalize_rows(batches: DataFrame) -> DataFrame:
    """Deduplicate rows and conform them to the warehouse schema, adding a `verdict` of 'ok' or the validation error."""
    source = when(trim_and_lower("source").isin(*SOURCES), trim_and_lower("source"))
    value = col("conversion_value")
    rows = batches.distinct().withColumns(
        {
            "source": source,
            "date_text": first_non_empty("metric_date", "metric_date_alt"),
            "conversion_value": when(value != 0, value).otherwise(
                col("conversion_value_alt")
            ),
        }
    )
    decimal_cols = ("spend", "conversions", "conversion_value")
    typed_rows = rows.withColumns(
        {
            "account_id": when(
                col("source").isNotNull(),
                non_empty(normalize_account_id("source", "account_id")),
            ),
            "metric_date": parse_date_prefix("date_text"),
            **{
                name: (
                    null_to_zero(name).try_cast(INPUT_DECIMAL_TYPE)
                    if name in decimal_cols
                    else null_to_zero(name)
                )
                for name in MEASURES
            },
        }
    )
    validation_status = (
        when(isnull("source"), "bad_source")
        .when(isnull("account_id"), "no_account")
        .when(col("date_text") == "", "undated")
        .when(isnull("metric_date"), "bad_date")
        .when(greatest(*map(isnull, decimal_cols)), "bad_measure")
        .otherwise("ok")
    )
    return typed_rows.select(
        "row_id",
        "batch_id",
        *DAY_KEY,
        *MEASURES,
        validation_status.alias("verdict"),
        "received_at"
    )


def validate_batches(rows: DataFrame) -> DataFrame:
    """Return one row per batch with its arrival time, an `accepted` flag and any first validation error as `reason`.

    Undated rows are skipped; any other validation error rejects the batch.
    """
    is_invalid = ~col("verdict").isin("ok", "undated")
    return rows.groupBy("batch_id").agg(
        F.min("received_at").alias("batch_received_at"),
        (~bool_or(is_invalid)).alias("accepted"),
        min_by("verdict", when(is_invalid, col("row_id"))).alias("reason"),
    )


def get_accepted_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the valid rows of accepted batches, with `synced_at` set to `received_at`."""
    valid_rows = rows.where(col("verdict") == "ok").withColumn(
        "synced_at", col("received_at")
    )
    return join_summary(
        valid_rows, batches.where("accepted").select(*BATCH_ORDER), ["batch_id"]
    )


def get_rejected_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return all rows of rejected batches, with the batch's rejection reason."""
    return join_summary(
        rows, batches.where("NOT accepted").select("batch_id", "reason"), ["batch_id"]
    )


def compute_upsert_counts(
    accepted_rows: DataFrame, batches: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Count each batch's writes, inserts and updates as if the batches were applied sequentially.

    A new key is inserted only by the first batch that contains it, so all batches can be counted in parallel.
    """
    writes = accepted_rows.groupBy(*DAY_KEY, *BATCH_ORDER).agg(
        count("*").alias("written")
    )
    inserts = (
        accepted_rows.groupBy(*DAY_KEY)
        .agg(min_by("batch_id", struct(*BATCH_ORDER)).alias("batch_id"))
        .join(existing_keys, list(DAY_KEY), "left_anti")
    )
    counts = (
        union_by_name(
            writes.select("batch_id", "written"),
            inserts.select("batch_id", lit(1).alias("new_key")),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("written").alias("written"),
            count("new_key").alias("inserted"),
            (count("written") - count("new_key")).alias("updated"),
        )
    )
    batch_counts = batches.join(counts, "batch_id", "left")
    return batch_counts.select(
        "batch_id", "accepted", *zero_fill_columns(["written", "inserted", "updated"])
    )
