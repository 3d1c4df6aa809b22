"""Summaries and searches across Google accounts. Account failures are returned as result rows, never raised."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from spendloom.functions.ids import normalize_google_account_id
from spendloom.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    click_through_rate,
    exact_sum,
    null_to_zero,
    sum_columns,
)
from spendloom.primitives.picking import last_non_empty, union_by_name
from spendloom.sources.pulls import Pulls, failure_message, is_valid_pull

ROW_FIELDS = (
    "metric_date",
    "campaign_id",
    "campaign_name",
    "descriptive_name",
    "cost_micros",
)
SUMMARY_FIELDS = ("descriptive_name",)

_COUNT_COLUMNS = ("impressions", "clicks")
_AMOUNT_COLUMNS = ("conversions", "spend")
_METRIC_COLUMNS = (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS)
_STATUS_COUNT_COLUMNS = ("success_count", "failure_count")


def pull_status() -> Column:
    """Return a `status` column that is 'ok' for a valid pull and 'error' otherwise."""
    return when(is_valid_pull(), "ok").otherwise("error").alias("status")


def summarize_accounts(pulls: Pulls, accounts: DataFrame) -> DataFrame:
    """Sum metrics from each account's latest pull of one date range. Invalid pulls yield nulls and an `error`."""
    pull_totals = (
        pulls.unjudged_rows()
        .groupBy("pull_id")
        .agg(
            last_non_empty("descriptive_name", ["arrival"]),
            *(exact_sum(name).alias(name) for name in _COUNT_COLUMNS),
            *sum_columns(_AMOUNT_COLUMNS),
        )
    )
    latest_pulls = (
        pulls.latest()
        .select("account_id", "pull_id", "verdict", "error")
        .join(pull_totals, "pull_id", "left")
    )
    return accounts.join(latest_pulls, "account_id", "left").select(
        "account_id",
        pull_status(),
        when(is_valid_pull(), col("descriptive_name")).alias("descriptive_name"),
        *(
            when(is_valid_pull(), null_to_zero(name)).alias(name)
            for name in _METRIC_COLUMNS
        ),
        is_valid_pull().cast("bigint").alias("success_count"),
        (~is_valid_pull()).cast("bigint").alias("failure_count"),
        failure_message().alias("error"),
    )


def with_grand_total(summaries: DataFrame) -> DataFrame:
    """Append a grand total row over the successful summaries. Counts that overflow 64 bits become null."""
    total = summaries.agg(
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in (*_METRIC_COLUMNS, *_STATUS_COUNT_COLUMNS)
        )
    )
    rows = union_by_name(
        summaries.withColumn("entity_level", lit("account")),
        total.withColumns({"entity_level": lit("total"), "account_id": lit("")}),
    )
    return rows.select(
        "entity_level",
        "account_id",
        "status",
        "descriptive_name",
        *(col(name).try_cast("bigint") for name in _COUNT_COLUMNS),
        "conversions",
        (col("spend").try_cast(TOTAL_DECIMAL_TYPE) * 1_000_000)
        .try_cast("bigint")
        .alias("cost_micros"),
        "spend",
        click_through_rate().alias("ctr"),
        *_STATUS_COUNT_COLUMNS,
    )


def get_search_outcomes(searches: DataFrame, pulls: Pulls) -> DataFrame:
    """Return the latest pull's status for each search (request_id, customer_ids) and requested account.

    Counts use a window partitioned by search, so each partition holds only the accounts from a single input row.
    """
    requested_accounts = searches.select(
        "request_id", posexplode("customer_ids").alias("place", "typed_id")
    )
    latest_pulls = pulls.latest().select(
        "account_id", "pull_id", "verdict", "error", "row_count"
    )
    request_window = Window.partitionBy("request_id")
    return (
        requested_accounts.withColumn(
            "account_id", normalize_google_account_id("typed_id")
        )
        .join(latest_pulls, "account_id", "left")
        .select(
            "request_id",
            (col("place") + 1).cast("bigint").alias("position"),
            "account_id",
            pull_status(),
            null_to_zero("row_count").alias("row_count"),
            failure_message().alias("error"),
            count("*").over(request_window).alias("requested_count"),
            count_if(is_valid_pull()).over(request_window).alias("success_count"),
            count_if(~is_valid_pull()).over(request_window).alias("failure_count"),
            "pull_id",
        )
    )
