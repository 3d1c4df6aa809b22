"""Warehouse date coverage, gap detection and pull reliability metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from spendloom.functions.ids import to_api_account_id
from spendloom.functions.measures import MEASURES, null_to_zero, zero_fill_columns
from spendloom.functions.presets import TRAILING_DAYS, DateRange, resolve_preset
from spendloom.primitives.ordering import OrderedGroups
from spendloom.primitives.picking import union_by_name
from spendloom.settings import SOURCES
from spendloom.sources.pulls import PULL_ORDER, REPORT_KEY, is_valid_pull

ACCOUNT_KEY = ("source", "account_id")


def compute_date_coverage(
    metrics: DataFrame, extra_accounts: DataFrame | None = None
) -> DataFrame:
    """Return the min date, max date and day count per account, including `extra_accounts` that have no rows."""
    account_dates = metrics.select(*ACCOUNT_KEY, "metric_date")
    if extra_accounts is not None:
        account_dates = union_by_name(
            account_dates, extra_accounts.select(*ACCOUNT_KEY)
        )
    return account_dates.groupBy(*ACCOUNT_KEY).agg(
        F.min("metric_date").alias("min_date"),
        F.max("metric_date").alias("max_date"),
        count("metric_date").alias("day_count"),
    )


def summarize_sync(written_series: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the synced day count, synced date range and current warehouse coverage for each account written."""
    sync_stats = written_series.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("days_synced"),
        F.min("metric_date").alias("range_start"),
        F.max("metric_date").alias("range_end"),
    )
    return sync_stats.join(compute_date_coverage(metrics), list(ACCOUNT_KEY))


def count_pending_changes(series: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare `series` with stored metrics, returning new, changed and unchanged day counts and deltas per account."""
    join_keys = [*ACCOUNT_KEY, "metric_date"]
    stored = col("stored")
    deltas = {
        f"{name}_change": col(name) - null_to_zero(stored[name]) for name in MEASURES
    }
    is_changed = greatest(*(delta != 0 for delta in deltas.values()))
    return (
        series.join(
            metrics.select(*join_keys, struct(*MEASURES).alias("stored")),
            join_keys,
            "left",
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count_if(stored.isNull()).alias("new_days"),
            count_if(stored.isNotNull() & is_changed).alias("changed_days"),
            count_if(stored.isNotNull() & ~is_changed).alias("unchanged_days"),
            *(F.sum(delta).alias(name) for name, delta in deltas.items()),
        )
    )


def fill_missing_days(
    metrics: DataFrame, accounts: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return exactly one row per distinct account and date. Missing dates are zero-filled and flagged as `filled`."""
    spine = (
        accounts.select(*ACCOUNT_KEY)
        .distinct()
        .withColumn("metric_date", explode(date_range.days()))
    )
    joined = spine.join(
        metrics.where(date_range.holds("metric_date")),
        [*ACCOUNT_KEY, "metric_date"],
        "left",
    )
    return joined.select(
        *ACCOUNT_KEY,
        "metric_date",
        *zero_fill_columns(),
        isnull("spend").alias("filled"),
    )


def find_date_gaps(metrics: DataFrame, as_of: date) -> DataFrame:
    """Find date gaps after each account's first stored date, with the shortest trailing preset that covers each gap."""
    date_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("metric_date")
    gaps = metrics.where(col("metric_date") <= as_of).select(
        *ACCOUNT_KEY,
        date_add("metric_date", 1).alias("gap_start"),
        coalesce(date_sub(lead("metric_date").over(date_window), 1), lit(as_of)).alias(
            "gap_end"
        ),
    )
    preset = coalesce(
        *(
            when(resolve_preset(name, as_of).holds("gap_start"), name)
            for name in TRAILING_DAYS
        )
    )
    gap_length = (datediff("gap_end", "gap_start") + 1).cast("bigint")
    return gaps.where("gap_start <= gap_end").withColumns(
        {"missing_days": gap_length, "preset": preset}
    )


def count_warehouse_rows(metrics: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return a single row with the total and per-source daily row counts and the snapshot count."""
    rows = union_by_name(
        metrics.select("source", lit(1).alias("day")),
        snapshots.select(lit(1).alias("snapshot")),
    )
    return rows.agg(
        count("day").alias("metrics_rows"),
        *(
            count_if(col("source") == source).alias(f"{source}_rows")
            for source in SOURCES
        ),
        count("snapshot").alias("snapshot_rows"),
    )


def compute_pull_reliability(verdicts: DataFrame) -> DataFrame:
    """Return the valid pull count and the current and longest failure streaks per account.

    Consecutive failures share the same running count of preceding valid pulls, which serves as the streak ID.
    """
    account_key = ("platform", "account_id")
    pulls = (
        OrderedGroups.of(verdicts, account_key, PULL_ORDER)
        .with_total_before("run", is_valid_pull().cast("int"))
        .rows
    )
    streaks = pulls.groupBy(*account_key, "run").agg(
        count("*").alias("pulls"),
        count_if(~is_valid_pull()).alias("failures"),
        max_by("verdict", struct(*PULL_ORDER)).alias("verdict"),
        F.max(when(is_valid_pull(), col("fetched_at"))).alias("ended_at"),
    )
    return streaks.groupBy(*account_key).agg(
        F.sum("pulls").alias("pulls"),
        count("ended_at").alias("good_pulls"),
        max_by("verdict", "run").alias("last_verdict"),
        F.max("ended_at").alias("last_good_at"),
        F.sum(when(isnull("ended_at"), col("failures")).otherwise(0)).alias(
            "current_failures"
        ),
        F.max("failures").alias("longest_failures"),
    )


def find_failed_requests(verdicts: DataFrame) -> DataFrame:
    """Return report requests whose latest pull is invalid, with their attempt count and last success time."""
    request_key = ("platform", "resource", *REPORT_KEY)
    attempts = verdicts.groupBy(*request_key).agg(
        max_by("verdict", struct(*PULL_ORDER)).alias("verdict"),
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_tried_at"),
        F.max(when(is_valid_pull(), col("fetched_at"))).alias("last_good_at"),
    )
    return attempts.where(~is_valid_pull()).withColumn(
        "api_id", to_api_account_id("platform", "account_id")
    )
