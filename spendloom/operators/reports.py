"""Shared logic for the Meta and LinkedIn hierarchy reports.

A report covers one account and date range. It lists the account's child entities at one level, along with a total.
Levels come from separate pulls and are never summed together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from spendloom.functions.ids import normalize_account_id
from spendloom.functions.measures import (
    MEASURES,
    null_to_zero,
    sum_columns,
    zero_fill_columns,
)
from spendloom.functions.text import ColumnOrName
from spendloom.primitives.ordering import OrderedGroups
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import (
    PULL_ORDER,
    REPORT_KEY,
    Pulls,
    PullFilter,
    is_valid_pull,
)


def find_available_reports(
    pulls: Pulls, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return one row per report that has a valid pull for every required resource, for a single platform.

    Each resource gets a struct column of the same name with its latest valid pull's pull_id and conversions_supported.
    """
    pull = struct(*PULL_ORDER, "conversions_supported")
    latest_pulls = (
        F.max(when(col("resource") == name, pull)).alias(name)
        for name in (*required, *optional)
    )
    return (
        pulls.good()
        .groupBy(*REPORT_KEY)
        .agg(*latest_pulls)
        .dropna(subset=list(required))
    )


def select_resource_pull(reports: DataFrame, resource: str) -> DataFrame:
    """Add the given resource's `pull_id` to each report."""
    return reports.withColumn("pull_id", col(resource)["pull_id"])


def get_platform_totals(pulls: Pulls, reports: DataFrame) -> DataFrame:
    """Add the platform-reported account totals to each report. These may differ from the sum of the child rows."""
    first_rows = pulls.selected(PullFilter(resources=["account"])).first_rows()
    return (
        select_resource_pull(reports, "account")
        .join(first_rows, "pull_id", "left")
        .select(*reports.columns, *zero_fill_columns())
    )


def flatten_reports(
    reports: DataFrame,
    children: DataFrame,
    level: str,
    labels: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Flatten the reports for one date range: each account's total at position 0, followed by its sorted child rows.

    Totals use the measures in `reports` if present, and otherwise the sum of the child rows.
    """
    children = stage(children)
    reported_measures = [name for name in MEASURES if name in reports.columns]
    summed_measures = [
        name for name in MEASURES if name in children.columns and not reported_measures
    ]
    child_totals = children.groupBy("account_id").agg(
        count("*").alias("child_count"), *sum_columns(summed_measures)
    )
    account_rows = reports.join(child_totals, "account_id", "left").select(
        "account_id",
        lit(0).alias("position"),
        lit("account").alias("entity_level"),
        col("account_id").alias("id"),
        *(lit("").alias(name) for name in labels),
        *zero_fill_columns([*reported_measures, *summed_measures, "child_count"]),
    )
    child_rows = (
        OrderedGroups.of(children, ["account_id"], order_by)
        .with_position("position")
        .rows
    )
    return union_by_name(
        account_rows, child_rows.withColumn("entity_level", lit(level))
    ).select(account_rows.columns)


def find_accounts_without_report(
    pages: DataFrame, pull_filter: PullFilter, pulls: Pulls, reports: DataFrame
) -> DataFrame:
    """Find accounts with any pages overlapping the date range but no report, with their valid and failed resources."""
    overlap_filter = PullFilter(
        pull_filter.platforms,
        overlapping=pull_filter.ranges[0],
        accounts=pull_filter.accounts,
    )
    known_accounts = (
        pages.where(overlap_filter.condition())
        .select("platform", "account_id")
        .distinct()
    )
    return (
        union_by_name(
            known_accounts.withColumn(
                "account_id", normalize_account_id("platform", "account_id")
            ),
            pulls.verdicts(),
        )
        .join(reports, "account_id", "left_anti")
        .groupBy("platform", "account_id")
        .agg(
            _collect_resources(is_valid_pull()).alias("good_resources"),
            _collect_resources(~is_valid_pull()).alias("failed_resources"),
        )
    )


def _collect_resources(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("resource"))))


def reconcile_spend_by_level(pulls: Pulls, tolerance_percent: int = 1) -> DataFrame:
    """Check whether each child level's total spend matches its account's spend within tolerance, for one date range."""
    is_account = col("resource") == "account"
    spend_by_pull = (
        pulls.unjudged_rows()
        .groupBy("pull_id")
        .agg(
            min_by("spend", "arrival").alias("first_spend"),
            F.sum("spend").alias("summed_spend"),
        )
    )
    current_spend = stage(pulls.current().join(spend_by_pull, "pull_id", "left"))
    accounts = current_spend.where(is_account).select(
        "platform", "account_id", null_to_zero("first_spend").alias("account_spend")
    )
    difference = null_to_zero("summed_spend") - col("account_spend")
    return (
        current_spend.where(~is_account)
        .join(accounts, ["platform", "account_id"])
        .select(
            "platform",
            "account_id",
            "resource",
            "account_spend",
            null_to_zero("summed_spend").alias("child_spend"),
            col("row_count").alias("child_rows"),
            difference.alias("difference"),
            (
                F.abs(difference) * 100 <= F.abs("account_spend") * tolerance_percent
            ).alias("balanced"),
        )
    )
