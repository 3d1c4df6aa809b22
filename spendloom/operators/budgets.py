"""Monthly budgets and month-to-date spend pacing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last_day, lit, when

from spendloom.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    safe_divide,
    zero_fill_columns,
)
from spendloom.functions.text import trim_and_lower
from spendloom.operators.directories import PLATFORM_ACCOUNT_KEY
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import last_per_key

CLIENT_PLATFORM_KEY = ["client_key", "platform"]

# Maximum deviation of projected spend from the budget that still counts as on track.
TOLERANCE_PERCENT = 10


def get_month_budgets(budgets: DataFrame, day: date) -> DataFrame:
    """Return the budget entries for the month containing `day`, with normalized client and platform keys."""
    month_budgets = budgets.where(
        col("month").between(day.replace(day=1), last_day(lit(day)))
    )
    return month_budgets.withColumns(
        {name: trim_and_lower(name) for name in CLIENT_PLATFORM_KEY}
    )


def compute_pacing(
    targets: DataFrame,
    budget_entries: DataFrame,
    month_to_date: DataFrame,
    days_in_month: int,
) -> DataFrame:
    """Compute pacing from month-to-date daily metrics for each client and platform with an account or a budget.

    The latest budget entry applies, and a negative amount means no budget. Missing days are unknown rather than zero.
    """
    latest_entries = last_per_key(
        budget_entries, CLIENT_PLATFORM_KEY, ["entry_no"]
    ).where("amount >= 0")
    budgets = latest_entries.select(*CLIENT_PLATFORM_KEY, col("amount").alias("budget"))
    account_spend = month_to_date.groupBy(
        col("source").alias("platform"), "account_id"
    ).agg(
        count("*").cast("int").alias("days_stored"),
        F.sum("spend").cast(TOTAL_DECIMAL_TYPE).alias("spend"),
    )
    budget = col("budget")
    days_stored = col("days_stored")
    spend = col("spend")
    # Cross-multiply to avoid rounding errors from division.
    scaled_spend = spend * (100 * days_in_month)
    status = (
        when(budget.isNull(), "no_budget")
        .when(days_stored == 0, "no_data")
        .when(spend > budget, "exceeded")
        .when(scaled_spend > budget * days_stored * (100 + TOLERANCE_PERCENT), "over")
        .when(scaled_spend < budget * days_stored * (100 - TOLERANCE_PERCENT), "under")
        .otherwise("on_track")
    )
    return (
        join_summary(
            targets.join(budgets, CLIENT_PLATFORM_KEY, "left"),
            account_spend,
            PLATFORM_ACCOUNT_KEY,
            "left",
        )
        .where(isnotnull("account_id") | budget.isNotNull())
        .select(
            *CLIENT_PLATFORM_KEY,
            "account_id",
            "budget",
            *zero_fill_columns(["days_stored", "spend"])
        )
        .withColumns(
            {
                "days_stored": days_stored.cast("bigint"),
                "projected_spend": safe_divide(spend * days_in_month, days_stored),
                "remaining": budget - spend,
                "status": status,
            }
        )
    )
