"""Aggregations, rolling trends and anomaly detection over the unified warehouse.

Each account has one row per day, so window partitions are bounded by the number of days regardless of account size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    weekday,
    when,
)

from spendloom.functions.measures import (
    MEASURES,
    click_through_rate,
    median_of_sorted,
    null_to_zero,
    safe_divide,
    sum_columns,
)
from spendloom.functions.presets import PRESETS, resolve_preset
from spendloom.operators.coverage import ACCOUNT_KEY
from spendloom.settings import AD_SOURCES

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Lookback period for the anomaly baseline. It is also longer than every rolling trend window.
HISTORY_WEEKS = 8


def paid(metrics: DataFrame) -> DataFrame:
    """Return the rows whose source is an ad platform."""
    return metrics.where(col("source").isin(*AD_SOURCES))


def _month_start() -> Column:
    return trunc("metric_date", "month")


def compute_totals_by_preset(metrics: DataFrame, as_of: date) -> DataFrame:
    """Compute totals per account and preset, with the spend for the preceding period of equal length.

    The boundaries of all periods split the dates into a few buckets. Daily rows are pre-aggregated by bucket, so only
    the bucket totals are exploded for each preset.
    """
    ranges = {name: resolve_preset(name, as_of) for name in PRESETS}
    bounds = {
        bound
        for period in ranges.values()
        for bound in (period.previous().start, period.start, period.end + timedelta(1))
    }
    metric_date = col("metric_date")
    bucket_start = coalesce(
        *(
            when(metric_date >= bound, lit(bound))
            for bound in sorted(bounds, reverse=True)
        )
    )
    periods = array(
        *(
            struct(
                lit(name).alias("preset"),
                lit(period.start).alias("range_start"),
                lit(period.end).alias("range_end"),
                lit(period.previous().start).alias("previous_start"),
            )
            for name, period in ranges.items()
        )
    )
    in_current_period = expr("stretch BETWEEN range_start AND range_end")
    in_previous_period = expr("stretch >= previous_start AND stretch < range_start")
    total_columns = ("days_stored", *MEASURES)
    return (
        metrics.groupBy(*ACCOUNT_KEY, bucket_start.alias("stretch"))
        .agg(count("*").alias("days_stored"), *sum_columns())
        .select("*", inline(periods))
        .groupBy(*ACCOUNT_KEY, "preset", "range_start", "range_end")
        .agg(
            *(
                null_to_zero(F.sum(when(in_current_period, col(name)))).alias(name)
                for name in total_columns
            ),
            null_to_zero(F.sum(when(in_previous_period, col("spend")))).alias(
                "previous_spend"
            ),
        )
        .select(
            *ACCOUNT_KEY,
            "preset",
            "range_start",
            "range_end",
            *total_columns,
            click_through_rate().alias("ctr"),
            "previous_spend",
        )
    )


def compute_monthly_rollup(metrics: DataFrame) -> DataFrame:
    """Compute monthly totals per account, per source and overall, with the number of accounts that had spend."""
    account_months = metrics.groupBy(_month_start().alias("month"), *ACCOUNT_KEY).agg(
        *sum_columns(), bool_or(col("spend") > 0).alias("active")
    )
    level = when(grouping("source") == 1, "total").when(
        grouping("account_id") == 1, "source"
    )
    return (
        account_months.groupingSets(
            [["month", *ACCOUNT_KEY], ["month", "source"], ["month"]],
            "month",
            *ACCOUNT_KEY,
        )
        .agg(
            level.otherwise("account").alias("entity_level"),
            *sum_columns(),
            count_if("active").alias("active_accounts"),
        )
        .fillna("", subset=list(ACCOUNT_KEY))
        .select(
            "month",
            "entity_level",
            *ACCOUNT_KEY,
            *MEASURES,
            "active_accounts",
            click_through_rate().alias("ctr"),
        )
    )


def compute_rolling_trends(metrics: DataFrame) -> DataFrame:
    """Compute trailing 7-day, previous 7-day and month-to-date metrics for each day. Missing days add nothing."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day_number")
    week_window = account_window.rangeBetween(-6, 0)
    previous_week_window = account_window.rangeBetween(-13, -7)
    month_window = Window.partitionBy(*ACCOUNT_KEY, _month_start()).orderBy(
        "day_number"
    )
    return metrics.withColumn("day_number", unix_date("metric_date")).select(
        *ACCOUNT_KEY,
        "metric_date",
        F.sum("spend").over(week_window).alias("spend_7d"),
        count("*").over(week_window).alias("days_7d"),
        click_through_rate(
            F.sum("clicks").over(week_window), F.sum("impressions").over(week_window)
        ).alias("ctr_7d"),
        null_to_zero(F.sum("spend").over(previous_week_window)).alias(
            "previous_spend_7d"
        ),
        F.sum("spend").over(month_window).alias("spend_month_to_date"),
    )


def detect_spend_anomalies(
    metrics: DataFrame,
    weeks: int = HISTORY_WEEKS,
    min_history: int = 4,
    factor: int = 2,
) -> DataFrame:
    """Return days whose spend is above `factor` or below 1 / `factor` times the recent median for that weekday."""
    weekday_window = Window.partitionBy(*ACCOUNT_KEY, weekday("metric_date")).orderBy(
        unix_date("metric_date")
    )
    history = sort_array(
        collect_list("spend").over(weekday_window.rangeBetween(-7 * weeks, -7))
    )
    spend = col("spend")
    baseline = col("usual_spend")
    anomaly_type = when(spend > baseline * factor, "spike").when(
        spend * factor < baseline, "drop"
    )
    return (
        metrics.withColumn("history", history)
        .withColumns(
            {
                "usual_spend": median_of_sorted("history"),
                "history_days": size("history").cast("bigint"),
            }
        )
        .where(
            (col("history_days") >= min_history)
            & (baseline > 0)
            & anomaly_type.isNotNull()
        )
        .select(
            *ACCOUNT_KEY,
            "metric_date",
            anomaly_type.alias("kind"),
            "spend",
            "usual_spend",
            "history_days",
        )
    )


def compute_cpc_quantiles(metrics: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of daily cost per click by source and month, with relative rank error up to 1 / `accuracy`."""
    approx_quantiles = percentile_approx(
        safe_divide("spend", "clicks"), list(QUANTILES.values()), accuracy
    )
    return (
        metrics.where("spend > 0 AND clicks > 0")
        .groupBy("source", _month_start().alias("month"))
        .agg(
            count("*").alias("account_days"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
