"""Jobs that aggregate and model the accounts' stored daily metrics.

With `since`, a daily-grain job returns rows from that date onward and reads only the lookback history they need.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.functions.presets import DateRange, resolve_preset
from spendloom.jobs import job
from spendloom.models import spend
from spendloom.models.segments import cluster_accounts
from spendloom.operators import trends
from spendloom.plans.inputs import daily_metrics


def _load_paid_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    days: DateRange | None = None,
) -> DataFrame:
    return trends.paid(daily_metrics(spark, data_dir, warehouse_dir, days))


def _get_history_range(since: date | None) -> DateRange | None:
    return (
        DateRange(since - timedelta(weeks=trends.HISTORY_WEEKS), date.max)
        if since
        else None
    )


def _filter_since(df: DataFrame, since: date | None) -> DataFrame:
    return df.where(col("metric_date") >= since) if since else df


@job
def preset_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Precompute each account's metric totals for a dashboard's date picker.

    One row per account and date preset. `previous_spend` is the spend in the preceding period of the same length.
    """
    return trends.compute_totals_by_preset(
        daily_metrics(spark, data_dir, warehouse_dir), as_of
    )


@job
def monthly_source_rollup(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up monthly paid metrics from account to agency level, for billing and planning.

    `entity_level` is 'account', 'source' or 'total'. Within a month, all three levels sum to the same totals.
    """
    return trends.compute_monthly_rollup(
        _load_paid_metrics(spark, data_dir, warehouse_dir)
    )


@job
def rolling_account_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute rolling metrics per ad account to smooth out weekly seasonality.

    One row per stored day, with trailing 7-day spend and click-through rate, spend in the previous 7-day window, and
    month-to-date spend.
    """
    return _filter_since(
        trends.compute_rolling_trends(
            _load_paid_metrics(
                spark, data_dir, warehouse_dir, _get_history_range(since)
            )
        ),
        since,
    )


@job
def spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Flag account days whose spend is over twice, or under half, the same-weekday median of the previous eight weeks.

    Days with fewer than four baseline observations are skipped.
    """
    return _filter_since(
        trends.detect_spend_anomalies(
            _load_paid_metrics(
                spark, data_dir, warehouse_dir, _get_history_range(since)
            )
        ),
        since,
    )


@job
def approx_cost_per_click_quantiles(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate cost-per-click quantiles per ad platform and month, as a benchmark for individual accounts.

    Each account day with spend and clicks is one observation; `p10`, `p50`, `p90` and `p99` are approximate quantiles.
    """
    return trends.compute_cpc_quantiles(
        _load_paid_metrics(spark, data_dir, warehouse_dir)
    )


@job
def spend_response_curves(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a response curve of clicks against daily spend for each ad account.

    One row per account with at least 14 days of both spend and clicks. An `elasticity` of 0.8 means that 10% more spend
    is associated with about 8% more clicks, indicating diminishing returns.
    """
    return spend.fit_response_curves(_load_paid_metrics(spark, data_dir, warehouse_dir))


@job
def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_days: int = 14,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast one week of daily spend for each ad account from the preceding four weeks.

    The output includes the weekday-mean baseline and actual spend. The last `held_out_days` are held out for
    validation; 0 forecasts the coming week.
    """
    return spend.forecast_daily_spend(
        _load_paid_metrics(spark, data_dir, warehouse_dir),
        as_of - timedelta(held_out_days),
    )


@job
def account_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 4,
    preset: str = "LAST_90_DAYS",
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cluster ad accounts by cost per click and click-through rate.

    One row per account that had spend, clicks and impressions. The segments are deterministic for a given input.
    """
    days = resolve_preset(preset, as_of)
    return cluster_accounts(
        _load_paid_metrics(spark, data_dir, warehouse_dir, days), days, segments
    )
