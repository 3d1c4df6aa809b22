"""Per-account models of daily spend, each fitted by a single aggregation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from spendloom.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    median_of_sorted,
    safe_divide,
)
from spendloom.functions.presets import DateRange
from spendloom.operators.coverage import ACCOUNT_KEY

MIN_DAYS = 14
HISTORY_DAYS = 28

# Weight of the day-of-week median. Four samples are noisy, so the weekday/weekend median gets most of the weight.
_WEEKDAY_WEIGHT = 0.25


def fit_response_curves(metrics: DataFrame) -> DataFrame:
    """Fit a least squares regression of ln(clicks) on ln(spend). An elasticity below 1 means diminishing returns."""
    y, x = ln("clicks"), ln("spend")
    clicks_vary = F.min("clicks") < F.max("clicks")
    fits = (
        metrics.where("spend > 0 AND clicks > 0")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("days"),
            regr_intercept(y, x).alias("intercept"),
            when(clicks_vary, regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
            when(clicks_vary, regr_r2(y, x)).alias("r_squared"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
    )
    return fits.where((col("days") >= MIN_DAYS) & col("spend_varies")).drop(
        "spend_varies"
    )


def forecast_daily_spend(
    metrics: DataFrame, cutoff_date: date, horizon: int = 7
) -> DataFrame:
    """Forecast daily spend after `cutoff_date`, with a day-of-week mean baseline and actual spend where available.

    Spend differs mostly between weekdays and weekends, and outages and spikes distort means. The forecast
    therefore blends the day-of-week median with the median for the same day type (weekday or weekend).
    """
    history_range = DateRange(cutoff_date - timedelta(HISTORY_DAYS - 1), cutoff_date)
    forecast_range = DateRange(
        cutoff_date + timedelta(1), cutoff_date + timedelta(horizon)
    )
    in_history = history_range.holds("metric_date")
    day = col("metric_date")
    row = struct("spend", day.alias("day"))
    accounts = (
        metrics.where(DateRange(history_range.start, forecast_range.end).holds(day))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            sort_array(collect_list(when(in_history, row))).alias("history"),
            collect_list(when(~in_history, row)).alias("outcomes"),
            F.sum(when(in_history, col("spend"))).alias("total"),
        )
        .where((size("history") >= MIN_DAYS) & (col("total") > 0))
    )
    samples = {
        "same_weekday": F.filter(
            "history", lambda record: weekday(record["day"]) == weekday(day)
        )["spend"],
        "like_days": F.filter(
            "history", lambda record: _is_weekend(record["day"]) == _is_weekend(day)
        )["spend"],
    }
    day_type_median = coalesce(
        median_of_sorted("like_days"), median_of_sorted("history.spend")
    ).cast("double")
    weekday_median = coalesce(
        median_of_sorted("same_weekday").cast("double"), day_type_median
    )
    return (
        accounts.withColumn("metric_date", explode(forecast_range.days()))
        .withColumns(samples)
        .select(
            *ACCOUNT_KEY,
            "metric_date",
            greatest(
                day_type_median * (1 - _WEEKDAY_WEIGHT)
                + weekday_median * _WEEKDAY_WEIGHT,
                lit(0.0),
            ).alias("forecast_spend"),
            coalesce(
                _array_mean("same_weekday"), safe_divide("total", size("history"))
            ).alias("baseline_spend"),
            get(F.filter("outcomes", lambda record: record["day"] == day), 0)[
                "spend"
            ].alias("actual_spend"),
        )
    )


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def _array_mean(array_col: str) -> Column:
    total = aggregate(
        array_col,
        lit(0).cast(TOTAL_DECIMAL_TYPE),
        lambda acc, x: (acc + x).cast(TOTAL_DECIMAL_TYPE),
    )
    return safe_divide(total, size(array_col))
