"""Gap-free daily series from ad platform pulls and site events.

A valid pull covers every date in its range, so dates without rows are zero-filled. Dates not covered by any valid pull
are unknown and are omitted. Input pulls must have daily granularity and be assembled with `SERIES_FIELDS`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from spendloom.functions.dates import parse_compact_date, date_sequence, to_utc_date
from spendloom.functions.events import PROPERTY_KEY, in_shard_range, traffic_aggregates
from spendloom.functions.linkedin import conversion_measures_if_supported
from spendloom.functions.measures import (
    COUNT_MEASURES,
    MEASURES,
    TOTAL_DECIMAL_TYPE,
    exact_sum,
    null_to_zero,
    safe_divide,
    sum_columns,
    zero_fill_columns,
)
from spendloom.functions.presets import DateRange
from spendloom.functions.text import null_to_empty
from spendloom.primitives.ordering import OrderedGroups
from spendloom.primitives.picking import last_non_empty, last_per_key
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import PULL_ORDER, Pulls

# account_id comes first because Spark sorts fastest when the leading column has high cardinality.
ACCOUNT_DAY_KEY = ("account_id", "platform", "metric_date")
SERIES_FIELDS = ("metric_date",)
CAMPAIGN_FIELDS = (*SERIES_FIELDS, "campaign_id", "campaign_name")


def _explode_pull_dates(
    selected_pulls: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    start = col("range_start")
    end = col("range_end")
    if date_range:
        start = greatest(start, lit(date_range.start))
        end = least(end, lit(date_range.end))
    metric_date = explode(date_sequence(start, end)).alias("metric_date")
    return selected_pulls.select("platform", "account_id", metric_date, *PULL_ORDER)


def _with_measures(pull_dates: DataFrame, pulls: Pulls) -> DataFrame:
    """Add daily measures, summing Google and LinkedIn's partial rows and keeping the last of Meta's duplicate rows."""
    platform = col("platform")

    def aggregate_measure(name: str) -> Column:
        summed = exact_sum(name) if name in COUNT_MEASURES else F.sum(name)
        return (
            when(platform == "meta", max_by(name, "arrival"))
            .otherwise(summed)
            .alias(name)
        )

    daily_totals = (
        pulls.unjudged_rows()
        .withColumns(
            conversion_measures_if_supported(
                (platform != "linkedin") | col("conversions_supported")
            )
        )
        .groupBy("pull_id", "platform", "metric_date")
        .agg(*map(aggregate_measure, MEASURES))
    )
    joined = pull_dates.join(
        daily_totals, ["pull_id", "platform", "metric_date"], "left"
    )
    typed_measures = (
        null_to_zero(name)
        .try_cast("bigint" if name in COUNT_MEASURES else TOTAL_DECIMAL_TYPE)
        .alias(name)
        for name in MEASURES
    )
    return joined.select(*ACCOUNT_DAY_KEY, *typed_measures, *PULL_ORDER)


def is_storable() -> Column:
    """Check that all of a row's daily totals fit the warehouse column types. Totals that overflow are null."""
    return least(*map(isnotnull, MEASURES))


def build_pull_series(pulls: Pulls, selected_pulls: DataFrame) -> DataFrame:
    """Return one row per selected valid pull and date in its range. See `is_storable` for overflow handling."""
    return _with_measures(_explode_pull_dates(selected_pulls), pulls)


def get_latest_pull_per_day(
    pulls: Pulls, date_range: DateRange | None = None
) -> DataFrame:
    """Return the latest valid pull covering each account and date."""
    return last_per_key(
        _explode_pull_dates(pulls.good(), date_range), ACCOUNT_DAY_KEY, PULL_ORDER
    )


def get_latest_daily_metrics(
    pulls: Pulls, date_range: DateRange | None = None
) -> DataFrame:
    """Return metrics from the latest valid pull for each account and date. See `is_storable` for overflow handling."""
    return _with_measures(get_latest_pull_per_day(pulls, date_range), pulls)


def to_warehouse_schema(series: DataFrame) -> DataFrame:
    """Add the warehouse columns `source` and `synced_at`, using the pull's fetch time as the sync time."""
    return series.withColumns(
        {"source": col("platform"), "synced_at": col("fetched_at")}
    )


def get_campaign_daily_metrics(pulls: Pulls, latest_pulls: DataFrame) -> DataFrame:
    """Aggregate each date's latest pull by campaign, without zero-filling missing dates. Requires `CAMPAIGN_FIELDS`."""
    return (
        pulls.unjudged_rows()
        .join(latest_pulls, ["pull_id", "metric_date"], "left_semi")
        .groupBy(
            "platform",
            "account_id",
            null_to_empty("campaign_id").alias("campaign_id"),
            "metric_date",
        )
        .agg(
            last_non_empty("campaign_name", ["arrival"]),
            *sum_columns(),
            F.max("fetched_at").alias("synced_at"),
        )
    )


def _build_pull_history(pulls: Pulls) -> OrderedGroups:
    """Return each valid pull's measures per account and date, in pull order, with the previous pull's as `earlier`."""
    history = OrderedGroups.of(
        stage(build_pull_series(pulls, pulls.good())), ACCOUNT_DAY_KEY, PULL_ORDER
    )
    return history.with_previous("earlier", struct(*MEASURES))


def build_restatement_history(pulls: Pulls) -> DataFrame:
    """Build an SCD Type 2 history per account and date. A pull with unchanged measures adds no version."""
    versions = (
        _build_pull_history(pulls)
        .where(~struct(*MEASURES).eqNullSafe(col("earlier")))
        .with_position("version")
        .with_next("valid_to", col("fetched_at"))
    )
    return versions.rows.withColumnRenamed("fetched_at", "valid_from").select(
        "platform",
        "account_id",
        "metric_date",
        "version",
        "pull_id",
        *MEASURES,
        "valid_from",
        "valid_to",
    )


def summarize_revisions_by_age(pulls: Pulls) -> DataFrame:
    """Summarize the frequency and size of revisions by platform and age of the data when it was re-pulled."""
    previous = col("earlier")
    absolute_deltas = {
        f"{name}_moved": F.sum(F.abs(col(name) - previous[name]))
        for name in ("spend", "conversions")
    }
    return (
        _build_pull_history(pulls)
        .rows.where(previous.isNotNull())
        .groupBy(
            "platform",
            datediff(to_utc_date("fetched_at"), "metric_date").alias("age_days"),
        )
        .agg(
            count("*").alias("days_pulled_again"),
            count_if(struct(*MEASURES) != previous).alias("days_revised"),
            *(total.alias(name) for name, total in absolute_deltas.items()),
        )
        .withColumn("revised_share", safe_divide("days_revised", "days_pulled_again"))
    )


def aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    """Count traffic per property and event date. Dates are parsed after aggregation; invalid dates become null."""
    counts = events.groupBy(*PROPERTY_KEY, "event_date").agg(*traffic_aggregates())
    return counts.withColumn("metric_date", parse_compact_date("event_date")).drop(
        "event_date"
    )


def build_event_series(
    events: DataFrame, targets: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return one row per target account and date from in-range shards. Sites have zero spend and conversion value."""
    spine = targets.select(
        *PROPERTY_KEY, "account_id", explode(date_range.days()).alias("metric_date")
    )
    zero = lit(0).cast(TOTAL_DECIMAL_TYPE)
    return (
        spine.join(
            aggregate_daily_traffic(events.where(in_shard_range(date_range))),
            [*PROPERTY_KEY, "metric_date"],
            "left",
        )
        .withColumns({"spend": zero, "conversion_value": zero})
        .select(
            lit("ga4").alias("source"),
            "account_id",
            "metric_date",
            *zero_fill_columns(),
        )
    )
