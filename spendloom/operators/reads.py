"""Read filtered, sorted and limited pages from the unified warehouse, for a single request or a batch."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    to_json,
    when,
)

from spendloom.functions.dates import date_sequence, parse_date_prefix
from spendloom.functions.ids import normalize_source_filter
from spendloom.functions.measures import MEASURES, null_to_zero
from spendloom.functions.presets import DateRange
from spendloom.functions.text import extract_urn_id, trim_whitespace
from spendloom.primitives.scratch import stage
from spendloom.primitives.session_settings import session_setting
from spendloom.sources.requests import get_argument

DEFAULT_LIMIT = 5_000
MAX_LIMIT = 20_000

PAGE_ORDER = ("metric_date", "source", "account_id")
PAGE_COLUMNS = ("source", "account_id", "metric_date", *MEASURES, "synced_at")


def get_metrics_page(
    metrics: DataFrame,
    from_date: date,
    to_date: date,
    source: str | None = None,
    account_id: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first rows in a date range, with optional source and account filters. Raise ValueError if reversed."""
    if from_date > to_date:
        raise ValueError(f"The range from {from_date} to {to_date} is reversed")
    rows = metrics.where(col("metric_date").between(from_date, to_date))
    if source:
        rows = rows.where(col("source") == normalize_source_filter(lit(source)))
    if account_id and account_id.strip():
        rows = rows.where(col("account_id") == extract_urn_id(lit(account_id)))
    return (
        rows.select(*PAGE_COLUMNS)
        .orderBy(*PAGE_ORDER)
        .limit(min(max(limit, 1), MAX_LIMIT))
    )


def parse_read_requests(requests: DataFrame) -> DataFrame:
    """Extract the filters and limit of each parseable warehouse request, with a `rejection` reason if it is invalid."""
    source = get_argument("source")
    account = get_argument("account_id")
    limit = to_json(get_argument("limit", "variant"))
    limit = when(limit.rlike(r"\A-?\d+\z"), limit.cast("double")).otherwise(
        DEFAULT_LIMIT
    )
    read_requests = requests.select(
        "request_id",
        *(
            parse_date_prefix(trim_whitespace(get_argument(name))).alias(name)
            for name in ("from_date", "to_date")
        ),
        when(source != "", normalize_source_filter(source)).alias("wanted_source"),
        when(trim_whitespace(account) != "", extract_urn_id(account)).alias(
            "account_id"
        ),
        least(greatest(limit, lit(1)), lit(MAX_LIMIT))
        .cast("bigint")
        .alias("row_limit"),
    )
    rejection_reason = (
        when(isnull("from_date"), "from_date is missing or not a date")
        .when(isnull("to_date"), "to_date is missing or not a date")
        .when(col("from_date") > col("to_date"), "from_date is after to_date")
    )
    return read_requests.withColumn("rejection", rejection_reason)


def get_metrics_pages(
    load_metrics: Callable[[DateRange], DataFrame], read_requests: DataFrame
) -> DataFrame:
    """Return each valid request's page with a 1-based `position`. `load_metrics` loads a date range's daily rows.

    Row counts cover only the requested date span, and only the dates the pages need are read in full and ranked.
    """
    valid_requests = read_requests.where(isnull("rejection"))
    metrics = load_metrics(_get_date_span(valid_requests, "from_date", "to_date"))
    row_counts = stage(
        metrics.groupBy("metric_date", "source").agg(count("*").alias("size"))
    )
    stored_range = _get_date_span(row_counts, "metric_date", "metric_date")
    stored_dates = date_sequence(
        greatest("from_date", lit(stored_range.start)),
        least("to_date", lit(stored_range.end)),
    )
    request_dates = valid_requests.select(
        "request_id",
        explode(stored_dates).alias("metric_date"),
        "wanted_source",
        "account_id",
        "row_limit",
    )
    has_account_filter = col("account_id").isNotNull()
    columns = ["request_id", "position", *PAGE_COLUMNS]
    single_account_pages = _get_single_account_pages(
        metrics, request_dates.where(has_account_filter)
    )
    cross_account_pages = _get_cross_account_pages(
        load_metrics,
        row_counts,
        request_dates.where(~has_account_filter).drop("account_id"),
    )
    return single_account_pages.select(columns).unionByName(
        cross_account_pages.select(columns)
    )


def _get_date_span(df: DataFrame, start_column: str, end_column: str) -> DateRange:
    """Return the range from min `start_column` to max `end_column`, or an empty range if there are no rows."""
    start, end = df.agg(F.min(start_column), F.max(end_column)).first()
    return (
        DateRange(start, end)
        if start
        else DateRange(date(1970, 1, 2), date(1970, 1, 1))
    )


def _matches_source() -> Column:
    return isnull("wanted_source") | (col("wanted_source") == col("source"))


def _get_single_account_pages(
    metrics: DataFrame, request_dates: DataFrame
) -> DataFrame:
    """Rank and limit each request's rows. Sorting is cheap, as an account has at most one row per date and source."""
    position = row_number().over(Window.partitionBy("request_id").orderBy(*PAGE_ORDER))
    matches = request_dates.join(metrics, ["account_id", "metric_date"]).where(
        _matches_source()
    )
    return matches.withColumn("position", position.cast("bigint")).where(
        "position <= row_limit"
    )


def _get_cross_account_pages(
    load_metrics: Callable[[DateRange], DataFrame],
    row_counts: DataFrame,
    request_dates: DataFrame,
) -> DataFrame:
    """Use the row count of each (date, source) partition to fetch only the rows that each request needs from it."""
    partition_keys = ["metric_date", "source"]
    preceding_window = (
        Window.partitionBy("request_id")
        .orderBy(*partition_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    read_plan = stage(
        request_dates.join(row_counts, "metric_date")
        .where(_matches_source())
        .withColumn("before", null_to_zero(F.sum("size").over(preceding_window)))
        .where("before < row_limit")
        .withColumn("taken", least("size", col("row_limit") - col("before")))
    )
    pruned_metrics = load_metrics(
        _get_date_span(read_plan, "metric_date", "metric_date")
    ).join(read_plan, partition_keys, "left_semi")
    ranked = pruned_metrics.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*partition_keys).orderBy("account_id")),
    )
    # Within this threshold each task keeps only its top rows per window partition, which avoids a full partition sort.
    with session_setting(
        row_counts.sparkSession,
        "spark.sql.optimizer.windowGroupLimitThreshold",
        str(MAX_LIMIT),
    ):
        top_rows = stage(ranked.where(col("rank") <= MAX_LIMIT))
    rows = read_plan.withColumn("rank", explode(sequence(lit(1), "taken"))).join(
        top_rows, [*partition_keys, "rank"]
    )
    return rows.withColumn("position", col("before") + col("rank"))
