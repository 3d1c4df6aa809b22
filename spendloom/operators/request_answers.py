"""Process report requests in batch, using joins instead of one query per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    substring_index,
    when,
)

from spendloom.functions.ids import normalize_account_id
from spendloom.functions.measures import DELIVERY_MEASURES, null_to_zero, sum_columns
from spendloom.functions.presets import (
    DEFAULT_PRESET,
    PRESETS,
    preset_bounds,
    normalize_preset_name,
)
from spendloom.functions.text import null_to_empty, extract_urn_id, trim_whitespace
from spendloom.primitives.joins import join_summary
from spendloom.sources.pulls import REPORT_KEY
from spendloom.sources.requests import get_argument

CHILD_REPORT_ROUTES = ("meta.adsets.performance", "linkedin.creatives.performance")


def with_date_range(
    requests: DataFrame, as_of: Column, strict: bool = False
) -> DataFrame:
    """Add as_of, preset, known, range_start and range_end from the `date_range` argument of parseable requests.

    An unknown preset falls back to the default, or raises ValueError if `strict`.
    """
    with_preset = requests.withColumns(
        {"as_of": as_of, "preset": normalize_preset_name(get_argument("date_range"))}
    )
    is_known = col("preset").isin(*PRESETS)
    if strict and (
        invalid_request := with_preset.where(~is_known)
        .select("request_id", "preset")
        .first()
    ):
        raise ValueError(
            f"Request {invalid_request.request_id} has the unknown date preset {invalid_request.preset!r}"
        )
    resolved_columns = {
        "preset": when(is_known, col("preset")).otherwise(DEFAULT_PRESET),
        "known": is_known,
    }
    return with_preset.withColumns(resolved_columns).withColumns(
        preset_bounds("preset", "as_of")
    )


def compute_filtered_totals(
    requests: DataFrame, reports: DataFrame, children: DataFrame
) -> DataFrame:
    """Sum the child rows matching each ad set or creative request. Requests must have a resolved date range.

    Child rows are pre-aggregated per campaign and per report, so repeated requests only cost a lookup.
    """
    join_keys = ["platform", *REPORT_KEY]
    campaign_id = get_argument("campaign_id")
    normalized_requests = requests.withColumn(
        "platform", substring_index("route", ".", 1)
    ).withColumns(
        {
            "account_id": normalize_account_id("platform", get_argument("account_id")),
            "filter": when(
                col("platform") == "meta", null_to_empty(trim_whitespace(campaign_id))
            ).otherwise(extract_urn_id(campaign_id)),
        }
    )
    totals = (
        children.withColumn(
            "filter", explode(array_distinct(array(lit(""), "campaign_id")))
        )
        .groupBy(*join_keys, "filter")
        .agg(count("*").alias("child_count"), *sum_columns(DELIVERY_MEASURES))
    )
    outcome = when(~col("known") | (col("account_id") == ""), "invalid").when(
        col("has_pull"), "ok"
    )
    is_ok = col("outcome") == "ok"
    measure_columns = (
        when(is_ok, null_to_zero(name)).alias(name)
        for name in ("child_count", *DELIVERY_MEASURES)
    )
    normalized_requests = normalized_requests.join(
        reports.select(*join_keys, lit(True).alias("has_pull")), join_keys, "left"
    )
    results = join_summary(normalized_requests, totals, [*join_keys, "filter"], "left")
    return results.withColumn("outcome", outcome.otherwise("no_data")).select(
        "request_id", "outcome", *measure_columns
    )
