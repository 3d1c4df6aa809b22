"""Meta campaign and ad set reports. Insight rows keep their source grain and are never re-aggregated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from spendloom.functions.measures import MEASURES, amount, null_to_zero
from spendloom.functions.meta import ConversionActionRules
from spendloom.functions.text import null_to_empty
from spendloom.operators.reports import (
    flatten_reports,
    get_platform_totals,
    select_resource_pull,
)
from spendloom.sources.pulls import REPORT_KEY, Pulls

CAMPAIGN_FIELDS = ("campaign_id", "campaign_name")
ADSET_FIELDS = (*CAMPAIGN_FIELDS, "adset_id", "adset_name")
ACTION_FIELDS = ("actions", "action_values")


def spend_desc_order() -> list[Column]:
    """Return the sort keys for Meta reports: spend descending, with ties broken by arrival order."""
    return [-col("spend"), col("arrival")]


def get_insight_rows(pulls: Pulls, reports: DataFrame, level: str) -> DataFrame:
    """Return each report's 'campaign' or 'adset' rows. Status is empty because insights do not include it."""
    return pulls.rows_of(select_resource_pull(reports, level)).select(
        *REPORT_KEY,
        "arrival",
        col(f"{level}_id").alias("id"),
        col(f"{level}_name").alias("name"),
        lit("").alias("status"),
        *CAMPAIGN_FIELDS,
        *MEASURES,
    )


def campaign_report(pulls: Pulls, reports: DataFrame) -> DataFrame:
    """Build each account's campaign report, using the account totals reported by Meta."""
    campaigns = get_insight_rows(pulls, reports, "campaign")
    return flatten_reports(
        get_platform_totals(pulls, reports),
        campaigns,
        "campaign",
        ["name", "status"],
        spend_desc_order(),
    )


def build_adset_report(
    pulls: Pulls, reports: DataFrame, campaign_id: str | None = None
) -> DataFrame:
    """Build each account's ad set report, optionally filtered by campaign, with totals summed from the ad sets."""
    adsets = get_insight_rows(pulls, reports, "adset")
    if campaign_id and campaign_id.strip():
        adsets = adsets.where(col("campaign_id") == campaign_id.strip())
    return flatten_reports(
        reports,
        adsets,
        "adset",
        ["name", "status", *CAMPAIGN_FIELDS],
        spend_desc_order(),
    )


def build_action_breakdown(pulls: Pulls, rules: ConversionActionRules) -> DataFrame:
    """Sum the count and value per action type in each account's current pull, and add its conversion treatment."""
    counts, values = (coalesce(name, array()) for name in ACTION_FIELDS)
    rows = pulls.rows_of(pulls.current()).withColumn("counts", size(counts))
    actions = rows.select(
        "account_id",
        "counts",
        posexplode(concat(counts, values)).alias("place", "action"),
    )
    is_count = col("place") < col("counts")
    value = amount(col("action.value"))
    totals = actions.groupBy(
        "account_id", lower(null_to_empty("action.action_type")).alias("action_type")
    ).agg(
        null_to_zero(F.sum(when(is_count, value))).alias("action_count"),
        null_to_zero(F.sum(when(~is_count, value))).alias("action_value"),
    )
    treatment = rules.treatment("action_type").alias("treatment")
    return totals.select(
        "account_id", "action_type", treatment, "action_count", "action_value"
    )
