"""LinkedIn campaign group, campaign and creative reports.

Analytics rows reference entities only by URN, so they are aggregated by id first and then left-joined to the entity
metadata. Missing metadata never drops a row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, isnull, lit, size

from spendloom.functions.linkedin import (
    conversion_measures_if_supported,
    extract_pivot_ids,
)
from spendloom.functions.measures import DELIVERY_MEASURES, sum_columns
from spendloom.functions.text import first_non_empty, null_to_empty, extract_urn_id
from spendloom.operators.reports import (
    find_available_reports,
    flatten_reports,
    get_platform_totals,
    select_resource_pull,
)
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import REPORT_KEY, Pulls

PIVOT_FIELDS = ("pivot_values",)

_GROUP_LABELS = ("campaign_group_id", "campaign_group_name")


def with_entity_fields(
    rows: DataFrame, entities: DataFrame, kind: str, id_column: str, **fields: str
) -> DataFrame:
    """Left-join entity fields, given as `new_name="field"`, on account and `id_column`. Missing values become ""."""
    lookup = entities.where(col("kind") == kind).select(
        "account_id",
        col("id").alias(id_column),
        *(col(field).alias(name) for name, field in fields.items())
    )
    return rows.join(lookup, ["account_id", id_column], "left").withColumns(
        {name: null_to_empty(name) for name in fields}
    )


def filter_by_campaign(rows: DataFrame, campaign_id: str | None) -> DataFrame:
    """Filter rows by campaign id or URN. Return all rows if no campaign is given."""
    if not campaign_id:
        return rows
    normalized_id = extract_urn_id(lit(campaign_id))
    return rows.where((normalized_id == "") | (col("campaign_id") == normalized_id))


def _any_supports_conversions(*resources: str) -> Column:
    return greatest(
        lit(False), *(col(name)["conversions_supported"] for name in resources)
    )


def _aggregate_by_pivot(
    pulls: Pulls, reports: DataFrame, level: str, conversions_supported: Column
) -> DataFrame:
    """Sum measures per report and entity id. A row is counted in full for each pivot URN that references the id."""
    report_pulls = select_resource_pull(reports, level).withColumn(
        "supported", conversions_supported
    )
    return (
        pulls.only("linkedin", level)
        .rows_of(report_pulls, "supported")
        .withColumns(conversion_measures_if_supported(col("supported")))
        .withColumn("id", explode(extract_pivot_ids("pivot_values", level)))
        .groupBy(*REPORT_KEY, "id")
        .agg(*sum_columns(DELIVERY_MEASURES))
    )


def _get_account_totals(pulls: Pulls, reports: DataFrame, level: str) -> DataFrame:
    return get_platform_totals(pulls, reports).withColumns(
        conversion_measures_if_supported(_any_supports_conversions("account", level))
    )


def get_campaign_rows(
    pulls: Pulls, reports: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each report's campaigns with their name, status and campaign group."""
    rows = _aggregate_by_pivot(
        pulls, reports, "campaign", _any_supports_conversions("account", "campaign")
    )
    return with_entity_fields(
        rows,
        entities,
        "campaign",
        "id",
        name="name",
        status="status",
        campaign_group_id="parent_id",
    )


def build_campaign_report(
    pulls: Pulls, reports: DataFrame, entities: DataFrame
) -> DataFrame:
    """Build each account's campaign report, using the account totals reported by LinkedIn."""
    rows = get_campaign_rows(pulls, reports, entities)
    rows = with_entity_fields(
        rows,
        entities,
        "campaign_group",
        "campaign_group_id",
        campaign_group_name="name",
    )
    return flatten_reports(
        _get_account_totals(pulls, reports, "campaign"),
        rows,
        "campaign",
        ["name", "status", *_GROUP_LABELS],
        ["id"],
    )


def find_available_group_reports(pulls: Pulls) -> DataFrame:
    """Find the available group reports. Those whose group pull has no group ids are `rolled_up` from campaigns."""
    pulls_with_groups = (
        pulls.only("linkedin", "campaign_group")
        .unjudged_rows()
        .where(size(extract_pivot_ids("pivot_values", "campaign_group")) > 0)
        .select("pull_id", lit(True).alias("names_groups"))
        .distinct()
    )
    reports = find_available_reports(
        pulls, ["account", "campaign_group"], optional=["campaign"]
    )
    reports = select_resource_pull(reports, "campaign_group").join(
        pulls_with_groups, "pull_id", "left"
    )
    available_reports = reports.withColumn("rolled_up", isnull("names_groups")).where(
        "NOT rolled_up OR campaign IS NOT NULL"
    )
    return stage(available_reports.drop("pull_id", "names_groups"))


def get_group_rows(pulls: Pulls, reports: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each report's campaign groups. In a rollup, a campaign without a group is treated as its own group."""
    levels = ("account", "campaign_group")
    direct = _aggregate_by_pivot(
        pulls,
        reports.where("NOT rolled_up"),
        "campaign_group",
        _any_supports_conversions(*levels),
    )
    campaigns = _aggregate_by_pivot(
        pulls,
        reports.where("rolled_up"),
        "campaign",
        _any_supports_conversions(*levels, "campaign"),
    )
    rolled_up = (
        with_entity_fields(campaigns, entities, "campaign", "id", group_id="parent_id")
        .groupBy(*REPORT_KEY, first_non_empty("group_id", "id").alias("id"))
        .agg(*sum_columns(DELIVERY_MEASURES))
    )
    return with_entity_fields(
        direct.unionByName(rolled_up),
        entities,
        "campaign_group",
        "id",
        name="name",
        status="status",
    )


def build_group_report(
    pulls: Pulls, reports: DataFrame, entities: DataFrame
) -> DataFrame:
    """Build each account's campaign group report, using the account totals reported by LinkedIn."""
    rows = get_group_rows(pulls, reports, entities)
    return flatten_reports(
        _get_account_totals(pulls, reports, "campaign_group"),
        rows,
        "campaign_group",
        ["name", "status"],
        ["id"],
    )


def get_creative_rows(
    pulls: Pulls, reports: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each report's creatives with their campaign. A missing name falls back to the intended status."""
    rows = compute_creative_totals(pulls, reports)
    fields = {
        "name": "name",
        "status": "status",
        "intended": "intended_status",
        "campaign_id": "parent_id",
    }
    labels = {
        "name": first_non_empty("name", "intended"),
        "status": first_non_empty("intended", "status"),
    }
    return (
        with_entity_fields(rows, entities, "creative", "id", **fields)
        .withColumns(labels)
        .drop("intended")
    )


def compute_creative_totals(pulls: Pulls, reports: DataFrame) -> DataFrame:
    """Sum measures per report and creative, without joining metadata."""
    return _aggregate_by_pivot(
        pulls, reports, "creative", _any_supports_conversions("creative")
    )


def build_creative_report(
    pulls: Pulls,
    reports: DataFrame,
    entities: DataFrame,
    campaign_id: str | None = None,
) -> DataFrame:
    """Build each account's creative report, optionally filtered by campaign, with totals summed from the creatives."""
    rows = filter_by_campaign(get_creative_rows(pulls, reports, entities), campaign_id)
    rows = with_entity_fields(
        rows,
        entities,
        "campaign",
        "campaign_id",
        campaign_name="name",
        campaign_group_id="parent_id",
    )
    rows = with_entity_fields(
        rows,
        entities,
        "campaign_group",
        "campaign_group_id",
        campaign_group_name="name",
    )
    labels = ["name", "status", "campaign_id", "campaign_name", *_GROUP_LABELS]
    return flatten_reports(reports, rows, "creative", labels, ["id"])
