"""Discover a LinkedIn account's campaign groups from several sources, as no single API call lists them reliably."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    concat,
    datediff,
    explode,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from spendloom.functions.linkedin import extract_pivot_ids
from spendloom.functions.presets import resolve_preset
from spendloom.functions.text import first_non_empty
from spendloom.operators.linkedin_reports import (
    find_available_group_reports,
    get_group_rows,
    with_entity_fields,
)
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.picking import filter_min_tier, union_by_name
from spendloom.primitives.scratch import stage
from spendloom.sources.linkedin_responses import (
    ACCOUNT_SCOPES,
    SCHEDULE_COLUMNS,
    CROSS_ACCOUNT_SCOPES,
)
from spendloom.sources.pulls import Pulls, PullFilter

LOOK_BACK_DAYS = (180, 90, 30)

# Sources for the group directory, from highest to lowest priority.
ORIGIN_PRIORITY = (
    *(f"report_{days}" for days in LOOK_BACK_DAYS),
    "discovered",
    *ACCOUNT_SCOPES,
    *CROSS_ACCOUNT_SCOPES,
)

GROUP_COLUMNS = ("id", "name", "status", *SCHEDULE_COLUMNS)


def get_look_back_filter(
    as_of: date, *resources: str, account_id: str | None = None
) -> PullFilter:
    """Return a filter for the LinkedIn pulls used in campaign group discovery."""
    date_ranges = [
        resolve_preset(f"LAST_{days}_DAYS", as_of) for days in LOOK_BACK_DAYS
    ]
    return PullFilter(["linkedin"], resources, date_ranges, accounts=account_id)


def get_search_results(searches: DataFrame) -> DataFrame:
    """Return each search's groups for the requesting account, dropping unrelated groups from cross-account searches."""
    groups = searches.select(
        "account_id", "scope", posexplode("groups").alias("place", "group")
    )
    owner = col("group.owner")
    belongs_to_account = col("scope").isin(*ACCOUNT_SCOPES) | (
        (owner != "") & (owner == col("account_id"))
    )
    return groups.where(belongs_to_account & (col("group.id") != "")).select(
        "account_id",
        "scope",
        (col("place") + 1).cast("bigint").alias("element_no"),
        *(f"group.{name}" for name in GROUP_COLUMNS),
    )


def discover_groups(
    pulls: Pulls, records: DataFrame, resolved_accounts: DataFrame | None = None
) -> DataFrame:
    """Return the groups referenced by current pulls, directly or through a campaign, with their entity fields.

    Entity fields are blank for groups without a record. Accounts in `resolved_accounts` are excluded.
    """
    is_direct = col("resource") == "campaign_group"
    pivot_ids = when(
        is_direct, extract_pivot_ids("pivot_values", "campaign_group")
    ).otherwise(extract_pivot_ids("pivot_values", "campaign"))
    pulls = pulls.only("linkedin", "campaign_group", "campaign")
    current_pulls = (
        pulls.current()
        if resolved_accounts is None
        else pulls.current().join(resolved_accounts, "account_id", "left_anti")
    )
    entity_refs = (
        pulls.rows_of(current_pulls)
        .select("account_id", "resource", explode(pivot_ids).alias("id"))
        .distinct()
    )
    groups = (
        with_entity_fields(
            entity_refs, records, "campaign", "id", parent_id="parent_id"
        )
        .groupBy(
            "account_id",
            when(is_direct, col("id")).otherwise(col("parent_id")).alias("id"),
        )
        .agg(
            bool_or(is_direct).alias("seen_directly"),
            bool_or(~is_direct).alias("seen_via_campaign"),
        )
        .where("id != ''")
    )
    return with_entity_fields(
        groups,
        records,
        "campaign_group",
        "id",
        **{name: name for name in GROUP_COLUMNS[1:]},
    )


def build_group_directory(
    pulls: Pulls, records: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return each account's groups, ranked by name, from the first source in `ORIGIN_PRIORITY` that has results.

    An empty account-scoped search confirms that the account has no groups. It becomes a sentinel row with a null ID,
    which suppresses lower-priority sources and is then dropped. If a report references a group directly, its account is
    resolved and lower-priority sources are not computed for it.
    """
    reports = find_available_group_reports(pulls)
    resolved_accounts = reports.where("NOT rolled_up").select("account_id")
    searches = searches.join(resolved_accounts, "account_id", "left_anti")
    report_origin = concat(
        lit("report_"), (datediff("range_end", "range_start") + 1).cast("string")
    )
    report_groups = get_group_rows(pulls, reports, records).withColumn(
        "origin", report_origin
    )
    empty_searches = searches.where(
        col("scope").isin(*ACCOUNT_SCOPES) & (size("groups") == 0)
    )
    candidates = union_by_name(
        report_groups.withColumns({name: lit("") for name in SCHEDULE_COLUMNS}),
        discover_groups(pulls, records, resolved_accounts).withColumn(
            "origin", lit("discovered")
        ),
        union_by_name(
            get_search_results(searches), empty_searches.drop("groups")
        ).withColumnRenamed("scope", "origin"),
    )
    tier = array_position(lit(list(ORIGIN_PRIORITY)), col("origin")).alias("tier")
    candidates = stage(
        candidates.select("account_id", "origin", tier, "element_no", *GROUP_COLUMNS)
    )
    selected_groups = filter_min_tier(candidates, ["account_id"]).where(
        col("id").isNotNull()
    )
    sort_keys = [lower(first_non_empty("name", "id")), "element_no", "id"]
    return with_row_number(selected_groups, ["account_id"], sort_keys).select(
        "account_id", "position", "origin", *GROUP_COLUMNS
    )
