"""Reporting jobs for LinkedIn accounts and their campaign hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.presets import DEFAULT_PRESET, resolve_preset
from spendloom.jobs import job
from spendloom.operators import directories, linkedin_groups, linkedin_reports
from spendloom.operators.linkedin_reports import PIVOT_FIELDS
from spendloom.operators.reports import (
    find_accounts_without_report,
    find_available_reports,
)
from spendloom.plans import inputs
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.scratch import stage
from spendloom.sources.linkedin_responses import (
    ENTITY_KINDS,
    get_entity_records,
    parse_group_searches,
)
from spendloom.sources.pulls import PullFilter, assemble_pulls
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import Warehouse

_PARENT_LEVELS = ("campaign_group", "campaign")


@job
def linkedin_account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts returned by LinkedIn, with normalized IDs and without deduplication."""
    return directories.linkedin_accounts(
        read_table(spark, data_dir, "ad_accounts")
    ).drop("platform")


@job
def linkedin_entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each LinkedIn campaign group, campaign and creative.

    There is one row per account and entity, from its latest single or batch response. The entity is omitted if that
    response failed. `parent_id` links a creative to its campaign and a campaign to its group.
    """
    return get_entity_records(read_table(spark, data_dir, "linkedin_responses"))


@job
def linkedin_campaign_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each LinkedIn account's spend by campaign.

    Position 0 holds the account totals reported by LinkedIn. Campaigns follow in ID order, with their name, status
    and group where available. Accounts without valid pulls at both levels are written to the side output
    `linkedin_campaign_report_left_out`.
    """
    levels = ("account", "campaign")
    pull_filter = PullFilter(
        ["linkedin"], levels, [resolve_preset(preset, as_of)], accounts=account_id
    )
    pages = read_table(spark, data_dir, "report_pages")
    with meanwhile(
        stage,
        inputs.linkedin_records(
            spark, data_dir, *_PARENT_LEVELS, account_id=account_id
        ),
    ) as records_future:
        pulls = assemble_pulls(pages, pull_filter, fields=PIVOT_FIELDS)
        reports = stage(find_available_reports(pulls, levels))
    skipped_accounts = find_accounts_without_report(pages, pull_filter, pulls, reports)
    with Warehouse(spark, warehouse_dir).writing(
        "linkedin_campaign_report_left_out", skipped_accounts
    ):
        return linkedin_reports.build_campaign_report(
            pulls, reports, records_future.result()
        )


@job
def linkedin_group_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each LinkedIn account's spend by campaign group.

    Position 0 holds the account totals reported by LinkedIn, and groups follow in ID order. If LinkedIn reports no
    groups, they are rolled up from the account's campaigns. Accounts without the required valid pulls are written to
    the side output `linkedin_group_report_left_out`.
    """
    levels = ("account", *_PARENT_LEVELS)
    pull_filter = PullFilter(
        ["linkedin"], levels, [resolve_preset(preset, as_of)], accounts=account_id
    )
    pages = read_table(spark, data_dir, "report_pages")
    with meanwhile(
        stage,
        inputs.linkedin_records(
            spark, data_dir, *_PARENT_LEVELS, account_id=account_id
        ),
    ) as records_future:
        pulls = assemble_pulls(pages, pull_filter, fields=PIVOT_FIELDS)
        reports = linkedin_reports.find_available_group_reports(pulls)
    skipped_accounts = find_accounts_without_report(pages, pull_filter, pulls, reports)
    with Warehouse(spark, warehouse_dir).writing(
        "linkedin_group_report_left_out", skipped_accounts
    ):
        return linkedin_reports.build_group_report(
            pulls, reports, records_future.result()
        )


@job
def linkedin_creative_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each LinkedIn account's spend by creative, optionally filtered to one campaign.

    Position 0 holds the sum over the creatives, which follow in ID order with their campaign and group where available.
    Accounts without a valid pull are written to the side output `linkedin_creative_report_left_out`.
    """
    pull_filter = PullFilter(
        ["linkedin"], ["creative"], [resolve_preset(preset, as_of)], accounts=account_id
    )
    pages = read_table(spark, data_dir, "report_pages")
    with meanwhile(
        stage,
        inputs.linkedin_records(spark, data_dir, *ENTITY_KINDS, account_id=account_id),
    ) as records_future:
        pulls = assemble_pulls(pages, pull_filter, fields=PIVOT_FIELDS)
        reports = stage(find_available_reports(pulls, ["creative"]))
    skipped_accounts = find_accounts_without_report(pages, pull_filter, pulls, reports)
    with Warehouse(spark, warehouse_dir).writing(
        "linkedin_creative_report_left_out", skipped_accounts
    ):
        return linkedin_reports.build_creative_report(
            pulls, reports, records_future.result(), campaign_id
        )


@job
def linkedin_group_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each LinkedIn account's latest campaign group search results.

    Returns one row per search scope and group, with its schedule. Cross-account searches also return other accounts'
    groups, which are dropped.
    """
    return linkedin_groups.get_search_results(
        parse_group_searches(read_table(spark, data_dir, "linkedin_responses"))
    )


@job
def linkedin_discovered_groups(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Find LinkedIn campaign groups with delivery in the last 180 days, including those missing from listings.

    Returns one row per account and group referenced in analytics, either directly or through one of its campaigns.
    Groups without metadata have only their ID.
    """
    pulls = inputs.load_pulls(
        spark,
        data_dir,
        linkedin_groups.get_look_back_filter(as_of, *_PARENT_LEVELS),
        fields=PIVOT_FIELDS,
    )
    records = inputs.linkedin_records(spark, data_dir, *_PARENT_LEVELS, schedules=True)
    return linkedin_groups.discover_groups(pulls, stage(records))


@job
def linkedin_group_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """List each LinkedIn account's campaign groups, numbered in name order.

    No single API call lists them reliably, so this falls back from reports to discovery to searches. `origin` is the
    first source that returned any groups for the account.
    """
    pull_filter = linkedin_groups.get_look_back_filter(
        as_of, "account", *_PARENT_LEVELS, account_id=account_id
    )
    responses = inputs.filter_by_account(
        read_table(spark, data_dir, "linkedin_responses"), "linkedin", account_id
    )
    with (
        meanwhile(
            stage, get_entity_records(responses, _PARENT_LEVELS)
        ) as records_future,
        meanwhile(stage, parse_group_searches(responses)) as searches_future,
    ):
        pulls = inputs.load_pulls(spark, data_dir, pull_filter, fields=PIVOT_FIELDS)
    return linkedin_groups.build_group_directory(
        pulls, records_future.result(), searches_future.result()
    )
