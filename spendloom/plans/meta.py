"""Reporting jobs for Meta accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from spendloom.functions.meta import ConversionActionRules
from spendloom.functions.presets import DEFAULT_PRESET, resolve_preset
from spendloom.functions.text import first_non_empty
from spendloom.jobs import job
from spendloom.operators import directories, meta_reports
from spendloom.operators.reports import (
    find_accounts_without_report,
    find_available_reports,
)
from spendloom.plans import inputs
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import PullFilter, assemble_pulls
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import Warehouse


@job
def meta_account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Meta accounts that the agency owns or manages for clients.

    Returns one row per account, numbered in name order, with a status label. An account that appears in both listings
    is classified as a client account.
    """
    accounts = directories.meta_accounts(read_table(spark, data_dir, "ad_accounts"))
    numbered = with_row_number(
        accounts,
        ["platform"],
        [lower(first_non_empty("name", "account_id")), "first_seen"],
    )
    return numbered.select(
        "account_id", "position", "name", "status", "currency", "ownership"
    )


@job
def meta_campaign_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each Meta account's spend by campaign.

    Position 0 holds the account totals reported by Meta, which may differ from the sum over campaigns. Campaigns
    follow by spend descending. Accounts without valid pulls at both levels are written to the side output
    `meta_campaign_report_left_out`.
    """
    levels = ("account", "campaign")
    pull_filter = PullFilter(
        ["meta"], levels, [resolve_preset(preset, as_of)], accounts=account_id
    )
    pages = read_table(spark, data_dir, "report_pages")
    pulls = assemble_pulls(pages, pull_filter, fields=meta_reports.CAMPAIGN_FIELDS)
    reports = stage(find_available_reports(pulls, levels))
    skipped_accounts = find_accounts_without_report(pages, pull_filter, pulls, reports)
    with Warehouse(spark, warehouse_dir).writing(
        "meta_campaign_report_left_out", skipped_accounts
    ):
        return meta_reports.campaign_report(pulls, reports)


@job
def meta_adset_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    campaign_id: str | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each Meta account's spend by ad set, optionally filtered to one campaign.

    Position 0 holds the sum over the ad sets, which follow by spend descending. Accounts without a valid pull are
    written to the side output `meta_adset_report_left_out`.
    """
    pull_filter = PullFilter(
        ["meta"], ["adset"], [resolve_preset(preset, as_of)], accounts=account_id
    )
    pages = read_table(spark, data_dir, "report_pages")
    pulls = assemble_pulls(pages, pull_filter, fields=meta_reports.ADSET_FIELDS)
    reports = stage(find_available_reports(pulls, ["adset"]))
    skipped_accounts = find_accounts_without_report(pages, pull_filter, pulls, reports)
    with Warehouse(spark, warehouse_dir).writing(
        "meta_adset_report_left_out", skipped_accounts
    ):
        return meta_reports.build_adset_report(pulls, reports, campaign_id)


@job
def meta_action_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Break down each Meta account's conversions by action type.

    Returns one row per account and action type, with its count, value and `treatment`: 'counted' (a conversion),
    'excluded' (engagement only) or 'ignored'.
    """
    pull_filter = PullFilter(["meta"], ["campaign"], [resolve_preset(preset, as_of)])
    pulls = inputs.load_pulls(
        spark, data_dir, pull_filter, fields=meta_reports.ACTION_FIELDS
    )
    return meta_reports.build_action_breakdown(pulls, ConversionActionRules())
