"""Jobs that validate landed report pages and parse them into typed rows.

`since` limits a check to pulls fetched on or after that date, so a daily run does not parse the full history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendloom.functions.linkedin import conversion_measures_if_supported
from spendloom.functions.measures import MEASURES
from spendloom.jobs import job
from spendloom.operators import (
    coverage,
    daily,
    directories,
    google_reports,
    linkedin_reports,
    meta_reports,
)
from spendloom.plans import inputs
from spendloom.settings import AD_SOURCES
from spendloom.sources.pulls import REPORT_KEY, PullFilter, is_valid_pull, judge_pulls
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import Warehouse


@job
def validate_pulls(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each pull to keep partial or corrupt responses out of the metrics.

    Returns one row per pull. `verdict` is the first match among 'failed' (a page reports an error), 'incomplete' (a
    page is missing), 'malformed' (a body does not match the platform's schema), 'bad_measure' (a measure is not
    numeric) and 'good'. Pages of invalid pulls are written with their verdict to the side output `quarantined_pages`.
    """
    pages = read_table(spark, data_dir, "report_pages")
    validation_results = judge_pulls(pages, PullFilter(fetched_since=since))
    invalid_pulls = validation_results.where(~is_valid_pull()).select(
        "pull_id", "verdict"
    )
    # If pull IDs increase over time, this range filter lets the scan skip pages fetched before `since`.
    in_id_range = col("pull_id").between(
        *invalid_pulls.agg(F.min("pull_id"), F.max("pull_id")).first()
    )
    Warehouse(spark, warehouse_dir).side_output(
        "quarantined_pages", pages.where(in_id_range).join(invalid_pulls, "pull_id")
    )
    return validation_results.select(
        "pull_id",
        "platform",
        "resource",
        *REPORT_KEY,
        "fetched_at",
        "pages",
        "verdict",
        "error",
        "row_count"
    )


def _load_typed_rows(
    spark: SparkSession, data_dir: str, platform: str, fields: Sequence[str]
) -> DataFrame:
    pulls = inputs.load_pulls(spark, data_dir, PullFilter([platform]), fields=fields)
    rows = pulls.numbered_rows()
    if platform == "linkedin":
        rows = rows.withColumns(
            conversion_measures_if_supported(col("conversions_supported"))
        )
    return rows.select(
        "pull_id", "row_no", "account_id", "resource", *fields, *MEASURES
    )


@job
def google_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid Google pulls into one typed row per report row.

    `row_no` is sequential across a pull's pages. Spend is converted from micros, and missing measures default to 0.
    """
    return _load_typed_rows(spark, data_dir, "google", google_reports.ROW_FIELDS)


@job
def meta_insight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid Meta pulls into one typed row per insight.

    `row_no` is sequential across a pull's pages. Meta does not report conversions directly, so conversions and their
    value are summed over the row's actions that qualify under `ConversionActionRules`.
    """
    return _load_typed_rows(
        spark, data_dir, "meta", (*daily.SERIES_FIELDS, *meta_reports.ADSET_FIELDS)
    )


@job
def linkedin_analytics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid LinkedIn pulls into one typed row per analytics element.

    `row_no` is sequential across a pull's pages. Spend is the first populated cost field, and conversions are the sum
    of all conversion fields. A pull has no conversions if its API version does not support them.
    """
    return _load_typed_rows(
        spark,
        data_dir,
        "linkedin",
        (*daily.SERIES_FIELDS, *linkedin_reports.PIVOT_FIELDS),
    )


@job
def normalize_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw account ID variants in report requests to their normalized IDs.

    Returns one row per platform and variant, with the normalized ID, the ID in the platform's API format, and the
    account's variant count.
    """
    return directories.find_account_id_variants(
        read_table(spark, data_dir, "report_pages")
    )


@job
def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of platform revisions to each account's daily metrics across pulls.

    Returns one row per version of a day's metrics, valid from the pull that first reported them until the next
    version. This supports point-in-time reporting.
    """
    pulls = inputs.load_pulls(
        spark, data_dir, PullFilter(AD_SOURCES, ["daily"]), fields=daily.SERIES_FIELDS
    )
    return daily.build_restatement_history(pulls)


@job
def restatement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each platform keeps revising daily metrics, to size the daily sync's lookback window.

    Returns one row per platform and age in days at which daily account metrics were refetched, with the fraction that
    changed since the previous pull and the total magnitude of the changes.
    """
    pulls = inputs.load_pulls(
        spark, data_dir, PullFilter(AD_SOURCES, ["daily"]), fields=daily.SERIES_FIELDS
    )
    return daily.summarize_revisions_by_age(pulls)


@job
def refetch_plan(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """List the report requests to retry because their latest pull is invalid.

    Returns one row per platform, resource, account and date range, with the latest pull's verdict and the account ID
    in the platform's API format. `last_good_at` is null if there is no earlier valid pull to fall back on.
    """
    pages = read_table(spark, data_dir, "report_pages")
    return coverage.find_failed_requests(
        judge_pulls(pages, PullFilter(AD_SOURCES, fetched_since=since))
    )


@job
def sync_health(
    spark: SparkSession, data_dir: str, *, since: date | None = None
) -> DataFrame:
    """Report daily pull reliability to identify accounts with repeated failures.

    Returns one row per ad account, with its total and valid pull counts, the fetch time of its latest valid pull, and
    its current and longest failure streaks.
    """
    pages = read_table(spark, data_dir, "report_pages")
    return coverage.compute_pull_reliability(
        judge_pulls(pages, PullFilter(resources=["daily"], fetched_since=since))
    )
