"""Reporting jobs for Google Ads accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from spendloom.functions.ids import normalize_google_account_id
from spendloom.functions.measures import MEASURES
from spendloom.functions.presets import DEFAULT_PRESET, resolve_preset
from spendloom.jobs import job
from spendloom.operators import directories, google_reports, google_search
from spendloom.operators.adhoc import run_query
from spendloom.operators.google_reports import ROW_FIELDS, SUMMARY_FIELDS
from spendloom.plans import inputs
from spendloom.primitives.joins import join_summary
from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.picking import union_with_label
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import PullFilter
from spendloom.sources.requests import get_argument, parse_valid_requests
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import Warehouse

# Date presets supported by Google account summaries.
SUMMARY_PRESETS = ("LAST_7_DAYS", "LAST_30_DAYS", "THIS_MONTH", "LAST_MONTH")

CAMPAIGNS_BY_SPEND_SQL = """
    SELECT customer.id AS account_id, campaign.id AS campaign_id, campaign.name AS campaign_name, NULL AS asset_id,
        segments.date AS metric_date, metrics.clicks, metrics.cost_micros
    FROM campaign
    UNION ALL
    SELECT customer.id, campaign.id, campaign.name, asset.id, NULL, metrics.clicks, metrics.cost_micros
    FROM ad_group_ad_asset_view
    ORDER BY cost_micros DESC, account_id, campaign_id, asset_id, metric_date"""

# Default fields and date preset per resource, used when a search does not specify them.
DEFAULT_SEARCHES = {
    "campaign": (
        ("campaign.id", "campaign.status", "segments.date", "metrics.clicks"),
        "LAST_7_DAYS",
    ),
    "customer": (
        (
            "customer.descriptive_name",
            "customer.currency_code",
            "customer.time_zone",
            "metrics.cost_micros",
        ),
        "LAST_30_DAYS",
    ),
}


def _resolve_accounts(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[str]
) -> DataFrame:
    """Return the normalized, deduplicated `customer_ids`, or all accessible account IDs if none are given."""
    if not customer_ids:
        return directories.accessible_google_accounts(
            read_table(spark, data_dir, "ad_accounts")
        ).select("account_id")
    requested_ids = spark.range(1).select(explode(lit(list(customer_ids))).alias("id"))
    return requested_ids.select(
        normalize_google_account_id("id").alias("account_id")
    ).distinct()


@job
def google_account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Google accounts accessible to the agency.

    Returns one row per account, numbered in ID order, with its name, currency and time zone. If the metadata lookup
    failed, `status` is 'error' and `error` holds the reason.
    """
    accounts = directories.get_google_accounts(
        read_table(spark, data_dir, "ad_accounts")
    )
    detail_columns = accounts.drop("platform", "account_id").columns
    return with_row_number(accounts, ["platform"], ["account_id"]).select(
        "account_id", "position", *detail_columns
    )


@job
def google_summary_all(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_ids: Sequence[str] = (),
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize delivery and cost for the given Google accounts, or all accessible accounts by default.

    Returns one 'account' row per account, from its latest account-level pull, and a 'total' row over the successful
    accounts. Failed accounts have no metrics and are written with their error to the side output
    `failed_google_accounts`. Raises ValueError if `preset` is not in `SUMMARY_PRESETS`.
    """
    date_range = resolve_preset(preset, as_of, SUMMARY_PRESETS)
    pull_filter = PullFilter(
        ["google"], ["account"], [date_range], accounts=customer_ids
    )
    accounts = _resolve_accounts(spark, data_dir, customer_ids)
    pulls = inputs.load_pulls(spark, data_dir, pull_filter, fields=SUMMARY_FIELDS)
    summaries = stage(google_reports.summarize_accounts(pulls, accounts))
    failed_accounts = summaries.where("status = 'error'").select("account_id", "error")
    Warehouse(spark, warehouse_dir).side_output(
        "failed_google_accounts", failed_accounts
    )
    return google_reports.with_grand_total(summaries)


@job
def google_multi_account_search(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = "LAST_7_DAYS",
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Serve all logged `google_ads.search_many` requests with the daily campaign report of their accounts.

    One row per request and account asked for, with its status and the request's tallies. The rows of the accounts that
    succeeded go to the side output `google_search_rows`, once per account.
    """
    pull_filter = PullFilter(["google"], ["daily"], [resolve_preset(preset, as_of)])
    pulls = inputs.load_pulls(spark, data_dir, pull_filter, fields=ROW_FIELDS)
    requests = parse_valid_requests(
        read_table(spark, data_dir, "service_requests"), "google_ads.search_many"
    )
    searches = requests.withColumn(
        "customer_ids", get_argument("customer_ids", "array<string>")
    )
    outcomes = stage(google_reports.get_search_outcomes(searches, pulls))
    successful_pull_ids = outcomes.where("status = 'ok'").select("pull_id").distinct()
    matched_rows = join_summary(
        pulls.unjudged_rows(), successful_pull_ids, ["pull_id"], "left_semi"
    )
    search_rows = matched_rows.select("account_id", "arrival", *ROW_FIELDS, *MEASURES)
    Warehouse(spark, warehouse_dir).side_output("google_search_rows", search_rows)
    return outcomes.drop("pull_id")


@job
def google_adhoc_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = CAMPAIGNS_BY_SPEND_SQL,
    customer_ids: Sequence[str] = (),
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run an ad hoc Google Ads query on landed data for the given accounts, or all accounts by default.

    The query is Spark SQL over the tables campaign, customer, asset, ad_group_ad and ad_group_ad_asset_view. These
    use Google's nested field names, so `SELECT campaign.status, metrics.clicks FROM campaign WHERE segments.date
    DURING LAST_7_DAYS` runs unmodified. The default query lists all daily campaign rows and ad assets by cost.

    The side output `google_search_status` records whether the latest pull was valid for each report and account,
    which distinguishes failed accounts from accounts with no rows.
    """
    directory = directories.get_google_accounts(
        read_table(spark, data_dir, "ad_accounts")
    )
    accounts = _resolve_accounts(spark, data_dir, customer_ids)
    date_range = google_search.extract_pushdown_range(query, as_of)
    pull_filters = {
        "campaign": PullFilter(
            ["google"], ["daily"], overlapping=date_range, accounts=customer_ids
        ),
        "customer": PullFilter(
            ["google"], ["account"], date_range and [date_range], accounts=customer_ids
        ),
    }
    tables, outcomes = {}, {}
    for name in google_search.extract_resources(query):
        if name in pull_filters:
            pulls = google_search.assemble_report_pulls(
                read_table(spark, data_dir, "report_pages"), pull_filters[name]
            )
            tables[name] = google_search.get_report_rows(name, pulls, directory, query)
            outcomes[name] = google_search.get_account_outcomes(accounts, pulls)
        else:
            tables[name] = google_search.get_media_rows(
                name, read_table(spark, data_dir, "google_media"), customer_ids
            )
    result = run_query(tables, google_search.resolve_date_filters(query, as_of))
    if outcomes:
        Warehouse(spark, warehouse_dir).side_output(
            "google_search_status", union_with_label("resource", outcomes)
        )
    return result


@job
def google_field_search(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_ids: Sequence[str] = (),
    resource: str | None = None,
    fields: Sequence[str] = (),
    where: str | None = None,
    order_by: Sequence[str] = (),
    preset: str | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Query any fields of Google's campaign or customer report across accounts, with a status per account.

    Returns one row per resource, account, report row and field, from the account's latest pull that exactly matches
    the preset's date range. Missing fields are null. An account with no rows or a failed pull gets a single status row.
    `where` and `order_by` are Spark SQL expressions, such as `metrics.clicks > 0` and `0 - metrics.cost_micros` (cost
    descending). If `resource` is omitted, both reports are searched. Account counts for each search are written to the
    side output `google_search_tallies`.
    """
    if resource and resource not in DEFAULT_SEARCHES:
        raise ValueError(f"The resource must be one of {', '.join(DEFAULT_SEARCHES)}")
    google_search.validate_fields(fields)
    directory = directories.get_google_accounts(
        read_table(spark, data_dir, "ad_accounts")
    )
    account_details = directory.select(
        "account_id", *google_search.DIRECTORY_FIELDS.values()
    )
    accounts = _resolve_accounts(spark, data_dir, customer_ids).join(
        account_details, "account_id", "left"
    )
    pages = read_table(spark, data_dir, "report_pages")
    outcomes = {}
    values = {}
    for name in [resource] if resource else DEFAULT_SEARCHES:
        default_fields, default_preset = DEFAULT_SEARCHES[name]
        date_range = resolve_preset(preset or default_preset, as_of)
        pull_filter = PullFilter(
            ["google"],
            [google_search.REPORT_RESOURCES[name]],
            [date_range],
            accounts=customer_ids,
        )
        pulls = google_search.assemble_report_pulls(pages, pull_filter)
        outcomes[name] = stage(google_search.get_account_outcomes(accounts, pulls))
        values[name] = google_search.query_field_values(
            outcomes[name], pulls, fields or default_fields, where, order_by
        )
    succeeded = col("status") == "ok"
    count_conditions = {
        "requested_count": lit(True),
        "success_count": succeeded,
        "failure_count": ~succeeded,
    }
    by_resource = union_with_label("resource", outcomes).groupBy("resource")
    counts = by_resource.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    Warehouse(spark, warehouse_dir).side_output("google_search_tallies", counts)
    result = union_with_label("resource", values)
    return result.select("resource", *result.columns[:-1])
