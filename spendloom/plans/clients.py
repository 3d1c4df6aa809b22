"""Cross-platform jobs for client reporting, account audits and reconciliation between report levels."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.presets import DEFAULT_PRESET, DateRange, resolve_preset
from spendloom.jobs import job
from spendloom.models import media_mix
from spendloom.operators import attribution, budgets, clients
from spendloom.operators.directories import audit_accounts
from spendloom.operators.registries import get_client_targets
from spendloom.operators.reports import reconcile_spend_by_level
from spendloom.plans import inputs
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.scratch import stage
from spendloom.sources.pulls import PullFilter
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import Warehouse


def _load_campaign_totals(
    spark: SparkSession, data_dir: str, date_range: DateRange
) -> DataFrame:
    pulls = inputs.load_pulls(
        spark,
        data_dir,
        *clients.get_campaign_pull_filters(date_range),
        fields=clients.CAMPAIGN_FIELDS,
    )
    return clients.compute_campaign_totals(
        pulls, inputs.linkedin_records(spark, data_dir, "campaign"), date_range
    )


@job
def client_channel_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare each client's performance across ad platforms.

    Returns one row per client and platform on which it has an account, plus one with platform 'all'. Each has the
    summed measures, `ctr`, `cost_per_conversion`, `return_on_spend` and its `spend_share` of the client's total.
    """
    date_range = resolve_preset(preset, as_of)
    metrics = inputs.daily_metrics(spark, data_dir, warehouse_dir, date_range)
    return clients.build_channel_dashboard(
        inputs.load_client_accounts(spark, data_dir), metrics, date_range
    )


@job
def top_campaigns_per_client(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 5,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Rank each client's campaigns by spend across all platforms.

    Returns up to `top` rows per client. Campaigns are keyed by platform and id, never by name. The key breaks ties.
    """
    campaigns = _load_campaign_totals(spark, data_dir, resolve_preset(preset, as_of))
    return clients.get_top_campaigns_by_spend(
        inputs.load_client_accounts(spark, data_dir), campaigns, top
    )


@job
def paid_spend_vs_site_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare each client's daily ad spend with its site traffic and conversions.

    Returns one row per day for every client that is in both registries. Days without activity are filled with zeros.
    """
    date_range = resolve_preset(preset, as_of)
    return clients.join_spend_and_outcomes(
        get_client_targets(read_table(spark, data_dir, "sync_registry")),
        inputs.load_client_properties(spark, data_dir),
        inputs.daily_metrics(spark, data_dir, warehouse_dir, date_range),
        read_table(spark, data_dir, "web_events"),
        date_range,
    )


@job
def campaign_last_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    look_back_hours: int = attribution.LOOK_BACK_HOURS,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Attribute each site conversion and its revenue to the campaign of the last paid visit before it.

    Returns one row per client and attributed campaign, with conversions, revenue and the campaign's spend. Conversions
    without a paid visit in the lookback window have platform 'none'.
    """
    date_range = resolve_preset(preset, as_of)

    def attribute_conversions(events: DataFrame) -> DataFrame:
        return attribution.attribute_last_touch(events, date_range, look_back_hours)

    with meanwhile(
        attribute_conversions, read_table(spark, data_dir, "web_events")
    ) as attribution_future:
        campaigns = _load_campaign_totals(spark, data_dir, date_range)
    properties = inputs.load_client_properties(spark, data_dir)
    accounts = inputs.load_client_accounts(spark, data_dir)
    return attribution.join_credits_with_spend(
        attribution_future.result(), properties, accounts, campaigns
    )


@job
def media_mix_model(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend a budget allocation across platforms for each client, based on its spend and conversion history.

    Returns one row per registered client and platform, with the incremental site conversions from its spend. The model
    accounts for carryover and saturation. `status` is 'effect' only if an effect found on the earlier days is confirmed
    on the later ones. Otherwise it is 'no_effect', or the reason there are no estimates: 'no_account', 'no_site',
    'short_history' or 'no_spend'. The recommendation preserves total daily spend, reallocates less when the `evidence`
    is weaker, and leaves the allocation unchanged if no effect is found.
    """
    targets = stage(get_client_targets(read_table(spark, data_dir, "sync_registry")))
    metrics = inputs.daily_metrics(spark, data_dir, warehouse_dir)
    return media_mix.recommend_budget_allocation(
        targets, inputs.load_client_properties(spark, data_dir), metrics
    )


@job
def budget_pacing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Flag clients that are projected to overspend or underspend a platform's monthly budget.

    Returns one row per client and platform with an account or a budget, for the month of `as_of`. Spend on the stored
    days is extrapolated to the full month. `status` is the first match among 'no_budget', 'no_data', 'exceeded', 'over'
    or 'under' by more than 10%, and 'on_track'. Budget entries that match no known client and platform are written to
    the side output `unmatched_budgets`.
    """
    targets = stage(get_client_targets(read_table(spark, data_dir, "sync_registry")))
    month_budgets = budgets.get_month_budgets(
        read_table(spark, data_dir, "client_budgets"), as_of
    )
    unmatched = month_budgets.join(targets, budgets.CLIENT_PLATFORM_KEY, "left_anti")
    Warehouse(spark, warehouse_dir).side_output("unmatched_budgets", unmatched)
    metrics = inputs.daily_metrics(
        spark, data_dir, warehouse_dir, resolve_preset("THIS_MONTH", as_of)
    )
    return budgets.compute_pacing(
        targets, month_budgets, metrics, calendar.monthrange(as_of.year, as_of.month)[1]
    )


@job
def campaign_tracking_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Detect broken campaign tracking by comparing each platform's report with visits to the client's site.

    Returns one row per client, platform and campaign that is reported or tagged on a visit. Its `finding` is 'untagged'
    for paid visits without a campaign, 'unreported' for a tag that appears in no report, 'no_visits' for a campaign
    with clicks but no visits, and otherwise 'ok'.
    """
    date_range = resolve_preset(preset, as_of)
    return clients.audit_campaign_tracking(
        get_client_targets(read_table(spark, data_dir, "sync_registry")),
        inputs.load_client_properties(spark, data_dir),
        _load_campaign_totals(spark, data_dir, date_range),
        read_table(spark, data_dir, "web_events"),
        date_range,
    )


@job
def registry_account_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Audit the client registry against the platforms' account listings and the warehouse.

    Returns one row per ad account found in any of them, with its clients and recent spend. Its `finding` is the first
    match among 'unassigned', 'not_listed', 'shared' and 'ok'.
    """
    return audit_accounts(
        inputs.load_client_accounts(spark, data_dir),
        read_table(spark, data_dir, "ad_accounts"),
        inputs.daily_metrics(spark, data_dir, warehouse_dir),
        resolve_preset(preset, as_of),
    )


@job
def hierarchy_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
) -> DataFrame:
    """Reconcile child-level spend with account-level spend in Meta and LinkedIn reports.

    Returns one row per account and child level where both have a valid pull, with the exact `difference`. A row is
    `balanced` if the totals agree within 1%.
    """
    date_ranges = [resolve_preset(preset, as_of)]
    meta_filter = PullFilter(["meta"], ["account", "campaign", "adset"], date_ranges)
    linkedin_filter = PullFilter(
        ["linkedin"], ["account", "campaign_group", "campaign", "creative"], date_ranges
    )
    return reconcile_spend_by_level(
        inputs.load_pulls(spark, data_dir, meta_filter, linkedin_filter)
    )
