"""Edge-case tests for trends and data quality checks across accounts and clients."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.compute as pc
import pytest

from spendloom.functions.presets import DateRange
from spendloom.plans import clients, ingest, trends
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import (
    march_timestamp,
    entry,
    google_row,
    march_date,
    page,
    stored,
    values,
)


def test_anomaly_requires_enough_history_and_spend_above_double_or_below_half_median(
    landing,
):
    def make_account_rows(account_id, current_spend, prior_spends=(9, 9, 11, 500)):
        history = (
            stored(march_date(15) - timedelta(weeks=weeks_ago), spend)
            for weeks_ago, spend in enumerate(prior_spends, start=1)
        )
        return [
            row | {"account_id": account_id}
            for row in (*history, stored(march_date(15), Decimal(current_spend)))
        ]

    landing.add(
        "metrics_daily",
        *make_account_rows("twice", "20"),
        *make_account_rows("over", "20.000001"),
        *make_account_rows("half", "5"),
        *make_account_rows("under", "4.999999"),
        *make_account_rows("young", "99", prior_spends=(1, 1, 1)),
        *make_account_rows("idle", "99", prior_spends=(0, 0, 0, 0)),
    )
    anomalies = values(
        landing.run(trends.spend_anomalies), "account_id", "kind", "usual_spend"
    )
    assert anomalies == [("over", "spike", 10), ("under", "drop", 10)]


def test_rolling_windows_use_calendar_days_not_row_counts(landing):
    spend_by_date = {
        date(2024, 2, 22): 1,
        date(2024, 2, 23): 10,
        date(2024, 2, 29): 100,
        march_date(1): 1_000,
        march_date(7): 10_000,
    }
    landing.add(
        "metrics_daily", *(stored(day, spend) for day, spend in spend_by_date.items())
    )
    columns = (
        "metric_date",
        "spend_7d",
        "days_7d",
        "previous_spend_7d",
        "spend_month_to_date",
    )
    assert values(landing.run(trends.rolling_account_trends), *columns)[-1] == (
        march_date(7),
        11_000,
        2,
        110,
        11_000,
    )
    last_7_days_df = landing.run(trends.preset_totals, as_of=march_date(7)).where(
        "preset = 'LAST_7_DAYS'"
    )
    assert values(last_7_days_df, "spend", "days_stored", "previous_spend") == [
        (11_000, 2, 110)
    ]


@pytest.mark.parametrize("job", [trends.rolling_account_trends, trends.spend_anomalies])
def test_since_filter_matches_full_history_results_for_same_dates(spark, samples, job):
    data_dir = str(samples / "sf0.001")
    since = date(2024, 1, 31)
    expected = run_reference_sql(job.__name__, data_dir).filter(
        pc.field("metric_date") >= since
    )
    assert expected.num_rows > 0
    assert_tables_equal(job(spark, data_dir, since=since), expected)


def test_response_curve_fits_square_root_relationship(landing):
    days = range(1, 15)
    landing.add(
        "metrics_daily",
        *(
            stored(march_date(day), day**2, account_id="root", clicks=day)
            for day in days
        ),
        *(stored(march_date(day), day, account_id="flat", clicks=3) for day in days),
        *(
            stored(march_date(day), 5, account_id="fixed_budget", clicks=day)
            for day in days
        ),
    )
    curves = values(
        landing.run(trends.spend_response_curves),
        "account_id",
        "elasticity",
        "r_squared",
    )
    assert curves == [("flat", 0, None), ("root", pytest.approx(0.5), pytest.approx(1))]


def test_shared_account_is_fully_attributed_to_each_client_and_audited_once(landing):
    landing.add(
        "sync_registry",
        entry("a", meta_account_id="act_1"),
        entry("b", meta_account_id="1"),
    )
    landing.add(
        "metrics_daily",
        stored(march_date(1), 7, "meta"),
        stored(march_date(1), 2, "google"),
    )
    account_row = {"platform": "meta", "listing": "owned", "id": "act_1"}
    landing.add("ad_accounts", account_row | {"row_id": 1}, account_row | {"row_id": 2})
    totals_df = landing.run(clients.client_channel_dashboard).where("platform = 'all'")
    assert values(totals_df, "client_key", "spend") == [("a", 7), ("b", 7)]
    assert values(
        landing.run(clients.registry_account_audit),
        "platform",
        "client_keys",
        "spend",
        "finding",
    ) == [
        ("google", [], 2, "unassigned"),
        ("meta", ["a", "b"], 7, "shared"),
    ]


def test_reconciliation_tolerance_is_one_percent_inclusive(landing):
    spend_by_level = {"account": "100", "campaign": "101", "adset": "98.999999"}
    landing.add(
        "report_pages",
        *(
            page("meta", [{"spend": spend}], level)
            for level, spend in spend_by_level.items()
        ),
    )
    assert values(
        landing.run(clients.hierarchy_reconciliation), "resource", "balanced"
    ) == [
        ("adset", False),
        ("campaign", True),
    ]


def test_refetch_plan_includes_only_requests_whose_latest_pull_failed(landing):
    def make_attempts(account_id, *statuses):
        return [
            page("meta", [], account_id=account_id, status=status)
            for status in statuses
        ]

    landing.add(
        "report_pages",
        *make_attempts("1", "error", "ok"),
        *make_attempts("2", "ok", "error"),
        *make_attempts("3", "error"),
    )
    assert values(
        landing.run(ingest.refetch_plan), "api_id", "attempts", "last_good_at"
    ) == [
        ("act_2", 2, march_timestamp(15, 11)),
        ("act_3", 1, None),
    ]


def test_restatement_lag_groups_revisions_by_age_at_fetch_time(landing):
    def make_pull(fetch_day, spend):
        return page(
            "google",
            [google_row(9, spend)],
            days=DateRange(march_date(9), march_date(9)),
            fetched_at=march_timestamp(fetch_day, 23),
        )

    landing.add("report_pages", make_pull(9, 5), make_pull(10, 3), make_pull(12, 3))
    lag = values(
        landing.run(ingest.restatement_lag), "age_days", "revised_share", "spend_moved"
    )
    assert lag == [(1, 1, 2), (3, 0, 0)]
