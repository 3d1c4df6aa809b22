"""Test sketch-based jobs against exact results, using inputs large enough to force approximation."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from spendloom.plans import trends, web
from tests.rows import MONTH, march_timestamp, make_event, march_date, stored, values


def test_cost_per_click_quantiles_are_within_rank_tolerance(landing):
    rng = random.Random(4)
    daily_metrics = [
        (rng.randrange(1, 5_000), rng.randrange(1, 300)) for _ in range(30_000)
    ]
    rows = [
        stored(march_date(1), spend, account_id=str(n), clicks=clicks)
        for n, (spend, clicks) in enumerate(daily_metrics)
    ]
    excluded_rows = [
        stored(march_date(2), 5),
        stored(march_date(2), -5, account_id="2", clicks=1),
        stored(march_date(2), 5, "ga4", clicks=1),
    ]
    landing.add("metrics_daily", *rows[::2], *excluded_rows)
    landing.add(
        "metrics_daily", *rows[1::2], stored(march_date(31), 6, "meta", clicks=4)
    )
    google_result, meta_result = values(
        landing.run(trends.approx_cost_per_click_quantiles)
    )
    assert meta_result == ("meta", march_date(1), 1, 1.5, 1.5, 1.5, 1.5)
    assert google_result[:3] == ("google", march_date(1), len(daily_metrics))
    exact_cpcs = sorted(spend / clicks for spend, clicks in daily_metrics)
    for quantile, estimate in zip(
        (0.1, 0.5, 0.9, 0.99), google_result[3:], strict=True
    ):
        min_rank = math.floor((quantile - 0.002) * len(exact_cpcs))
        max_rank = math.ceil((quantile + 0.002) * len(exact_cpcs))
        assert exact_cpcs[min_rank] <= estimate <= exact_cpcs[max_rank]


def test_visitor_reach_approximates_distinct_count(landing):
    rng = random.Random(5)
    visits = [
        (str(rng.randrange(60_000)), march_timestamp(10) - timedelta(rng.randrange(60)))
        for _ in range(90_000)
    ]
    landing.add(
        "web_events",
        *(make_event("scroll", timestamp, browser) for browser, timestamp in visits),
        make_event("scroll", march_timestamp(15), browser=""),
        make_event("scroll", march_timestamp(15), table_suffix="intraday_20240315"),
        make_event(
            "scroll", march_timestamp(15), dataset="undated", event_date="20240230"
        ),
        make_event(
            "scroll", march_timestamp(15), dataset="long_ago", event_date="20200101"
        ),
    )
    result_df = landing.run(web.approx_visitor_reach).drop("project")
    assert (
        values(result_df.where("dataset != 'analytics_007'").drop("metric_date"))
        == [("long_ago", 0, 0, 0)] * 30
    )
    estimates = values(result_df.where("dataset = 'analytics_007'").drop("dataset"))
    assert [row[0] for row in estimates] == [
        MONTH.start + timedelta(offset) for offset in range(30)
    ]
    for day, *approx_counts in estimates:
        visit_ages = [
            (browser, (day - timestamp.date()).days) for browser, timestamp in visits
        ]
        exact_counts = [
            len({browser for browser, age in visit_ages if 0 <= age < window_days})
            for window_days in (1, 7, 30)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_top_pages_finds_all_heavy_hitters(landing):
    def make_page_view(url, **columns):
        location_param = {"key": "page_location", "value": {"string_value": url}}
        return (
            make_event("page_view", march_timestamp(1), event_params=[location_param])
            | columns
        )

    view_counts = {"/hot": 13_000, "/Hot": 400, "/just_enough": 400, "/too_rare": 199}
    pages = [
        *Counter(view_counts).elements(),
        *(f"/{i}" for i in range(40_000 - sum(view_counts.values()))),
    ]
    random.Random(6).shuffle(pages)
    for part in range(4):
        landing.add(
            "web_events",
            *(make_page_view(f"{url}?part={part}") for url in pages[part::4]),
        )
    landing.add(
        "web_events",
        make_page_view(None),
        make_page_view("#top", dataset="no_pages"),
        make_page_view("/hot", event_name="click"),
    )
    top_pages = values(
        landing.run(web.approx_top_pages), "page", "views", "total_views"
    )
    assert [url for url, _, _ in top_pages] == ["/Hot", "/hot", "/just_enough"]
    for url, views, total_views in top_pages:
        assert total_views == 40_000
        assert 0 <= views - view_counts[url] <= 0.0025 * total_views
