"""Tests for sessionization, the purchase funnel, attribution and the events table using hand-computed cases."""

import itertools
from datetime import timedelta

import pytest

from spendloom.plans import adhoc, clients, web
from spendloom.primitives import copies
from spendloom.storage.warehouse import EVENTS
from tests.rows import (
    LandingZone,
    march_timestamp,
    entry,
    make_event,
    google_row,
    march_date,
    page,
    values,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def make_page_location_params(*urls):
    return [{"key": "page_location", "value": {"string_value": url}} for url in urls]


def test_session_times_out_only_when_inactivity_exceeds_thirty_minutes(landing):
    timestamps = [
        march_timestamp(1, 0, 10),
        march_timestamp(1, 0, 40),
        march_timestamp(1, 1, 10),
        march_timestamp(1, 1, 40) + ONE_MICROSECOND,
    ]
    landing.add(
        "web_events",
        *(make_event("scroll", timestamp) for timestamp in timestamps),
        make_event("scroll", timestamps[0], browser=""),
    )
    assert values(
        landing.run(web.web_sessions), "started_at", "ended_at", "events", "channel"
    ) == [
        (timestamps[0], timestamps[2], 3, "direct"),
        (timestamps[3], timestamps[3], 1, "direct"),
    ]


def test_session_takes_attributes_from_earliest_events_and_ignores_duplicates(landing):
    page_view = make_event(
        "page_view",
        march_timestamp(1, 0, 40),
        event_params=make_page_location_params("/b#top", "/second"),
        device_category="tablet",
    )
    landing.add(
        "web_events",
        make_event(
            "page_view",
            march_timestamp(1, 0, 20),
            event_params=make_page_location_params("?only=query"),
            traffic_source={"source": " "},
        ),
        page_view,
        page_view,
        page_view
        | {
            "event_params": make_page_location_params("/c"),
            "traffic_source": {"source": " Mail "},
        },
        make_event(
            "purchase",
            march_timestamp(1, 1),
            traffic_source={"source": "a", "medium": "b"},
            device_category="desktop",
        ),
    )
    columns = (
        "events",
        "page_views",
        "conversions",
        "channel",
        "landing_page",
        "device_category",
    )
    assert values(landing.run(web.web_sessions), *columns) == [
        (4, 3, 1, "mail/", "/b", "tablet")
    ]


@pytest.mark.parametrize("crowded_rows", [copies.CROWDED_ROWS, 5, 0])
def test_event_deduplication_compares_all_columns_and_is_null_safe(
    landing, monkeypatch, crowded_rows
):
    monkeypatch.setattr(copies, "CROWDED_ROWS", crowded_rows)
    page_view = make_event(
        "page_view", march_timestamp(1), event_params=make_page_location_params("/a")
    )
    overrides = [
        {"table_suffix": "20240302"},
        {"event_date": None},
        {"event_name": None},
        {"user_id": ""},
        {"device_category": "tablet"},
        {"traffic_source": {}},
        {"event_params": make_page_location_params("/a?x")},
        {"event_params": []},
        {"event_params": None},
        {"project": None},
        {"event_timestamp": None},
        {"user_pseudo_id": None},
    ]
    for _ in range(2):
        landing.add(
            "web_events", page_view, *(page_view | override for override in overrides)
        )
    assert values(
        landing.run(web.web_sessions),
        "project",
        "started_at",
        "events",
        "page_views",
        "landing_page",
    ) == [
        (None, march_timestamp(1), 1, 1, "/a"),
        ("p", None, 1, 1, None),
        ("p", march_timestamp(1), 10, 9, "/a"),
    ]


def test_cohort_uses_first_channel_of_long_session_with_nulls_and_duplicates(landing):
    def make_click(timestamp, source, browser="b", **overrides):
        return make_event(
            "click", timestamp, browser, traffic_source={"source": source}, **overrides
        )

    long_session = [
        make_click(march_timestamp(4, 0, 20), None),
        make_click(march_timestamp(4, 0, 45), "z"),
        make_click(march_timestamp(4, 1, 10), "a"),
    ]
    incomplete_events = [
        make_click(march_timestamp(4), "a", project=None),
        make_click(march_timestamp(4), "a", "timeless", event_timestamp=None),
        make_click(march_timestamp(4), "a", ""),
    ]
    landing.add(
        "web_events",
        *long_session,
        *long_session,
        make_click(march_timestamp(11), "a"),
        *incomplete_events,
    )
    columns = (
        "project",
        "cohort_week",
        "channel",
        "weeks_later",
        "visitors",
        "cohort_size",
    )
    assert values(landing.run(web.visitor_retention_cohorts), *columns) == [
        (None, march_date(4), "a/", 0, 1, 1),
        ("p", None, "direct", None, 1, 1),
        ("p", march_date(4), "z/", 0, 1, 1),
        ("p", march_date(4), "z/", 1, 1, 1),
    ]


def test_funnel_matches_reference_implementation_for_all_five_event_sequences(landing):
    steps = ("view_item", "add_to_cart", "begin_checkout", "purchase")
    minutes = (0, 20, 20, 40, 60)
    expected, events = [], []
    for case_id, event_names in enumerate(
        itertools.product(steps, repeat=len(minutes))
    ):
        timeline = list(zip(minutes, event_names, strict=True))
        events += [
            make_event(name, march_timestamp(1, 0, minute), dataset=f"{case_id:04}")
            for minute, name in timeline
        ]
        completed_steps = 0
        for _, step in sorted((minute, steps.index(name)) for minute, name in timeline):
            completed_steps += step == completed_steps
        expected.append(
            (f"{case_id:04}", 1, *(int(completed_steps > step) for step in range(4)))
        )
    landing.add("web_events", *events)
    assert (
        values(landing.run(web.purchase_funnel).drop("project", "channel")) == expected
    )


def test_conversion_is_attributed_to_last_touch_within_lookback_window(landing):
    def make_touchpoint(browser, timestamp, source, campaign_id):
        return make_event(
            "session_start",
            timestamp,
            browser,
            traffic_source={"source": source, "campaign_id": campaign_id},
        )

    purchased_at = march_timestamp(10, 12)
    lookback = timedelta(hours=720)
    purchase_params = [{"key": "value", "value": {"int_value": 3}}]
    purchases = [
        make_event("purchase", purchased_at, browser, event_params=purchase_params)
        for browser in ("tie", "edge", "past", "later")
    ]
    landing.add(
        "web_events",
        *purchases,
        purchases[0],
        make_touchpoint("tie", purchased_at - ONE_MICROSECOND, "google", "earlier"),
        make_touchpoint("tie", purchased_at, "meta", "a"),
        make_touchpoint("tie", purchased_at, " Google", " c "),
        make_touchpoint("edge", purchased_at - lookback, "meta", "a"),
        make_touchpoint("edge", purchased_at - ONE_MICROSECOND, "newsletter", "unpaid"),
        make_touchpoint("past", purchased_at - lookback - ONE_MICROSECOND, "meta", "a"),
        make_touchpoint("later", purchased_at + ONE_MICROSECOND, "meta", "a"),
    )
    landing.add(
        "property_registry", entry("shop", project="p", dataset="analytics_007")
    )
    landing.add("sync_registry", entry("shop", google_ads_customer_id="1"))
    landing.add("report_pages", page("google", [google_row(9, 5)]))
    assert values(
        landing.run(clients.campaign_last_touch_attribution).drop("client_key")
    ) == [
        ("google", "c", 1, 3, 5),
        ("meta", "a", 1, 3, None),
        ("none", "", 2, 6, None),
    ]


def test_reloading_shard_overwrites_only_that_shard(
    spark, landing, warehouse, tmp_path
):
    on_time_event = make_event("click", march_timestamp(1))
    late_event = make_event("click", march_timestamp(1), table_suffix="20240304")
    intraday_event = make_event(
        "click", march_timestamp(1), table_suffix="intraday_20240301"
    )
    landing.add(
        "web_events",
        on_time_event,
        on_time_event,
        late_event,
        late_event | {"event_date": None},
        intraday_event,
    )
    audit_df = landing.run(
        web.load_event_shards, warehouse_dir=warehouse.root.path
    ).drop("project", "dataset")
    assert values(audit_df) == [
        (march_date(1), 2, 1, 0, 0, 0),
        (march_date(4), 2, 2, 1, 1, 3),
    ]
    assert warehouse.latest_output("intraday_events").count() == 1

    redelivery = LandingZone(spark, tmp_path / "redelivery")
    redelivery.add("web_events", make_event("scroll", march_timestamp(1)))
    redelivery.run(web.load_event_shards, warehouse_dir=warehouse.root.path)
    assert values(warehouse.table(EVENTS).read(), "event_name") == [
        "click",
        "click",
        "scroll",
    ]


def test_reloading_shard_preserves_shards_of_other_properties(
    spark, landing, warehouse, tmp_path
):
    landing.add(
        "web_events",
        make_event("click", march_timestamp(1), dataset="a"),
        *[make_event("click", march_timestamp(1), dataset="b")] * 2,
    )
    landing.run(web.load_event_shards, warehouse_dir=warehouse.root.path)
    redelivery = LandingZone(spark, tmp_path / "redelivery")
    redelivery.add("web_events", make_event("scroll", march_timestamp(1), dataset="a"))
    redelivery.run(web.load_event_shards, warehouse_dir=warehouse.root.path)
    stored_events = values(warehouse.table(EVENTS).read(), "dataset", "event_name")
    assert stored_events == [("a", "scroll"), ("b", "click"), ("b", "click")]


def test_session_started_before_since_date_is_not_counted_as_new(landing):
    landing.add(
        "web_events",
        *(
            make_event("click", timestamp)
            for timestamp in (
                march_timestamp(8, 23, 50),
                march_timestamp(9, 0, 10),
                march_timestamp(9, 5),
            )
        ),
    )
    assert values(landing.run(web.web_sessions, since=march_date(9)), "started_at") == [
        march_timestamp(9, 5)
    ]
    assert values(
        landing.run(web.purchase_funnel, since=march_date(9)), "sessions"
    ) == [1]


def test_page_report_reads_only_stored_shards_in_date_range(landing, warehouse):
    def make_page_event(url, name, timestamp, browser="b", engagement_ms=None):
        params = {
            "page_location": {"string_value": url},
            "engagement_time_msec": {"int_value": engagement_ms},
        }
        return make_event(
            name,
            timestamp,
            browser,
            event_params=[{"key": k, "value": v} for k, v in params.items()],
        )

    tied_views = make_page_event(
        "/b?x", "page_view", march_timestamp(9)
    ), make_page_event("/a", "page_view", march_timestamp(9), engagement_ms=500)
    later_events = make_page_event(
        "/b", "page_view", march_timestamp(9, 0, 5)
    ), make_page_event("/a", "purchase", march_timestamp(9, 0, 30), engagement_ms=1000)
    other_events = (
        make_page_event("/b", "page_view", march_timestamp(9), "other"),
        make_page_event("/unseen", "scroll", march_timestamp(9)),
        make_page_event("/old", "page_view", march_timestamp(8)),
    )
    landing.add("web_events", *tied_views, *tied_views, *later_events, *other_events)
    options = {"warehouse_dir": warehouse.root.path}
    landing.run(web.load_event_shards, **options)
    landing.add(
        "web_events", make_page_event("/not_loaded", "page_view", march_timestamp(9))
    )
    report_df = landing.run(
        web.stored_page_report, first_shard=march_date(9), **options
    )
    assert values(report_df.drop("project", "dataset")) == [
        ("/a", 1, 1, 1, 0, 1, 1.5),
        ("/b", 3, 2, 1, 2, 0, 0),
    ]
    assert values(
        landing.run(adhoc.adhoc_sql, sql="SELECT count(*) FROM events", **options)
    ) == [9]
