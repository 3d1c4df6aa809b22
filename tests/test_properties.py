"""Property-based tests that check invariants against pure Python reference implementations."""

import itertools
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendloom.functions.presets import DateRange
from spendloom.operators import daily
from spendloom.sources.pulls import assemble_pulls
from spendloom.storage.warehouse import METRICS_DAILY, Warehouse
from tests.rows import (
    LandingZone,
    march_timestamp,
    google_row,
    march_date,
    meta_row,
    page,
    stored,
    values,
)

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

days = st.integers(1, 12)
spends = st.integers(0, 9)
pulls = st.fixed_dictionaries(
    {
        "platform": st.sampled_from(["google", "meta"]),
        "first": days,
        "last": days,
        "hour": st.integers(0, 2),
        "status": st.sampled_from(["ok", "ok", "error"]),
        "rows": st.lists(st.tuples(days, spends), max_size=8),
        "copies": st.integers(1, 2),
    }
)


def landed(number, pull):
    make_row = google_row if pull["platform"] == "google" else meta_row
    rows = itertools.starmap(make_row, pull["rows"])
    date_range = DateRange(march_date(pull["first"]), march_date(pull["last"]))
    metadata = {
        "pull_id": number,
        "fetched_at": march_timestamp(15, pull["hour"]),
        "status": pull["status"],
    }
    return [page(pull["platform"], list(rows), days=date_range, **metadata)] * pull[
        "copies"
    ]


@few_examples
@given(st.lists(pulls, min_size=12, max_size=20))
def test_latest_daily_metrics_match_replaying_valid_pulls_in_order(
    spark, tmp_path_factory, generated_pulls
):
    expected = {}
    for pull in sorted(
        (pull for pull in generated_pulls if pull["status"] == "ok"),
        key=lambda pull: pull["hour"],
    ):
        for day in range(pull["first"], pull["last"] + 1):
            reported_spends = [
                spend for row_day, spend in pull["rows"] if row_day == day
            ]
            expected[pull["platform"], march_date(day)] = sum(
                reported_spends[-1:] if pull["platform"] == "meta" else reported_spends
            )

    landing = LandingZone(spark, tmp_path_factory.mktemp("landing"))
    landing.add(
        "report_pages",
        *itertools.chain.from_iterable(
            itertools.starmap(landed, enumerate(generated_pulls))
        )
    )
    series = daily.get_latest_daily_metrics(
        assemble_pulls(landing.read("report_pages"), fields=daily.SERIES_FIELDS)
    )
    rows = values(series, "platform", "metric_date", "spend")
    assert rows == sorted((*key, spend) for key, spend in expected.items())


@few_examples
@given(
    st.lists(
        st.dictionaries(st.tuples(st.sampled_from("ab"), st.integers(0, 20)), spends),
        min_size=2,
        max_size=3,
    )
)
def test_upserts_match_dict_update_semantics(spark, tmp_path_factory, batches):
    table, expected = (
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))).table(
            METRICS_DAILY
        ),
        {},
    )
    for batch in [*batches, batches[-1]]:
        updates = {
            (account, march_date(1) + timedelta(offset)): spend
            for (account, offset), spend in batch.items()
        }
        landing = LandingZone(spark, tmp_path_factory.mktemp("landing"))
        landing.add(
            "metrics_daily",
            *(
                stored(day, spend, account_id=key)
                for (key, day), spend in updates.items()
            )
        )
        table.upsert(landing.read("metrics_daily"))
        expected |= updates
    rows = values(table.read(), "account_id", "metric_date", "spend")
    assert rows == sorted((*key, spend) for key, spend in expected.items())
