"""Validate the fitted models against brute-force results, known synthetic effects and holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spendloom.models import fundamental_matrix, markov, media_mix
from spendloom.models.conversion import ConversionModel
from spendloom.operators.sessions import build_session_outcomes
from spendloom.plans import clients, trends, web
from spendloom.sources.tables import read_table
from spendloom.primitives.scratch import stage
from spendloom.settings import SOURCES
from tests.compare import assert_tables_equal, run_reference_sql, run_sql
from tests.rows import (
    LandingZone,
    march_timestamp,
    entry,
    make_event,
    march_date,
    stored,
    values,
)


def compute_conversion_probability(journeys, removed_channel=None):
    """Return the probability of reaching WIN by iterating the Markov chain to a fixed point."""
    transitions = defaultdict(Counter)
    for journey in journeys:
        for origin, target in zip(["START", *journey], journey, strict=False):
            transitions[origin][target] += 1
    probs, previous_probs = Counter(WIN=1.0), None
    while probs != previous_probs:
        previous_probs = probs.copy()
        for origin in transitions.keys() - {removed_channel}:
            probs[origin] = (
                sum(probs[target] * n for target, n in transitions[origin].items())
                / transitions[origin].total()
            )
    return probs["START"]


@pytest.mark.parametrize(
    "task_states", [markov.MAX_TASK_STATES, 7], ids=["in_tasks", "folded_first"]
)
def test_removal_effects_match_brute_force(landing, monkeypatch, task_states):
    monkeypatch.setattr(markov, "MAX_TASK_STATES", task_states)
    rng = random.Random(7)
    channels = [f"hub{i}/" for i in range(3)] * 25 + [f"rare{i}/" for i in range(25)]
    journeys = {
        "large": [
            [*rng.choices(channels, k=rng.randint(1, 5)), rng.choice(["WIN", "LOSS"])]
            for _ in range(70)
        ],
        "small": [["a/", "a/", "WIN"], ["a/", "dead_end/", "dead_end/", "LOSS"]],
        "no_wins": [["a/", "LOSS"]],
    }
    journeys["large"] += [
        ["hub0/", "dead_end/", "dead_end/", "LOSS"],
        ["alone/", "alone/", "WIN"],
    ]
    events = []
    for dataset, paths in journeys.items():
        for visitor_id, (*path, outcome) in enumerate(paths):
            for hour, channel in enumerate(
                path + ["after_the_win/"] * (outcome == "WIN")
            ):
                event_name = (
                    "purchase"
                    if outcome == "WIN" and hour >= len(path) - 1
                    else "click"
                )
                traffic_source = {"source": channel.rstrip("/")}
                events.append(
                    make_event(
                        event_name,
                        march_timestamp(1, hour),
                        str(visitor_id),
                        dataset=dataset,
                        traffic_source=traffic_source,
                    )
                )
    landing.add("web_events", *events)

    result = values(landing.run(web.markov_channel_attribution).drop("project"))
    expected_keys = {
        (name, channel)
        for name in ("large", "small")
        for path in journeys[name]
        for channel in path[:-1]
    }
    assert [row[:2] for row in result] == sorted(expected_keys)
    effects = {
        key: 1
        - compute_conversion_probability(journeys[key[0]], key[1])
        / compute_conversion_probability(journeys[key[0]])
        for key in expected_keys
    }
    for dataset, channel, effect, attributed in result:
        assert effect == (
            0
            if channel == "dead_end/"
            else pytest.approx(effects[dataset, channel], abs=1e-10)
        )
        conversions = sum(path[-1] == "WIN" for path in journeys[dataset])
        assert attributed == pytest.approx(
            conversions
            * effect
            / sum(v for key, v in effects.items() if key[0] == dataset)
        )


def test_account_segments_converge_and_are_deterministic(spark, samples):
    data_dir = str(samples / "sf0.1")
    result = trends.account_segments(spark, data_dir)
    expected_sql = """
        SELECT source, account_id, sum(spend)::DOUBLE / sum(clicks) AS cost_per_click,
            sum(clicks) / sum(impressions) AS ctr
        FROM metrics_daily
        WHERE source != 'ga4' AND metric_date >= '2023-12-17'
        GROUP BY ALL
        HAVING least(sum(spend), sum(clicks), sum(impressions)) > 0"""
    assert_tables_equal(result.drop("segment"), run_sql(expected_sql, data_dir))
    accounts = result.toPandas()
    points = np.log(accounts[["cost_per_click", "ctr"]])
    centroids = points.groupby(accounts["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest == accounts["segment"]).mean() >= 0.99
    assert_tables_equal(trends.account_segments(spark, data_dir), result)


@pytest.mark.parametrize(
    "spends", [[], [5, 5, 5], [1, 1, 9], [1] * 300 + [2, 3, 1_000_000]]
)
def test_up_to_k_distinct_points_get_separate_segments(landing, spends):
    metric_rows = (
        stored(march_date(1), spend, account_id=str(n), clicks=1, impressions=9)
        for n, spend in enumerate(spends)
    )
    landing.add(
        "metrics_daily",
        *metric_rows,
        stored(march_date(1), 4, account_id="no_clicks", impressions=9),
    )
    segments = values(
        landing.run(trends.account_segments)
        .select("segment", "cost_per_click")
        .distinct()
    )
    assert segments == list(enumerate(sorted(set(spends))))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_weekday_mean_on_holdout(spark, samples, scale):
    data_dir = str(samples / scale)
    expected = run_sql(
        """
        WITH history AS (
            SELECT source, account_id, spend, metric_date AS day,
                DATE '2024-03-02' + unnest(range(7))::INT AS metric_date
            FROM metrics_daily
            WHERE source != 'ga4' AND day BETWEEN '2024-02-03' AND '2024-03-01'
        )
        SELECT source, account_id, metric_date,
            coalesce(avg(h.spend) FILTER (weekday(day) = weekday(metric_date)), avg(h.spend)) AS baseline_spend,
            m.spend::DOUBLE AS actual_spend, avg(h.spend) AS usual
        FROM history h LEFT JOIN metrics_daily m USING (source, account_id, metric_date)
        GROUP BY ALL
        HAVING count(*) >= 14 AND usual > 0""",
        data_dir,
    )
    result = trends.spend_forecast(spark, data_dir)
    assert_tables_equal(result.drop("forecast_spend"), expected.drop_columns("usual"))
    holdout = result.toPandas().merge(
        expected.select(["source", "account_id", "metric_date", "usual"]).to_pandas()
    )
    absolute_errors = (
        holdout[["forecast_spend", "baseline_spend"]]
        .sub(holdout["actual_spend"], axis=0)
        .abs()
    )
    scaled_errors = absolute_errors.div(holdout["usual"], axis=0)
    assert scaled_errors["forecast_spend"].sum() < scaled_errors["baseline_spend"].sum()
    assert (holdout["forecast_spend"] >= 0).all()


def test_forecast_ignores_future_data_and_handles_missing_weekends(landing):
    weekdays = [
        day
        for day in (march_date(1) - timedelta(offset) for offset in range(28))
        if day.weekday() < 5
    ]
    landing.add(
        "metrics_daily",
        *(stored(day, 10) for day in weekdays),
        stored(march_date(2), 1_000),
        *(stored(day, 10, account_id="too_new") for day in weekdays[:13]),
    )
    result = landing.run(trends.spend_forecast)
    assert (
        values(result, "account_id", "forecast_spend", "baseline_spend")
        == [("1", 10, 10)] * 7
    )


def test_outliers_affect_baseline_but_not_forecast(landing):
    days = [march_date(8) - timedelta(offset) for offset in range(35)]
    outliers = {date(2024, 2, 19): 5_000, date(2024, 2, 20): 0, date(2024, 2, 24): -300}
    landing.add(
        "metrics_daily",
        *(
            stored(day, outliers.get(day, 100 if day.weekday() < 5 else 20))
            for day in days
        ),
    )
    forecast = landing.run(trends.spend_forecast).toPandas()
    assert forecast["forecast_spend"].tolist() == forecast["actual_spend"].tolist()
    assert (
        len(forecast),
        (forecast["baseline_spend"] != forecast["actual_spend"]).sum(),
    ) == (7, 3)


def area_under_curve(scores, converted):
    positives = converted.sum()
    negatives = (~converted).sum()
    return (scores.rank()[converted].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_conversion_model_outperforms_channel_baseline_and_can_be_reloaded(
    spark, samples, warehouse
):
    data_dir = str(samples / "sf0.01")
    result = web.session_conversion_model(
        spark, data_dir, warehouse_dir=warehouse.root.path
    )
    sessions = run_reference_sql("web_sessions", data_dir).to_pandas()
    sessions["converted"] = sessions["conversions"] > 0
    train = sessions.query("started_at < '2024-03-01'")
    holdout = sessions.query("started_at >= '2024-03-01'")
    channel_rates = holdout["channel"].map(train.groupby("channel")["converted"].mean())
    scored = result.toPandas()
    assert (len(scored), scored["converted"].sum()) == (
        len(holdout),
        holdout["converted"].sum(),
    )
    baseline_auc = area_under_curve(channel_rates, holdout["converted"])
    assert area_under_curve(scored["probability"], scored["converted"]) > baseline_auc
    assert scored["probability"].mean() == pytest.approx(
        scored["converted"].mean(), abs=0.03
    )

    runs_dir = warehouse.root / "outputs" / "session_conversion_model"
    (run_name,) = runs_dir.names()
    all_sessions = build_session_outcomes(read_table(spark, data_dir, "web_events"))
    rescored = ConversionModel.load(runs_dir / run_name).score(
        all_sessions.where(all_sessions["started_at"] >= march_timestamp(1))
    )
    assert_tables_equal(rescored.select(result.columns), result)


def test_conversion_model_recovers_true_rates_regardless_of_partitioning(
    spark, warehouse
):
    # The paid channel triples the odds and a null device divides them by three. Edge-case landing pages have no effect.
    rates = {
        ("paid", "desktop"): 0.5,
        ("paid", None): 0.25,
        ("direct", "desktop"): 0.25,
        ("direct", None): 0.1,
    }
    rows = [
        ("p", "d", channel, device, landing_page, i < rate * 200)
        for (channel, device), rate in rates.items()
        for landing_page in (
            None,
            "",
            "https://shop.example",
            "https://shop.example/Größe/1",
        )
        for i in range(200)
    ]
    feature_schema = "project string, dataset string, channel string, device_category string, landing_page string"
    sessions = spark.createDataFrame(rows, f"{feature_schema}, converted boolean")

    def fit_and_score(num_partitions):
        model = ConversionModel.fit(
            sessions.repartition(num_partitions), warehouse.new_output("model")
        )
        scored = model.score(sessions.drop("converted").distinct())
        return values(
            scored, "channel", "device_category", "landing_page", "probability"
        )

    predictions = fit_and_score(1)
    assert predictions == fit_and_score(5)
    assert [row[-1] for row in predictions] == pytest.approx(
        [rates[row[:2]] for row in predictions], abs=0.02
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    history = [
        make_event(name, march_timestamp(1, -5), str(i))
        for i, name in enumerate(["purchase", "click", "click", None])
    ]

    def score_holdout(event_name):
        landing = LandingZone(spark, tmp_path / event_name)
        landing.add(
            "web_events",
            *history,
            make_event(event_name, march_timestamp(1)),
            make_event(event_name, march_timestamp(2), dataset="unseen"),
        )
        return values(landing.run(web.session_conversion_model), "probability")

    assert (
        score_holdout("purchase")
        == score_holdout("click")
        == pytest.approx([0.3, 0.3], abs=0.03)
    )


def test_conversion_probability_is_one_half_without_training_data(landing):
    landing.add("web_events", make_event("purchase", march_timestamp(2)))
    assert values(
        landing.run(web.session_conversion_model), "converted", "probability"
    ) == [(True, 0.5)]


def test_media_mix_model_recovers_synthetic_effects(landing):
    rng, num_days = np.random.default_rng(8), 180
    spend = {
        platform: rng.integers(0, 200, num_days)
        for platform in ("google", "meta", "linkedin")
    }

    def simulate_effect(platform, carry_over, max_effect):
        adstock = (
            pd.Series(spend[platform]).ewm(alpha=1 - carry_over, adjust=False).mean()
        )
        return max_effect * adstock / (adstock + spend[platform].mean())

    true_effects = {
        "google": simulate_effect("google", 0.6, 400),
        "meta": simulate_effect("meta", 0, 60),
    }
    conversions = 50 + sum(true_effects.values()) + rng.normal(0, 2, num_days)
    days = [march_date(15) - timedelta(num_days - 1 - i) for i in range(num_days)]
    landing.add(
        "metrics_daily",
        *(
            stored(day, int(amounts[n]), platform)
            for platform, amounts in spend.items()
            for n, day in enumerate(days)
        ),
        *(
            stored(day, 0, "ga4", "shop", conversions=int(conversions[n]))
            for n, day in enumerate(days)
        ),
        *(stored(day, 0, "ga4", "silent") for day in days),
        *(stored(day, 0, "ga4", "new", conversions=3) for day in days[-5:]),
    )
    accounts = {
        "google_ads_customer_id": "1",
        "meta_account_id": "1",
        "linkedin_account_id": "1",
    }
    landing.add(
        "sync_registry",
        *(entry(client, **accounts) for client in ("shop", "silent", "new", "no_site")),
    )
    landing.add(
        "property_registry",
        *(
            entry(client, project="p", dataset=client)
            for client in ("shop", "silent", "new")
        ),
    )

    fits = (
        landing.run(clients.media_mix_model)
        .toPandas()
        .set_index(["client_key", "platform"])
    )
    statuses = {
        "shop": "effect",
        "silent": "no_effect",
        "new": "short_history",
        "no_site": "no_site",
    }
    assert fits["status"].xs("google", level="platform").to_dict() == statuses
    assert (
        fits.loc["new", "days"].tolist() == [5] * 3
        and fits.loc["new", "daily_spend"].isna().all()
    )
    shop = fits.loc["shop"]
    no_conversions = fits.loc["silent"]
    assert shop["carry_over"][["google", "meta"]].tolist() == [0.6, 0]
    for platform, effect in true_effects.items():
        assert shop["added_conversions"][platform] == pytest.approx(
            effect.sum(), rel=0.05
        )
    assert (
        shop["added_conversions"]["linkedin"] < 0.02 * shop["added_conversions"].sum()
    )
    assert (
        shop["evidence"]["google"]
        > shop["evidence"]["meta"]
        > 10
        > shop["evidence"]["linkedin"]
    )
    spend_ratio = shop["proposed_daily_spend"] / shop["daily_spend"]
    max_shift = media_mix.MAX_BUDGET_SHIFT * (1 - 4 / shop["evidence"]["meta"] ** 2)
    assert spend_ratio[["google", "linkedin"]].tolist() == pytest.approx(
        [1 + max_shift, 1 - max_shift]
    )
    assert shop["proposed_daily_spend"].sum() == pytest.approx(
        shop["daily_spend"].sum()
    )
    assert no_conversions["added_conversions"].tolist() == [0, 0, 0]
    assert no_conversions["proposed_daily_spend"].tolist() == pytest.approx(
        no_conversions["daily_spend"].tolist()
    )


def test_noise_rarely_triggers_budget_reallocation(spark):
    rng = np.random.default_rng(3)
    num_days = 120
    num_clients = 200
    keys = [f"c{n}" for n in range(num_clients)]
    days = [march_date(15) - timedelta(n) for n in range(num_days)]
    index = pd.MultiIndex.from_product(
        [keys, SOURCES, days], names=["account_id", "source", "metric_date"]
    )
    measures = {
        "spend": rng.gamma(2, 50, len(index)),
        "conversions": rng.poisson(20, len(index)),
    }
    metrics = spark.createDataFrame(
        pa.table(pd.DataFrame(measures, index).reset_index())
    )
    paid_metrics = metrics.where("source != 'ga4'")
    targets = paid_metrics.selectExpr(
        "account_id AS client_key", "source AS platform", "account_id"
    )
    sites = targets.selectExpr("client_key", "account_id", "client_key AS dataset")
    recommendations = media_mix.recommend_budget_allocation(
        targets.distinct(), sites.distinct(), metrics
    ).toPandas()
    is_reallocated = ~np.isclose(
        recommendations["proposed_daily_spend"], recommendations["daily_spend"]
    )
    assert (
        len(recommendations) == 3 * num_clients
        and recommendations["client_key"][is_reallocated].nunique()
        <= num_clients // 100
    )


def test_dense_chain_takes_one_pass_per_block_row(spark, monkeypatch):
    monkeypatch.setattr(markov, "MAX_TASK_STATES", 20)
    writes = []
    monkeypatch.setattr(
        fundamental_matrix, "stage", lambda df: writes.append(df) or stage(df)
    )
    size = 58
    states = [f"c{n}" for n in range(size)] + ["WIN", "LOSS"]
    counts = np.random.default_rng(1).integers(1, 9, (size, size + 2))
    counts[:, size:] *= 100
    rows = [
        ("p", "d", states[a], states[b], int(counts[a, b]))
        for a, b in np.ndindex(counts.shape)
    ]
    transitions = spark.createDataFrame(
        rows, "project string, dataset string, origin string, target string, steps long"
    )
    effects = dict(
        values(markov.compute_removal_effects(transitions), "channel", "removal_effect")
    )
    probs = counts / counts.sum(axis=1, keepdims=True)
    start_counts = counts.sum(axis=1) - counts[:, :size].sum(axis=0)
    for removed in range(size):
        remaining = np.delete(np.arange(size), removed)
        conversions = start_counts[remaining] @ np.linalg.solve(
            np.eye(size - 1) - probs[np.ix_(remaining, remaining)],
            probs[remaining, size],
        )
        assert effects[states[removed]] == pytest.approx(
            1 - conversions / counts[:, size].sum()
        )
    assert len(writes) == 4 + 6
