"""Jobs that load and analyse site events.

With `warehouse_dir`, a job reads the event table written there by `load_event_shards`; otherwise it reads the raw
export. With `since`, it covers only activity that started on or after that date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendloom.functions.dates import start_of_day
from spendloom.functions.events import (
    PROPERTY_KEY,
    VISITOR_KEY,
    in_daily_shard,
    in_shard_range,
)
from spendloom.functions.presets import DEFAULT_PRESET, DateRange, resolve_preset
from spendloom.jobs import job
from spendloom.models import markov
from spendloom.models.conversion import ConversionModel
from spendloom.operators import audience, sessions
from spendloom.plans.inputs import load_site_events
from spendloom.primitives.scratch import stage
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import EVENTS, Warehouse


def _filter_shards_since(
    events: DataFrame, since: date | None, days_earlier: int = 0
) -> DataFrame:
    return (
        events.where(col("table_suffix") >= f"{since - timedelta(days_earlier):%Y%m%d}")
        if since
        else events
    )


def _filter_session_shards_since(events: DataFrame, since: date | None) -> DataFrame:
    """Filter shards with a one-day lookback, so that a session spanning midnight is not mistaken for a new one."""
    return _filter_shards_since(events, since, days_earlier=1)


@job
def load_event_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the export's completed daily shards into the event table, and audit the recent stored shards.

    One row per property and shard in the preset's date range, with total, distinct, undated and late row counts.
    Reloading a property's shard overwrites it. With `since`, earlier shards are neither read nor modified, which suits
    incremental daily runs. Intraday shards are written to the side output `intraday_events`.
    """
    days = resolve_preset(preset, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    events = _filter_shards_since(read_table(spark, data_dir, "web_events"), since)
    table = warehouse.table(EVENTS)
    with warehouse.writing("intraday_events", events.where(~in_daily_shard())):
        table.reload(events.where(in_daily_shard()), unit=PROPERTY_KEY)
    return audience.audit_shards(table.read().where(in_shard_range(days)))


@job
def stored_page_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_shard: date | None = None,
    last_shard: date | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report page views, engagement, entrances and exits from the stored event table.

    One row per property and viewed page. Only the given shards are read and sessionised, by default those of the last
    30 days. The event table is loaded from the export first only if it is empty.
    """
    table = Warehouse(spark, warehouse_dir).table(EVENTS)
    if table.is_empty():
        table.load_partitions(
            read_table(spark, data_dir, "web_events").where(in_daily_shard())
        )
    default_range = resolve_preset(DEFAULT_PRESET, as_of)
    return sessions.build_page_report(
        table.read(
            in_shard_range(
                DateRange(
                    first_shard or default_range.start, last_shard or default_range.end
                )
            )
        )
    )


@job
def web_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Group site events into sessions. A session ends after more than 30 minutes of visitor inactivity.

    One row per session, with its counts and its initial channel, landing page and device. Exact duplicate events are
    counted once.
    """
    events = _filter_session_shards_since(
        load_site_events(spark, data_dir, warehouse_dir), since
    )
    return sessions.build_sessions(events).where(sessions.started_on_or_after(since))


@job
def purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report purchase funnel drop-off by channel.

    One row per property and channel, counting all sessions and those that reached each step in order: product view, add
    to cart, begin checkout and purchase.
    """
    return sessions.build_funnel(
        _filter_session_shards_since(
            load_site_events(spark, data_dir, warehouse_dir), since
        ),
        since,
    )


@job
def visitor_retention_cohorts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute weekly visitor retention by acquisition channel.

    A cohort groups a property's visitors by the week and channel of their first session. One row per cohort and week
    with at least one session; `retention` is the share of the cohort active that week.
    """
    return sessions.build_retention_cohorts(
        sessions.build_session_outcomes(
            load_site_events(spark, data_dir, warehouse_dir)
        )
    )


@job
def visitor_identity_clusters(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve visitor identities across browsers that are transitively linked by shared logins.

    One row per property and browser. `cluster_id` is the smallest browser id in its connected component.
    """
    return audience.resolve_identities(load_site_events(spark, data_dir, warehouse_dir))


@job
def approx_visitor_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = DEFAULT_PRESET,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate each site's distinct visitors over trailing 1-, 7- and 30-day windows.

    One row per property and day, for the windows ending on that day. The counts are approximate, typically within 1%.
    """
    return audience.estimate_visitor_reach(
        load_site_events(spark, data_dir, warehouse_dir), resolve_preset(preset, as_of)
    )


@job
def approx_top_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.01,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find each site's most viewed pages (heavy hitters) using approximate counts.

    One row per page with at least `min_share` of its property's views, with no false negatives. `views` may be
    overestimated by up to a quarter of that share, so pages just below the threshold can appear.
    """
    return audience.find_top_pages(
        _filter_shards_since(load_site_events(spark, data_dir, warehouse_dir), since),
        min_share,
    )


@job
def markov_channel_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Attribute conversions to channels with a multi-touch Markov chain model.

    One row per channel for each property with conversions. `removal_effect` is the share of conversions that would be
    lost without the channel, and conversions are allocated in proportion to it.
    """
    outcomes = sessions.build_session_outcomes(
        _filter_session_shards_since(
            load_site_events(spark, data_dir, warehouse_dir), since
        )
    )
    return markov.compute_removal_effects(
        markov.count_transitions(outcomes.where(sessions.started_on_or_after(since)))
    )


@job
def session_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date | None = None,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict at the start of a session whether it will convert.

    The model is trained on sessions before `score_from`, by default the first day of the month, and scores each
    remaining session with a `probability`. It is saved under `outputs/session_conversion_model` and can be loaded with
    `ConversionModel.load`.
    """
    in_scoring_period = col("started_at") >= start_of_day(
        score_from or as_of.replace(day=1)
    )
    outcomes = stage(
        sessions.build_session_outcomes(
            load_site_events(spark, data_dir, warehouse_dir)
        )
    )
    model_folder = Warehouse(spark, warehouse_dir).new_output(
        "session_conversion_model"
    )
    model = ConversionModel.fit(outcomes.where(~in_scoring_period), model_folder)
    return model.score(outcomes.where(in_scoring_period)).select(
        *VISITOR_KEY, "started_at", "converted", "probability"
    )
