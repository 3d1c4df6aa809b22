"""Streaming sessionization of web events. Late-arriving events can extend or merge existing sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from spendloom.functions.dates import add_seconds, start_of_day, to_utc_date
from spendloom.functions.events import VISITOR_KEY, shard_date
from spendloom.jobs import job
from spendloom.operators.sessions import (
    TIMEOUT_SECONDS,
    deduplicate_events,
    filter_identified_events,
    merge_partial_sessions,
    compute_session_counts,
)
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.primitives.session_settings import session_setting
from spendloom.settings import LOOK_BACK_DAYS
from spendloom.sources.tables import stream_table
from spendloom.storage.table import Table, TableSpec
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.runner import build_batch_writer, run_streams

# Event log with the columns needed for sessionization. `digest` and `event_timestamp` together identify the full row.
SESSION_EVENTS = TableSpec(
    "session_events",
    """project string, dataset string, user_pseudo_id string, event_timestamp timestamp, event_name string,
    digest binary, table_suffix string, batch_id bigint""",
    key=(),
    partition_by=("table_suffix",),
    cluster_by=VISITOR_KEY,
)

# Deduplication key for the event log.
_DEDUP_COLUMNS = ("event_timestamp", "digest")

# Deduplication leaves events sorted by slot. This setting lets Spark reuse that order and avoid a hash aggregate.
_SORT_AGGREGATE_CONF = "spark.sql.execution.replaceHashWithSortAgg"

# Each batch appends its new and updated sessions, and marks the sessions they replace as `superseded`.
SESSIONS = TableSpec(
    "web_sessions",
    """project string, dataset string, user_pseudo_id string, started_at timestamp, ended_at timestamp, events bigint,
    page_views bigint, conversions bigint, superseded boolean, batch_id bigint, end_day date""",
    key=(*VISITOR_KEY, "started_at", "ended_at"),
    partition_by=("end_day",),
    cluster_by=(*VISITOR_KEY, "started_at"),
    derived={"end_day": lambda: to_utc_date("ended_at")},
    versioned_by=("batch_id",),
)


def update_sessions(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Sessionize the batch's new events and merge the result with stored sessions within the session timeout.

    Duplicates always share a shard, so earlier events are read only from the batch's shards. A batch ignores
    anything but its own input and the output of earlier batches, so a retry just appends the same rows.
    """
    event_log = warehouse.table(SESSION_EVENTS)
    sessions = warehouse.table(SESSIONS)
    digest = unhex(sha2(to_json(struct(*events.drop("event_timestamp").columns)), 224))
    event_log.append(events.withColumns({"digest": digest, "batch_id": lit(batch_id)}))
    log_df = event_log.read()
    batch_df = log_df.where(col("batch_id") == batch_id)
    earlier_df = log_df.where(col("batch_id") < batch_id)
    with session_setting(warehouse.spark, _SORT_AGGREGATE_CONF, "true"):
        if batch_id == 0:
            changes_df = compute_session_counts(
                deduplicate_events(batch_df, _DEDUP_COLUMNS)
            ).withColumn("superseded", lit(False))
        else:
            changes_df = _compute_session_changes(
                sessions,
                stage(
                    compute_session_counts(
                        _deduplicate_events(batch_df, earlier_df, batch_id)
                    )
                ),
                batch_id,
            )
        sessions.append(changes_df.withColumn("batch_id", lit(batch_id)))


def _deduplicate_events(
    batch_df: DataFrame, earlier: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's distinct events, excluding those already logged by an earlier batch.

    Earlier events are normally shuffled by slot along with the batch. If they outnumber it, an anti join on the
    deduplication key shuffles less data.
    """
    min_shard, max_shard, batch_count = batch_df.agg(
        F.min("table_suffix"), F.max("table_suffix"), count("*")
    ).first()
    in_shard_range = col("table_suffix").between(min_shard, max_shard)
    batch_df = batch_df.where(in_shard_range)
    earlier = earlier.where(in_shard_range)
    if earlier.count() > batch_count:
        return batch_df.join(
            earlier, ["digest", "event_timestamp"], "left_anti"
        ).distinct()
    # Deduplication keeps the lowest `batch_id` of each event.
    return deduplicate_events(union_by_name(batch_df, earlier), _DEDUP_COLUMNS).where(
        col("batch_id") == batch_id
    )


def _compute_session_changes(
    sessions: Table, partial_sessions_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's partial sessions with adjacent stored sessions and return the merged and superseded rows."""
    bounds_df = partial_sessions_df.groupBy(*VISITOR_KEY).agg(
        add_seconds(F.min("started_at"), -TIMEOUT_SECONDS).alias("reach_start"),
        add_seconds(F.max("ended_at"), TIMEOUT_SECONDS).alias("reach_end"),
    )
    first_day, last_day = bounds_df.agg(
        F.min(to_utc_date("reach_start")), F.max(to_utc_date("reach_end"))
    ).first()
    if first_day is None:
        return partial_sessions_df.withColumn("superseded", lit(False))
    is_candidate = (col("started_at") < start_of_day(last_day + timedelta(1))) & (
        col("batch_id") < batch_id
    )
    versions_df = (
        sessions.versions(col("end_day") >= first_day)
        .where(is_candidate)
        .join(bounds_df, list(VISITOR_KEY))
    )
    overlapping_df = versions_df.where(
        "ended_at >= reach_start AND started_at <= reach_end"
    )
    existing_df = stage(sessions.current(overlapping_df).where("NOT superseded"))
    merged_df = stage(
        merge_partial_sessions(union_by_name(existing_df, partial_sessions_df))
    )
    superseded_df = existing_df.join(merged_df, list(SESSIONS.key), "left_anti")
    return union_by_name(
        merged_df.withColumn("superseded", lit(False)),
        superseded_df.withColumn("superseded", lit(True)),
    )


def compact_sessions(sessions: Table) -> int:
    """Permanently delete superseded sessions. The latest batch may be retried, so the versions it read are retained."""
    is_committed = (
        col("batch_id") < sessions.versions().agg(F.max("batch_id")).first()[0]
    )

    def compact_versions(versions_df: DataFrame) -> DataFrame:
        committed_df = sessions.current(versions_df.where(is_committed)).where(
            "NOT superseded"
        )
        return committed_df.unionByName(versions_df.where(~is_committed))

    return sessions.compact(compact_versions)


@job
def stream_web_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the sessions table as event files arrive, and return the current sessions.

    An event is included if its shard date is at most six days after its UTC event date. A late-arriving event can
    extend a stored session or merge two sessions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = filter_identified_events(
        stream_table(spark, data_dir, "web_events", files_per_batch)
    )
    within_lookback = (
        datediff(shard_date(), to_utc_date("event_timestamp")) < LOOK_BACK_DAYS
    )
    run_streams(
        warehouse,
        every,
        web_sessions=build_batch_writer(
            warehouse, events.where(within_lookback), update_sessions
        ),
    )
    return (
        warehouse.table(SESSIONS)
        .read()
        .where("NOT superseded")
        .drop("superseded", "batch_id")
    )
