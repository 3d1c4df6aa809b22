"""Ad hoc SQL queries over the event export and the warehouse."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from spendloom.functions.events import in_daily_shard
from spendloom.jobs import job
from spendloom.operators.adhoc import run_query
from spendloom.plans.inputs import daily_metrics, load_site_events
from spendloom.sources.tables import read_table
from spendloom.storage.warehouse import ACCOUNT_DAILY, CAMPAIGN_DAILY, Warehouse

DEFAULT_MAX_ROWS = 1_000
MAX_ROWS = 50_000

DAILY_SESSIONS_SQL = """
    SELECT event_date, count_if(event_name = 'session_start') AS sessions
    FROM web_events
    WHERE table_suffix BETWEEN :first_shard AND :last_shard
    GROUP BY event_date
    ORDER BY event_date"""

DAILY_SPEND_AND_SESSIONS_SQL = """
    WITH paid AS (
        SELECT metric_date, sum(spend) AS spend, sum(clicks) AS ad_clicks
        FROM metrics_daily
        WHERE source IN ('google', 'meta', 'linkedin')
        GROUP BY metric_date
    ), site AS (
        SELECT event_date, count(*) AS sessions
        FROM web_events
        WHERE event_name = 'session_start' AND table_suffix NOT LIKE 'intraday%'
        GROUP BY event_date
    )
    SELECT metric_date, spend, ad_clicks, coalesce(sessions, 0) AS sessions
    FROM paid LEFT JOIN site ON event_date = date_format(metric_date, 'yyyyMMdd')
    ORDER BY metric_date DESC"""


@job
def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = DAILY_SPEND_AND_SESSIONS_SQL,
    parameters: Mapping[str, object] | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run an ad hoc Spark SQL query with `:name` parameters and return at most `max_rows` rows.

    The query can read `metrics_daily`, the raw export `web_events`, and its daily shards as `events`, which come from
    the warehouse's event table once that is loaded. With a warehouse it can also read `metrics_account_daily` and
    `metrics_campaign_daily`. Only read-only statements are allowed, and a `max_rows` outside 1 to 50,000 raises
    ValueError. The default query joins daily spend with site sessions.
    """
    if not 1 <= max_rows <= MAX_ROWS:
        raise ValueError(f"max_rows must be between 1 and {MAX_ROWS}, not {max_rows}")
    tables = {
        "web_events": read_table(spark, data_dir, "web_events"),
        "events": load_site_events(spark, data_dir, warehouse_dir).where(
            in_daily_shard()
        ),
        "metrics_daily": daily_metrics(spark, data_dir, warehouse_dir),
    }
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        tables |= {
            spec.name: warehouse.table(spec).read()
            for spec in (ACCOUNT_DAILY, CAMPAIGN_DAILY)
        }
    return run_query(tables, sql, parameters).limit(max_rows)


@job
def adhoc_sql_daily_sessions(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Count the sessions per day in the past week's event shards, as an example of `adhoc_sql` with parameters."""
    shard_range = {
        "first_shard": f"{as_of - timedelta(7):%Y%m%d}",
        "last_shard": f"{as_of:%Y%m%d}",
    }
    daily_sessions = adhoc_sql(
        spark, data_dir, sql=DAILY_SESSIONS_SQL, parameters=shard_range
    )
    # The row limit has already been applied, so this unpartitioned window is small.
    return daily_sessions.select(
        row_number()
        .over(Window.orderBy("event_date"))
        .cast("bigint")
        .alias("position"),
        "*",
    )
