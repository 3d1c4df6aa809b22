"""Helpers for building input rows and collecting results. All IDs, names and response bodies are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.functions.presets import DateRange, resolve_preset
from spendloom.jobs import Job
from spendloom.sources.tables import SCHEMAS, read_table

# Snapshot time of the sample tables. Tests pin the clock to this value.
NOW = datetime(2024, 3, 15, 20, 0, tzinfo=UTC)

WEEK, MONTH, QUARTER, HALF_YEAR = (
    resolve_preset(f"LAST_{days}_DAYS", NOW.date()) for days in (7, 30, 90, 180)
)

_ids = itertools.count(1)


class LandingZone:
    """A data directory with all input tables initially empty. Each `add` call appends one Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.path = str(folder)
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *rows: dict) -> None:
        self.add_table(
            name,
            pa.Table.from_pylist(
                list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            ),
        )

    def add_table(self, name: str, table: pa.Table) -> None:
        pq.write_table(
            table, self.folder / f"{name}.parquet" / f"part-{next(_ids):06}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def run(self, job: Job, **options: object) -> DataFrame:
        return job(self.spark, self.path, **options)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples (nulls first), or as scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def evaluate(
    spark: SparkSession, expression: Column, inputs: list, input_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied in column `x`."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    return [row[0] for row in df.select(expression).collect()]


def march_date(day: int) -> date:
    return date(2024, 3, day)


def march_timestamp(day: int, hour: float = 0, minutes: float = 0) -> datetime:
    """Return a UTC timestamp in March 2024."""
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(hours=hour, minutes=minutes)


def page(
    platform: str,
    rows: list,
    resource: str = "daily",
    days: DateRange | None = None,
    **columns: object,
) -> dict:
    """Build a single-page report pull. By default, its ID orders it after all previously built pulls."""
    days = days or (WEEK if resource == "daily" else MONTH)
    return {
        "pull_id": next(_ids),
        "page_no": 1,
        "page_count": 1,
        "platform": platform,
        "resource": resource,
        "account_id": "1",
        "range_start": days.start,
        "range_end": days.end,
        "fetched_at": march_timestamp(15, 11),
        "conversions_supported": True,
        "landed_at": march_timestamp(15, 11),
        "status": "ok",
        "body": json.dumps(
            {"google": rows, "meta": {"data": rows}}.get(platform, {"elements": rows})
        ),
    } | columns


def google_row(day: int, spend: float, campaign: str = "c", **metrics: object) -> dict:
    return {
        "campaign": {"id": campaign, "name": campaign.upper()},
        "segments": {"date": str(march_date(day))},
        "metrics": {"cost_micros": str(int(spend * 1_000_000)), **metrics},
    }


def meta_row(day: int, spend: float, **fields: object) -> dict:
    return {"date_start": str(march_date(day)), "spend": str(spend), **fields}


def make_linkedin_row(spend: float, *urns: str, **fields: object) -> dict:
    """Build a LinkedIn analytics row, expanding shorthand such as `Campaign:7` to a full URN."""
    return {
        "costInUsd": str(spend),
        "pivotValues": [f"urn:li:sponsored{urn}" for urn in urns],
        **fields,
    }


def make_response(kind: str, key: str | None, body: object, **columns: object) -> dict:
    """Build a LinkedIn metadata response whose ID orders it after all previously built responses."""
    return {
        "response_id": next(_ids),
        "fetched_at": march_timestamp(15),
        "account_id": "1",
        "kind": kind,
        "entity_key": key,
        "status": "ok",
        "body": json.dumps(body),
    } | columns


def stored(
    day: date,
    spend: int,
    source: str = "google",
    account_id: str = "1",
    **columns: object,
) -> dict:
    """Build a row for the unified `metrics_daily` table."""
    metrics = {
        "spend": spend,
        "clicks": 0,
        "impressions": 0,
        "conversions": 0,
        "conversion_value": 0,
    }
    return {
        "source": source,
        "account_id": account_id,
        "metric_date": day,
        **metrics,
        "synced_at": march_timestamp(1),
    } | columns


def make_request(route: str, payload: object, **columns: object) -> dict:
    return {
        "request_id": next(_ids),
        "requested_at": march_timestamp(15, 12),
        "route": route,
        "request_json": (
            payload if isinstance(payload, str | None) else json.dumps(payload)
        ),
        "status": "ok",
    } | columns


def entry(client_key: str, **settings: str | None) -> dict:
    """Build a registry entry whose number orders it after all previously built entries."""
    return {"entry_no": next(_ids), "client_key": client_key, **settings}


def make_event(
    name: str | None, timestamp: datetime, browser: str | None = "b", **columns: object
) -> dict:
    """Build a web event in the daily shard matching its timestamp."""
    return {
        "project": "p",
        "dataset": "analytics_007",
        "table_suffix": f"{timestamp:%Y%m%d}",
        "event_date": f"{timestamp:%Y%m%d}",
        "event_timestamp": timestamp,
        "event_name": name,
        "user_pseudo_id": browser,
    } | columns
