"""The warehouse: a root directory containing all job-managed tables and side outputs."""

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, substring, trunc
from pyspark.sql.types import StructType

from spendloom.functions.dates import date_literal
from spendloom.functions.ids import select_by_source
from spendloom.functions.measures import TOTAL_DECIMAL_TYPE, cast_decimals_to_double
from spendloom.functions.presets import DateRange
from spendloom.primitives.folders import Folder, is_valid_partition_value
from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.scratch import SUCCESS_MARKER, allocate_scratch_folder, stage
from spendloom.settings import DEFAULT_DATASETS, DEFAULT_PROJECT
from spendloom.sources.tables import SCHEMAS
from spendloom.storage.table import Table, TableSpec

log = logging.getLogger(__name__)

DESTINATION = ("project", "dataset")
PLATFORM_DESTINATION = (*DESTINATION, "platform")

DAY_COLUMNS = f"""metric_date date, spend {TOTAL_DECIMAL_TYPE}, clicks bigint, impressions bigint, conversions {TOTAL_DECIMAL_TYPE},
    conversion_value {TOTAL_DECIMAL_TYPE}, synced_at timestamp"""

# The unified metrics table. `pull_id` identifies the pull that produced the row, if any. Partitioned by week: the daily
# sync restates seven days, so it rewrites at most two partitions per source, and files stay large.
METRICS_DAILY = TableSpec(
    "metrics_daily",
    f"source string, account_id string, {DAY_COLUMNS}, pull_id bigint, metric_week date",
    key=("source", "account_id", "metric_date"),
    partition_by=("source", "metric_week"),
    cluster_by=("account_id", "metric_date"),
    optional=("pull_id",),
    derived={"metric_week": lambda: trunc("metric_date", "week")},
)

# Each destination has these two tables. Both are stored as partitions of a shared table, so a single write covers any
# number of clients while each client's directory can still be read as a standalone date-partitioned table.
ACCOUNT_DAILY = TableSpec(
    "metrics_account_daily",
    f"project string, dataset string, platform string, account_id string, {DAY_COLUMNS}",
    key=(*PLATFORM_DESTINATION, "account_id", "metric_date"),
    partition_by=(*PLATFORM_DESTINATION, "metric_date"),
    cluster_by=("account_id",),
)
CAMPAIGN_DAILY = TableSpec(
    "metrics_campaign_daily",
    f"""project string, dataset string, platform string, account_id string, campaign_id string, campaign_name string,
    {DAY_COLUMNS}""",
    key=(*PLATFORM_DESTINATION, "account_id", "campaign_id", "metric_date"),
    partition_by=(*PLATFORM_DESTINATION, "metric_date"),
    cluster_by=("account_id", "campaign_id"),
)

SNAPSHOTS = TableSpec(
    "snapshots",
    """route string, request_key string, request_id bigint, canonical_json string, response_json string,
    row_count int, created_at timestamp, expires_at timestamp, key_prefix string""",
    key=("route", "request_key"),
    partition_by=("key_prefix",),
    cluster_by=("request_key",),
    derived={"key_prefix": lambda: substring("request_key", 1, 1)},
    versioned_by=("created_at", "request_id"),
)

EVENTS = TableSpec(
    "events",
    SCHEMAS["web_events"],
    key=(),
    partition_by=("table_suffix",),
    cluster_by=("project", "dataset"),
)

# Creating directories on remote storage is I/O-bound, so they are created concurrently.
_MAX_CONCURRENT_FOLDERS = 8

_CATALOG_COLUMNS = """project string, dataset string, table_name string, column_names array<string>,
    column_types array<string>, partition_column string, cluster_columns array<string>"""


class Warehouse:
    """Tables under a common root directory. If no root is given, a new one is allocated in the run's scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(
            spark, root or allocate_scratch_folder(spark, "warehouse").path
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it exists yet."""
        return Table(spec, self.root / spec.name)

    def catalog(self) -> DataFrame:
        """Return the definitions of all destination tables created so far."""
        folder = self.root / "catalog"
        folder.create()
        return self.spark.read.schema(_CATALOG_COLUMNS).parquet(folder.path)

    def ensure_layout(self, destinations: DataFrame) -> None:
        """Create the unified table and each destination's account and campaign tables if they do not exist.

        Each table's directory is created before its catalog entry is written, so an interrupted run is safe to retry.
        Only the names of new tables are collected to the driver, and clients that share a destination share its tables.
        """
        self.table(METRICS_DAILY).create()
        definitions = array(
            *(_build_catalog_entry(spec) for spec in (ACCOUNT_DAILY, CAMPAIGN_DAILY))
        )
        valid_destinations = destinations.where(is_valid_destination())
        required_tables = (
            valid_destinations.select(*DESTINATION)
            .distinct()
            .select(*DESTINATION, inline(definitions))
        )
        missing_tables = stage(
            required_tables.join(
                self.catalog(), [*DESTINATION, "table_name"], "left_anti"
            )
        )
        created_count = 0
        names = missing_tables.select(*DESTINATION, "table_name").toLocalIterator()
        folders = (
            (self.root / table).partition(project=project, dataset=dataset)
            for project, dataset, table in names
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
            for batch in batched(folders, 64 * _MAX_CONCURRENT_FOLDERS):
                created_count += len(list(pool.map(Folder.create, batch)))
        if created_count:
            missing_tables.write.mode("append").parquet((self.root / "catalog").path)
            log.info("Created %d destination tables", created_count)

    def destination_table(
        self, project: str, dataset: str, spec: TableSpec = ACCOUNT_DAILY
    ) -> DataFrame:
        """Read a destination's account or campaign table. The result is empty if it is missing or has no data."""
        rows = self.table(spec).read(project=[project], dataset=[dataset])
        return rows.drop(*PLATFORM_DESTINATION)

    def new_output(self, name: str) -> Folder:
        """Allocate a new timestamped path under `outputs/<name>`, so runs never overwrite each other's outputs."""
        folder = (self.root / "outputs" / name).new_child(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        log.info("Writing %s to %s", name, folder.path)
        return folder

    def side_output(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new side output and return a DataFrame backed by the written files."""
        return stage(cast_decimals_to_double(rows), self.new_output(name))

    def writing(self, name: str, rows: DataFrame) -> AbstractContextManager:
        """Write a side output in the background while the `with` block runs."""
        return meanwhile(partial(self.side_output, name), rows)

    def latest_output(self, name: str) -> DataFrame:
        """Read the latest completed side output with the given name."""
        output_folder = self.root / "outputs" / name
        completed_runs = [
            run
            for run in output_folder.names()
            if (output_folder / run).is_marked(SUCCESS_MARKER)
        ]
        if not completed_runs:
            raise FileNotFoundError(
                f"No job has written the output {name!r} to {self.root.path}"
            )
        return self.spark.read.parquet((output_folder / max(completed_runs)).path)


def week_partition_filter(date_range: DateRange) -> Column:
    """Return a filter for the unified table's weekly partitions that overlap `date_range`."""
    return col("metric_week").between(
        trunc(date_literal(date_range.start), "week"), date_literal(date_range.end)
    )


def is_valid_destination() -> Column:
    """Check that the row's project and dataset are valid partition values.

    Invalid destinations get no tables, so they cannot fail a write shared with other destinations.
    """
    return is_valid_partition_value("project") & is_valid_partition_value("dataset")


def with_default_destination(rows: DataFrame) -> DataFrame:
    """Set `project` and `dataset` to the defaults for each row's `platform`."""
    datasets = {
        platform: lit(dataset) for platform, dataset in DEFAULT_DATASETS.items()
    }
    return rows.withColumns(
        {
            "project": lit(DEFAULT_PROJECT),
            "dataset": select_by_source("platform", datasets),
        }
    )


def _build_catalog_entry(spec: TableSpec) -> Column:
    fields = [
        field
        for field in StructType.fromDDL(spec.columns)
        if field.name not in PLATFORM_DESTINATION
    ]
    return struct(
        lit(spec.name).alias("table_name"),
        lit([field.name for field in fields]).alias("column_names"),
        lit([field.dataType.simpleString() for field in fields]).alias("column_types"),
        lit(spec.partition_by[-1]).alias("partition_column"),
        lit(list(spec.cluster_by)).alias("cluster_columns"),
    )
