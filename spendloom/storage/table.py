"""Partitioned Parquet tables, updated by append or by Spark's dynamic partition overwrite."""

import logging
import math
import operator
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_set,
    count,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spendloom.primitives.folders import Folder
from spendloom.primitives.picking import last_per_key
from spendloom.primitives.scratch import SUCCESS_MARKER, stage

log = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000

# Maximum number of values per partition column to select by path. Above this, all the column's directories are listed.
MAX_NAMED_VALUES = 100

_JOURNAL_NAME = "_journal"
_REPLAYED = "_REPLAYED"
_SEEDED = "_SEEDED"


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and storage layout of a table.

    Attributes:
        name: The table's directory name in the warehouse.
        columns: The full schema as DDL, including partition columns.
        key: Primary key columns. Empty for log tables, which may contain duplicate rows.
        partition_by: Partition columns.
        cluster_by: Sort columns within each partition. The first must be non-null.
        optional: Columns that writers may omit. They default to null.
        derived: Partition columns computed from other columns, hidden from readers and writers.
        versioned_by: For append-only tables, the columns that order the versions of a key. The latest version wins.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]
    optional: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    versioned_by: tuple[str, ...] = ()


class Table:
    """A Parquet table whose write cost scales with the size of the change. Concurrent writers are not supported.

    Changes confined to a few partitions rewrite those partitions. Changes spread across many are appended as new
    versions and merged later by `compact`.

    Overwrites are not atomic across partitions, so new data is first written to a journal inside the table. If a run is
    interrupted during an overwrite, reads take the affected partitions from the journal and the next write replays it.
    """

    def __init__(self, spec: TableSpec, root: Folder):
        self.spec = spec
        self.root = root
        self._schema = StructType.fromDDL(spec.columns)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.root.create()

    def is_empty(self) -> bool:
        """Return True if no data has been written yet."""
        return not (
            any("=" in name for name in self.root.names()) or self._unfinished()
        )

    def read(
        self,
        partition_filter: Column | None = None,
        **partition_values: Collection[str],
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table is missing. Valid until the next write.

        `partition_filter` is a predicate on partition columns, including derived ones. Other partitions are not read.
        `partition_values` maps partition columns to allowed string values. Other partitions are not even listed.
        """
        return self.current(self.versions(partition_filter, **partition_values))

    def versions(
        self,
        partition_filter: Column | None = None,
        **partition_values: Collection[str],
    ) -> DataFrame:
        """Return the same rows as `read`, plus superseded versions not yet removed by compaction."""
        rows = self._published(partition_values)
        for journal_rows in map(self._files_in, self._unfinished()):
            replaced_partitions = journal_rows.select(
                *self.spec.partition_by
            ).distinct()
            rows = rows.join(
                replaced_partitions, replaced_partitions.columns, "left_anti"
            ).unionByName(journal_rows)
        if partition_filter is not None:
            rows = rows.where(partition_filter)
        for name, values in partition_values.items():
            rows = rows.where(col(name).cast("string").isin(*values))
        output_columns = [
            name for name in self._schema.names if name not in self.spec.derived
        ]
        return rows.where(isnotnull(self.spec.cluster_by[0])).select(output_columns)

    def current(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key. Rows of an unversioned table are returned unchanged."""
        if not self.spec.versioned_by:
            return versions
        return last_per_key(versions, self.spec.key, self.spec.versioned_by).select(
            versions.columns
        )

    def partitions_of(self, rows: DataFrame) -> DataFrame:
        """Return all stored rows in the partitions that `rows` belong to."""
        return self._in_partitions(self._partition_values(rows))

    def append(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Append rows as new files without modifying existing ones. A retry at worst duplicates rows or versions.

        The shuffle coalesces small partitions and splits large ones. Skip it when writing many rows to few partitions.
        """
        self.recover()
        df = self._conformed(rows)
        self._write(
            df.hint("rebalance", *self.spec.partition_by) if shuffle else df, "append"
        )

    def append_newer(self, rows: DataFrame) -> None:
        """Append rows with a new key or a newer version. Only the table's key and version columns are read."""
        if not self.is_empty():
            version = struct(*self.spec.versioned_by)
            latest_versions = (
                self.versions()
                .groupBy(*self.spec.key)
                .agg(F.max(version).alias("stored"))
            )
            is_newer = isnull("stored") | (version > col("stored"))
            rows = rows.join(latest_versions, list(self.spec.key), "left").where(
                is_newer
            )
        self.append(rows)

    def compact(
        self, compact_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> int:
        """Compact partitions made up of small files and return the number of partitions rewritten.

        Their rows are replaced with the result of `compact_fn`, which by default keeps the latest version of each key.
        """
        self.recover()
        files = (
            self._with_derived(self.versions())
            .groupBy(*self.spec.partition_by, input_file_name())
            .count()
        )
        is_fragmented = (count("*") > 1) & (avg("count") < ROWS_PER_FILE / 4)
        partitions = files.groupBy(*self.spec.partition_by).agg(
            is_fragmented.alias("scattered")
        )
        fragmented_partitions = stage(partitions.where("scattered").drop("scattered"))
        if partition_count := fragmented_partitions.count():
            existing = self._in_partitions(fragmented_partitions)
            self._rewrite_all_of(existing, (compact_fn or self.current)(existing))
        return partition_count

    def seed(self, rows: DataFrame) -> None:
        """Load the table's initial rows. Runs once per table and never overwrites later changes."""
        self.recover()
        if self.root.is_marked(_SEEDED):
            return
        if self.is_empty():
            self._publish(self._conformed(rows))
        else:
            self.merge(
                rows, lambda existing, seed_rows: self._overlaid(seed_rows, existing)
            )
        self.root.mark(_SEEDED)

    def upsert(self, rows: DataFrame, newest_by: Sequence[str] = ()) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. The input must be unique by key.

        With `newest_by`, an existing row is kept if it is greater in those columns, so upsert order does not matter.
        Returns the input rows cast to the table schema and staged, so they can be reused without recomputation.
        """

        def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
            df = existing.withColumn("incoming", lit(False)).unionByName(
                updates.withColumn("incoming", lit(True))
            )
            return last_per_key(df, self.spec.key, [*newest_by, "incoming"])

        return self.merge(rows, keep_latest if newest_by else self._overlaid)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the affected partitions as `merge_fn(existing, rows)`. If the table is empty, just write `rows`."""
        self.recover()
        updates = self._staged(rows)
        if self.is_empty():
            self._publish(self._conformed(updates))
        else:
            self._rewrite(merge_fn(self.partitions_of(updates), updates))
        return updates

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Delete existing rows that match a row of `scope` on all its columns, and insert `rows`.

        `scope` must determine the partition and cover every existing row whose key appears in `rows`.
        """
        self.recover()
        if self.is_empty():
            self.load_partitions(rows)
            return
        updates = self._staged(rows)
        scope = stage(scope.distinct())
        existing = self.partitions_of(scope.unionByName(updates.select(scope.columns)))
        self._rewrite_all_of(
            existing,
            existing.join(scope, scope.columns, "left_anti").unionByName(updates),
        )

    def reload(self, rows: DataFrame, unit: Sequence[str]) -> None:
        """Write `rows`, replacing existing rows that match any of them on the partition and `unit` columns.

        New partitions are written directly, without staging. `rows` is evaluated several times, so it should be a plain
        scan. An interrupted run leaves each partition either unchanged or fully updated.
        """
        self.recover()
        if self.is_empty():
            self.load_partitions(rows)
            return
        partition_columns = list(self.spec.partition_by)
        scope = stage(rows.select(*partition_columns, *unit).distinct())
        existing = self.partitions_of(scope)
        existing_partitions = stage(self._partition_values(existing))
        if not existing_partitions.isEmpty():
            unchanged = existing.join(scope, scope.columns, "left_anti")
            self._rewrite(
                unchanged.unionByName(
                    rows.join(existing_partitions, partition_columns, "left_semi")
                )
            )
        self.load_partitions(
            rows.join(existing_partitions, partition_columns, "left_anti")
        )

    def load_partitions(self, rows: DataFrame) -> None:
        """Write `rows`, fully overwriting the partitions they belong to."""
        self._write(self._conformed(rows).hint("rebalance", *self.spec.partition_by))

    def recover(self) -> None:
        """Replay pending journal entries to complete any interrupted rewrite."""
        for entry in self._unfinished():
            log.warning(
                "Finishing a stopped write to %s from %s", self.spec.name, entry.path
            )
            self._publish(self._files_in(entry))
            entry.mark(_REPLAYED)

    def _unfinished(self) -> list[Folder]:
        entries = (
            self.root / _JOURNAL_NAME / name
            for name in (self.root / _JOURNAL_NAME).names()
        )
        return [
            entry
            for entry in entries
            if entry.is_marked(SUCCESS_MARKER) and not entry.is_marked(_REPLAYED)
        ]

    def _files_in(self, folder: Folder) -> DataFrame:
        return self.root.spark.read.schema(self._schema).parquet(folder.path)

    def _published(self, partition_values: Mapping[str, Collection[str]]) -> DataFrame:
        spark = self.root.spark
        if not partition_values and not self.is_empty():
            return self._files_in(self.root)
        folders = self.root.partitions_among(
            {name: partition_values.get(name) for name in self.spec.partition_by}
        )
        if (
            partition_values
            and all(partition_values.values())
            and folders.matches_any()
        ):
            return (
                spark.read.schema(self._schema)
                .option("basePath", self.root.path)
                .parquet(folders.path)
            )
        return self._typed(spark.range(0), nulls=self._schema.names).limit(0)

    def _in_partitions(self, partitions: DataFrame) -> DataFrame:
        """Read the given partitions: prune by each column's values (or range, if too many), then semi-join on them."""

        def column_stats(name: str) -> Column:
            values = F.slice(
                collect_set(col(name).cast("string")), 1, MAX_NAMED_VALUES + 1
            )
            return struct(
                F.min(name).alias("low"),
                F.max(name).alias("high"),
                values.alias("some"),
            ).alias(name)

        stats = partitions.agg(*map(column_stats, partitions.columns)).first().asDict()
        range_filter = reduce(
            operator.and_,
            (col(name).between(stat.low, stat.high) for name, stat in stats.items()),
        )
        partition_values = {
            name: stat.some
            for name, stat in stats.items()
            if len(stat.some) <= MAX_NAMED_VALUES
        }
        existing = self._with_derived(self.versions(range_filter, **partition_values))
        return existing.join(partitions, partitions.columns, "left_semi").drop(
            *self.spec.derived
        )

    def _overlaid(self, base: DataFrame, overrides: DataFrame) -> DataFrame:
        return base.join(overrides, list(self.spec.key), "left_anti").unionByName(
            overrides
        )

    def _staged(self, rows: DataFrame) -> DataFrame:
        return stage(self._conformed(rows).drop(*self.spec.derived))

    def _partition_values(self, rows: DataFrame) -> DataFrame:
        return self._with_derived(rows).select(*self.spec.partition_by).distinct()

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: build_column() for name, build_column in self.spec.derived.items()}
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return self._typed(
            self._with_derived(rows), nulls=set(self.spec.optional) - set(rows.columns)
        )

    def _typed(self, rows: DataFrame, nulls: Container[str]) -> DataFrame:
        casts = (
            f"CAST({'NULL' if column.name in nulls else column.name} AS {column.dataType.simpleString()}) {column.name}"
            for column in self._schema
        )
        return rows.selectExpr(*casts)

    def _rewrite_all_of(self, existing: DataFrame, replacement: DataFrame) -> None:
        # Spark only overwrites partitions that receive rows, so emptied ones get a null placeholder that reads skip.
        self._rewrite(
            replacement,
            self._partition_values(existing).subtract(
                self._partition_values(replacement)
            ),
        )

    def _rewrite(
        self, rows: DataFrame, emptied_partitions: DataFrame | None = None
    ) -> None:
        df = self._conformed(rows)
        if emptied_partitions is not None:
            df = df.unionByName(emptied_partitions, allowMissingColumns=True)
        entry = (self.root / _JOURNAL_NAME).new_child("rewrite")
        self._publish(stage(df, entry))
        entry.remove()

    def _publish(self, df: DataFrame) -> None:
        """Write materialized rows, range-partitioned in clustering order so that each file covers few accounts."""
        if not self.spec.key:
            # A table without a key can have any number of duplicate rows, which range partitioning cannot split.
            self._write(df.hint("rebalance", *self.spec.partition_by))
            return
        partition_hash = xxhash64(*self.spec.partition_by)
        row_count, partition_count = df.agg(
            count("*"), approx_count_distinct(partition_hash, rsd=0.2)
        ).first()
        if row_count:
            log.info("Writing %d rows to %s", row_count, self.root.path)
            parallelism = self.root.spark.sparkContext.defaultParallelism
            task_count = max(
                math.ceil(row_count / ROWS_PER_FILE), min(partition_count, parallelism)
            )
            self._write(
                df.repartitionByRange(
                    task_count, *self.spec.partition_by, *self.spec.cluster_by
                )
            )

    def _write(self, df: DataFrame, mode: str = "overwrite") -> None:
        (
            df.sortWithinPartitions(*self.spec.partition_by, *self.spec.cluster_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.spec.partition_by)
            .parquet(self.root.path)
        )
