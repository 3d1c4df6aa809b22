"""Skew-tolerant row numbers, running totals and lag/lead for groups of any size.

A window sorts each group in one task, which fails when one account holds a large share of the rows. These operators
check group sizes first. Small groups use a plain window. Large groups are range-partitioned into evenly sized slices;
the window runs within each slice, and one value is carried across each slice boundary.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from spendloom.functions.measures import null_to_zero
from spendloom.functions.text import ColumnOrName
from spendloom.primitives.scratch import stage

# The largest group sorted by a single task, and the target slice size for larger groups.
MAX_GROUP_ROWS = 250_000
SLICE_ROWS = 2_000_000

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
_UNSLICED_ID = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order. Group columns must be non-null, and the sort key must be unique per group."""

    _rows: DataFrame
    group: Sequence[str]
    order: Sequence[ColumnOrName]
    sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Check group sizes and slice oversized groups. The input is read again later, so stage it if it is expensive."""
        large_groups = (
            rows.groupBy(*group_by).count().where(col("count") > MAX_GROUP_ROWS)
        )
        if large_groups.isEmpty():
            return cls(rows, group_by, order_by, sliced=False)
        large_groups = stage(large_groups)
        (total_rows,) = large_groups.agg(F.sum("count")).first()
        num_slices = max(
            math.ceil(total_rows / SLICE_ROWS),
            2 * rows.sparkSession.sparkContext.defaultParallelism,
        )
        sliced_df = rows.join(
            large_groups, list(group_by), "left_semi"
        ).repartitionByRange(num_slices, *group_by, *order_by)
        unsliced_df = rows.join(large_groups, list(group_by), "left_anti").withColumn(
            _SLICE_COLUMN, lit(_UNSLICED_ID)
        )
        # Range boundaries are sampled, so materialize the slice IDs to keep them stable across downstream reads.
        combined_df = stage(
            sliced_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        ).unionByName(unsliced_df)
        return cls(
            combined_df.select(*rows.columns, _SLICE_COLUMN),
            group_by,
            order_by,
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def with_total_before(self, name: str, weight: Column) -> "OrderedGroups":
        """Add the running total of the integer `weight` within each group, excluding the current row."""

        def sum_preceding(value: Column, window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        slice_result = null_to_zero(sum_preceding(weight, self._window()))
        return self._with(
            name,
            slice_result,
            F.sum(weight),
            sum_preceding,
            col(name) + null_to_zero(_CARRY_COLUMN),
        )

    def with_position(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        numbered = self.with_total_before(name, lit(1))
        return replace(numbered, _rows=numbered._rows.withColumn(name, col(name) + 1))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value` (lag), or null for the group's first row. `value` must be non-null."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's `value` (lead), or null for the group's last row. `value` must be non-null."""
        return self._with_neighbour(name, value, lead, min_by)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> "OrderedGroups":
        def shift(column: Column, window: WindowSpec) -> Column:
            return offset_fn(column).over(window)

        boundary_value = boundary_fn(value, struct(*self.order))
        return self._with(
            name,
            shift(value, self._window()),
            boundary_value,
            shift,
            coalesce(name, _CARRY_COLUMN),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.group, *([_SLICE_COLUMN] if self.sliced else [])
        ).orderBy(*self.order)

    def _with(
        self,
        name: str,
        partial: Column,
        slice_agg: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
        merged: Column,
    ) -> "OrderedGroups":
        """Add the per-slice result `partial`, then apply `merged` to combine it with the carry-over from other slices."""
        df = self._rows.withColumn(name, partial)
        if not self.sliced:
            return replace(self, _rows=df)
        slice_key = [*self.group, _SLICE_COLUMN]
        cross_slice_window = Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)
        carry_df = (
            self._rows.where(col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(slice_key)
            .agg(slice_agg.alias("summary"))
            .select(
                *slice_key,
                carry_fn(col("summary"), cross_slice_window).alias(_CARRY_COLUMN),
            )
            .where(col(_CARRY_COLUMN).isNotNull())
        )
        # Safe to broadcast: only one group can span each boundary, so there are fewer carry-over values than slices.
        df = df.join(broadcast(stage(carry_df)), slice_key, "left")
        return replace(self, _rows=df.withColumn(name, merged).drop(_CARRY_COLUMN))


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group in ascending order. The input is computed only once."""
    return (
        OrderedGroups.of(stage(rows), group_by, order_by).with_position("position").rows
    )
