"""Per-key deduplication and selection. Each uses an aggregate, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from spendloom.functions.text import ColumnOrName


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(struct(*value_cols), struct(*order_by)).alias("picked"))
        .select(*keys, "picked.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _pick_row_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _pick_row_per_key(df, keys, order_by, min_by)


def last_non_empty(name: str, order_by: Sequence[ColumnOrName]) -> Column:
    """Aggregate a column to its last non-null, non-empty string by `order_by`, or null if there is none."""
    return max_by(name, when(col(name) != "", struct(*order_by))).alias(name)


def first_non_empty_or_blank(name: str, order_by: str) -> Column:
    """Aggregate a column to its first non-empty string by `order_by`, falling back to "" if present, otherwise null."""
    return coalesce(
        min_by(name, when(col(name) != "", col(order_by))), F.min(name)
    ).alias(name)


def filter_min_tier(
    df: DataFrame, keys: Sequence[str], tier_col: str = "tier"
) -> DataFrame:
    """Keep all rows in each key's lowest tier, resolving a fallback chain for every key at once."""
    min_tiers = df.groupBy(*keys).agg(F.min(tier_col).alias(tier_col))
    return df.join(min_tiers, [*keys, tier_col], "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames with `union_by_name`, recording each one's label in `label_col`."""
    return union_by_name(
        *(df.withColumn(label_col, lit(label)) for label, df in dfs_by_label.items())
    )
