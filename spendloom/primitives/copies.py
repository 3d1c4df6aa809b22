"""Skew-aware deduplication that keeps rows partitioned by group for a downstream aggregation.

`distinct` partitions rows by all columns, so a subsequent aggregation has to shuffle nearly all of them again.
Partitioning by group lets both steps share one shuffle. That would put a very large group in a single task, so group
sizes are measured first, and skewed groups are still distributed across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from spendloom.primitives.picking import union_by_name

# Groups are counted in a fixed number of hash buckets. A bucket more than CROWDED_ROWS above the mean size is skewed.
_NUM_BUCKETS = 4096
CROWDED_ROWS = 50_000


def _is_skewed(rows: DataFrame, group_cols: Sequence[str]) -> Column:
    """Return a predicate for rows whose group hashes to a skewed bucket. Counting reads only the grouping columns."""
    bucket = pmod(xxhash64(*group_cols), _NUM_BUCKETS)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / _NUM_BUCKETS + CROWDED_ROWS
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def deduplicate(
    rows: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `group_cols` and `id_cols`, taking the minimum of each non-key column.

    At least one non-key column is required. If any is a string, Spark uses a sort-based aggregation, and a downstream
    aggregation by group reuses that sort order.
    """
    key = list(dict.fromkeys([*group_cols, *id_cols]))
    min_exprs = [F.min(name).alias(name) for name in rows.columns if name not in key]
    is_skewed = _is_skewed(rows, group_cols)
    non_skewed = rows.where(~is_skewed).repartition(*group_cols)
    skewed = rows.where(is_skewed)
    return union_by_name(
        non_skewed.groupBy(key).agg(*min_exprs), skewed.groupBy(key).agg(*min_exprs)
    )
