"""Join helpers that handle skewed keys and inputs too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from spendloom.primitives.scratch import stage

MAX_SKIP_LIST_BYTES = 32 << 20

# Per-entry overhead in a broadcast table, excluding the string itself.
_ENTRY_BYTES = 64


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing Spark to split a skewed key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is already partitioned by
    the join key and would not be reshuffled, so all rows of a hot key would end up in one task. Rebalancing the
    aggregate prevents that, and also gives Spark its actual size, in case it is small enough to broadcast.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)


def build_broadcast_exclusions(rows: DataFrame, key: str) -> DataFrame:
    """Return string keys to broadcast in an anti-join prefilter, or an empty DataFrame if they exceed the size limit.

    The anti-join never shuffles the other side. It is only an optimisation, so the caller must still exclude the keys
    downstream.
    """
    keys = stage(rows.select(key))
    (size_bytes,) = keys.agg(F.sum(octet_length(key) + _ENTRY_BYTES)).first()
    return (
        broadcast(keys)
        if size_bytes and size_bytes <= MAX_SKIP_LIST_BYTES
        else keys.limit(0)
    )
