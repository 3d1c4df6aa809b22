"""Scan parallelism for inputs that are small but expensive to process per row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Smaller inputs are not worth splitting. For larger ones, Spark's own file splits saturate the cluster.
_PARALLEL_SCAN_BYTES_RANGE = range(1 << 20, 64 << 20)
_MAX_SCAN_SPLITS = 4


def parallelize_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Parallelize a scan of a few small files without a shuffle: several tasks read each file, one per hash bucket."""
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        not in _PARALLEL_SCAN_BYTES_RANGE
    ):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = min(num_cores // max(len(df.inputFiles()), 1), _MAX_SCAN_SPLITS)
    if num_splits < 2:
        return df
    return reduce(
        DataFrame.union,
        (
            df.where(pmod(F.hash(*keys), num_splits) == bucket)
            for bucket in range(num_splits)
        ),
    )
