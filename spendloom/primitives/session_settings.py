"""Temporary config overrides for the caller's Spark session."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting within the block. Blocks may overlap across threads; the last to exit restores the original."""
    key = (spark, name)
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original_value := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
