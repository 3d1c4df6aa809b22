"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, but cannot do so through a generator.
    """
    return explode(array(value))
