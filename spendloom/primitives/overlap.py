"""Concurrent execution of two independent steps of a job."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


@contextmanager
def meanwhile(
    action: Callable[[DataFrame], object], rows: DataFrame
) -> Iterator[Future]:
    """Run `action(rows)` concurrently with the block, so that straggler tasks in either do not leave executors idle.

    On exit, wait for the action and re-raise any exception from it. The action inherits the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run,
            inheritable_thread_target(rows.sparkSession)(action),
            rows,
        )
        yield future
        future.result()
