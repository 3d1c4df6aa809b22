"""Support for the few steps that run Python inside Spark tasks."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Pickle the function and its module's helpers by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
