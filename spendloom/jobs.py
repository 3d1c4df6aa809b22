"""What makes a function a job, and the list of all jobs.

A job takes a session and the folder of input tables, then keyword options, and returns a DataFrame.
"""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendloom import clock
from spendloom.functions.measures import cast_decimals_to_double

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("spendloom.plans", "spendloom.streaming")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer the function on the command line, and deliver the exact amounts in its result as doubles.

    If it has the option `as_of` or `now` and the caller leaves that out, it is given the present.
    """
    parameters = inspect.signature(function).parameters

    @functools.wraps(function)
    def run(*arguments, **options) -> DataFrame:
        moment = clock.now()
        for name, present in (("as_of", moment.date()), ("now", moment)):
            if name in parameters:
                options[name] = options.get(name) or present
        return cast_decimals_to_double(function(*arguments, **options))

    _job_registry[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_job_registry)
