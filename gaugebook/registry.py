"""Registry of jobs: functions that take ``(spark, data_dir)`` and can be run from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobFunction = TypeVar("_JobFunction", bound=Job)

_JOB_PACKAGES = ("gaugebook.plans", "gaugebook.streaming")
_jobs: dict[str, Job] = {}


def job(function: _JobFunction) -> _JobFunction:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
