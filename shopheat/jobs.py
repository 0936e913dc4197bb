"""Registry of jobs that run on a data folder, used by the CLI to list and run them by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("shopheat.plans", "shopheat.streaming")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a job and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
