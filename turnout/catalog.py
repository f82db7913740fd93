"""Registry of the jobs that the CLI can run on a data directory."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` under its name and return it unchanged."""
    if _JOBS.setdefault(function.__name__, function).__module__ != function.__module__:
        raise ValueError(f"Two jobs are named {function.__name__}")
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name, sorted by defining module."""
    for package in ("turnout.plans", "turnout.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))
