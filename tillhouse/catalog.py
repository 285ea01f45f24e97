"""Registry of jobs that can be run by name: the public functions of each package's ``jobs`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "affinity",
    "estimates",
    "models",
)

# A job takes a SparkSession and the landing directory, plus any optional parameters with defaults.
Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs keyed by name, in definition order."""
    module = importlib.import_module(f"tillhouse.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
