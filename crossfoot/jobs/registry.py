"""Discover the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from crossfoot import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``crossfoot.jobs`` subpackages, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if module_info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and not name.startswith("_")
            }
    return jobs_by_name
