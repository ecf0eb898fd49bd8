"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokelake import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
