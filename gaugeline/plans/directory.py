"""Discover the available jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline import plans


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                job.__module__ == module.__name__ and not name.startswith("_")
            )
            has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_public_definition
                and has_job_signature
                and module_info.name != "inputs"
            ):
                jobs[name] = job
    return jobs
