"""Discovery of the jobs that run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all public functions taking ``(spark, data_dir)`` in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    _is_job(function)
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def _is_job(candidate: object) -> bool:
    return inspect.isfunction(candidate) and list(
        inspect.signature(candidate).parameters
    )[:2] == ["spark", "data_dir"]
