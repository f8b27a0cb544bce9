"""Built-in jobs that run on a folder of exported tables. Each is a function of ``(spark, data_dir)``.

Jobs compose the library's operators, plans and streams, and return a DataFrame. The input folder is read-only:
jobs write any tables to fresh scratch space. Most jobs have a ``<name>.sql`` file alongside them, a reference
implementation in plain DuckDB SQL that is not designed to scale; the tests compare each job's output against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name != "common":
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = job
    return jobs
