"""Job discovery and loading of each job's equivalent SQL query."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from cratewise import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose positional parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getfullargspec(function).args == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query stored next to a job, if any. It matches the job's result with default options."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
