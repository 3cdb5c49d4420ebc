"""Registry of jobs by name, used by the CLI and by checks that run across all jobs."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("cartpulse.plans", "cartpulse.streaming", "cartpulse.models")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_equivalent_sql(function: Job) -> str | None:
    """Load a job's equivalent DuckDB query, or return None if it has no SQL equivalent.

    The query is stored next to the job's module, in ``sql/<job name>.sql``.
    """
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions, such as ``log`` and ``decoded``, to a query."""
    views_file = resources.files("cartpulse.plans") / "sql" / "shared_views.sql"
    return f"{views_file.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
