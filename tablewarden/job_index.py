"""Discovery of the built-in jobs and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = ["access", "audit", "customers", "lineage", "locations", "models", "streaming"]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every area's `jobs` module, keyed by name."""
    modules = (import_module(f"tablewarden.{area}.jobs") for area in AREAS)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(job: Job) -> str | None:
    """Return a job's reference DuckDB query from the `sql` directory next to its module, or None if there is none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
