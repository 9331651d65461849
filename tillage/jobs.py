"""Registry of runnable jobs, and the reference SQL that defines the expected output for most of them."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOB_PACKAGES = (
    "plans",
    "incremental",
    "streaming",
    "reports",
    "stock",
    "quality",
    "networks",
    "models",
)

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, source_dir)`` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all campaign jobs, keyed by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB queries over the source tables, keyed by job name.

    Each query defines a job's result as simply as possible, without optimising for scale. Queries are
    loaded from the ``sql`` directory next to the job's module.
    """
    definitions = {}
    for name, function in all_jobs().items():
        sql_file = (
            resources.files(function.__module__.rpartition(".")[0])
            / "sql"
            / f"{name}.sql"
        )
        if sql_file.is_file():
            definitions[name] = with_shared_views(sql_file.read_text(encoding="utf-8"))
    return definitions


def with_shared_views(query: str) -> str:
    """Wrap ``query`` so that it can reference the views in ``shared_views.sql``."""
    shared_views = (
        resources.files(__package__)
        .joinpath("shared_views.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_views}SELECT * FROM (\n{query}\n)"
