"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from namesieve.plans import (
    batch,
    changes,
    deliveries,
    learning,
    matching,
    onboarding,
    quality,
    resolution,
    review,
    steps,
    streams,
)

_JOB_MODULES = (
    batch,
    matching,
    review,
    quality,
    deliveries,
    changes,
    resolution,
    learning,
    onboarding,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_result_sql(name: str) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it cannot be expressed in SQL."""
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )
