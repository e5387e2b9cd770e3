"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickweave.jobs import (
    archive,
    charts,
    ingest,
    learning,
    live,
    market,
    microstructure,
    quality,
    stages,
    store,
    summary,
)

Job = Callable[..., DataFrame]

MODULES = (
    summary,
    ingest,
    live,
    quality,
    archive,
    store,
    charts,
    market,
    microstructure,
    learning,
    stages,
)


def all_jobs() -> dict[str, Job]:
    """Return all public DataFrame-returning functions in the job modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
