"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tengen.plans import (
    archives,
    baselines,
    feed_health,
    hourly,
    ingestion,
    learning,
    main_jobs,
    players,
    records,
    statistics,
    streams,
)

_MODULES = (
    main_jobs,
    ingestion,
    archives,
    statistics,
    baselines,
    hourly,
    feed_health,
    records,
    players,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
