"""Registry of query entry points by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bonusbook.queries import (
    analysis,
    anomalies,
    browsing,
    files,
    learned,
    payouts,
    quality,
    reports,
    streams,
    updates,
    warehouse,
)

_QUERY_MODULES = (
    reports,
    quality,
    payouts,
    warehouse,
    anomalies,
    browsing,
    analysis,
    files,
    updates,
    streams,
    learned,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
