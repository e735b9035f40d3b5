"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsegrid.queries import (
    cohort,
    daily,
    exports,
    models,
    observations,
    quality,
    reports,
    sleep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        exports,
        observations,
        daily,
        sleep,
        quality,
        reports,
        cohort,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
