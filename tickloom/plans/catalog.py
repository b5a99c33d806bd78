"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    accounts,
    bars,
    contracts,
    indicators,
    learning,
    strategy,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            bars,
            indicators,
            contracts,
            accounts,
            strategy,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
