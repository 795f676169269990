"""Registry of all queries over a directory of raw tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from listenlake.analytics import queries as analytics
from listenlake.incremental import queries as incremental
from listenlake.learning import queries as learning
from listenlake.models import queries as models
from listenlake.plans import queries as plans
from listenlake.quality import queries as quality


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(models, quality, analytics, incremental, learning, plans)
