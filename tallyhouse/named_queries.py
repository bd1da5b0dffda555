"""Registry of the named queries that run on a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.plans import steps
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (plans, quality, streaming, analytics, models, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
