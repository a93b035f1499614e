"""Registry of the queries that run on a directory of Parquet tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabletrace.graph import queries as graph
from tabletrace.history import queries as history
from tabletrace.jobs import queries as jobs
from tabletrace.monitoring import queries as monitoring
from tabletrace.plans import queries as plans
from tabletrace.recorders import queries as recorders
from tabletrace.tracking import queries as tracking

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, recorders, history, graph, monitoring, tracking)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
