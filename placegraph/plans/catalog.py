"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placegraph.plans import (
    cleaning,
    feeds,
    graph,
    history,
    places,
    predictions,
    quality,
    runs,
    shows,
    streams,
    telemetry,
)

_MODULES = (
    runs,
    feeds,
    cleaning,
    quality,
    places,
    shows,
    graph,
    history,
    telemetry,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
