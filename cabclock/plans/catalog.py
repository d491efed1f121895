"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cabclock.plans import (
    cleaning,
    demand,
    evaluation,
    history,
    loading,
    places,
    serving,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        cleaning,
        places,
        serving,
        demand,
        history,
        evaluation,
        training,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
