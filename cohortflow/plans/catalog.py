"""All named queries, for the command line and for tools that run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import (
    durations,
    estimates,
    flows,
    model_tables,
    offences,
    people,
    quality,
    steps,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    model_tables,
    steps,
    quality,
    upkeep,
    durations,
    flows,
    offences,
    people,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for topic in QUERY_MODULES
    for name, function in vars(topic).items()
    if inspect.isfunction(function)
    and function.__module__ == topic.__name__
    and name[0] != "_"
}


def get_query_parameters(query: Query) -> dict[str, object]:
    """The parameters that a query takes besides the session and the folder, with their defaults."""
    _, _, *optional = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in optional}
