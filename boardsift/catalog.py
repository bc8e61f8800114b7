"""Registry of built-in queries by name. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boardsift.learning import queries as learning
from boardsift.market import queries as market
from boardsift.monitoring import queries as monitoring
from boardsift.operators import queries as operators
from boardsift.operators import stages
from boardsift.plans import queries as plans

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, operators, stages, monitoring, market, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
