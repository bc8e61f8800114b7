"""Helpers for higher-order array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In array functions, Spark would re-evaluate it on each use."""
    return transform(array(value), lambda x: body(x))[0]
