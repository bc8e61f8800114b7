"""Limit Python worker memory usage regardless of a task's row count and row size."""

import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20


def limit_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def in_slices(
    convert: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap `convert` to process at most `SLICE_BYTES`, or a single value, at a time.

    Values use many times more memory once converted to Python objects.
    """

    def split_batch(values: pa.Array) -> list[pa.Array]:
        mid = len(values) // 2
        return (
            split_batch(values[:mid]) + split_batch(values[mid:])
            if mid and values.nbytes > SLICE_BYTES
            else [values]
        )

    @wraps(convert)
    def wrapper(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([convert(chunk) for chunk in split_batch(values)])

    return wrapper
