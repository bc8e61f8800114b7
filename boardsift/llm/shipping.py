"""Broadcast a model of bounded size once to each worker."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    """Serializes a value together with its code, which a plain broadcast would only pickle by reference."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


class PortableBroadcast:
    """A broadcast variable that executors can deserialize without having this package installed."""

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(_PickledByValue(value))

    @property
    def value(self):
        """The worker-local copy of the value, cached across tasks."""
        return self._broadcast.value
