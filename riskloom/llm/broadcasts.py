"""Broadcast fitted models and vocabularies to executors that do not have this package installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    """Wrapper that unpickles to the wrapped value. A plain broadcast would pickle its classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def send_to_executors(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
