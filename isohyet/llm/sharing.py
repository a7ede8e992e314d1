"""Broadcast a fitted model to the executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
