"""Broadcast models to executors."""

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast:
    """A broadcast that also serializes its value's class, which a standard broadcast needs executors to import.

    Each worker process deserializes the value once, applies ``prepare`` if given, and caches the result across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        value: Any,
        prepare: Callable[[Any], Any] | None = None,
    ):
        self._box = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps((value, prepare))}
        )

    @property
    def value(self) -> Any:
        cache = self._box.value
        if "ready" not in cache:
            value, prepare = pickle.loads(cache["packed"])
            cache["ready"] = prepare(value) if prepare else value
        return cache["ready"]
