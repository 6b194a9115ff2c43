"""Helpers for running independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``action`` on each name concurrently and return the results keyed by name."""
    results = run_concurrently(spark, *[partial(action, name) for name in names])
    return dict(zip(names, results, strict=True))


class locked_cached_property(cached_property):
    """Thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
