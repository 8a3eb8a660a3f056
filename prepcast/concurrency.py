"""Submitting independent Spark jobs side by side, so that short ones do not leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def map_concurrently[T, R](
    spark: SparkSession,
    function: Callable[[T], R],
    arguments: Iterable[T],
    threads: int = MAX_THREADS,
) -> list[R]:
    """Call ``function`` on every argument, each call in a thread that inherits the caller's job group.

    The first failure is raised, and calls that have not begun by then are dropped.
    """
    pool = ThreadPoolExecutor(threads)
    try:
        # Wrapped once per call: each thread needs its own copy of the caller's local properties.
        calls = [
            pool.submit(inheritable_thread_target(spark)(function), argument)
            for argument in arguments
        ]
        for call in as_completed(calls):
            call.result()
        return [call.result() for call in calls]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not depend on each other and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def shared_property(method: Callable) -> property:
    """Like ``cached_property``, except that threads which ask at the same time share one computation."""
    name = method.__name__

    @wraps(method)
    def get(self):
        with vars(self).setdefault(f"{name}_lock", threading.Lock()):
            if name not in vars(self):
                vars(self)[name] = method(self)
            return vars(self)[name]

    return property(get)
