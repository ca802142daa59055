"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently so that a small write does not leave the cluster idle.

    Actions inherit the caller's job group and context. All finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each thread needs its own copy of Spark's local properties.
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action across threads: the first caller runs it and others wait for the result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
