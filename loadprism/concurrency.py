"""Run independent Spark actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Submit the actions concurrently and return their results in order.

    This keeps the cluster busy while each action waits on stragglers. All actions finish before the first
    exception is raised, and each inherits the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(contextvars.copy_context().run, action)
            for action in thread_targets
        ]
    return [future.result() for future in futures]
