"""Submit independent Spark jobs concurrently so that short jobs do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run ``jobs`` in a thread pool and return their results in submission order.

    If any fail, the rest still finish before the first error in submission order is raised. Jobs
    inherit the caller's scratch space and job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Spark stores the running query's id in thread-local properties, so each job needs a copy.
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
