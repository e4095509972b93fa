"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_THREADS = 4


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run tasks in a thread pool to keep the cluster busy between a model's many small jobs.

    All tasks finish before the first error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = {
            key: pool.submit(inherit_job_group(task)) for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}
