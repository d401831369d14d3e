"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run `job` on each item in a thread pool and return the results in input order.

    Overlapping the jobs keeps cores busy during short stages. Jobs inherit the caller's job group and
    scheduler pool. If one fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
