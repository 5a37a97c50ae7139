"""Run independent Spark jobs concurrently so that one job's stragglers don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Call ``job`` for every item under the caller's job group, and return the results in order.

    If a call fails, running calls are allowed to finish, pending calls are skipped, and the error is re-raised.
    """
    failed = Event()

    def run_job(item: Item) -> Result | None:
        try:
            return None if failed.is_set() else job(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
        return [future.result() for future in futures]
