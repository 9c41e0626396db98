"""Helpers for submitting Spark jobs from background threads."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], None],
    *other_actions: Callable[[], None]
) -> None:
    """Run independent writes concurrently and wait for all of them to finish, even if one fails."""
    with ThreadPoolExecutor(max_workers=len(other_actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        first_action()
        for future in futures:
            future.result()


def run_uninterruptibly(spark: SparkSession, action: Callable[[], None]) -> None:
    """Run `action` in a separate thread outside the query's job group, so stopping the query waits for it.

    Stopping a streaming query interrupts its own thread and cancels the jobs in its job group.
    """

    def run_outside_job_group() -> None:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        action()

    with ThreadPoolExecutor(max_workers=1) as pool:
        pool.submit(inheritable_thread_target(spark)(run_outside_job_group)).result()
