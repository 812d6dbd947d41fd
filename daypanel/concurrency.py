"""Helpers for submitting independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from daypanel.settings import TuningSettings

Item = TypeVar("Item")
Result = TypeVar("Result")


def side_by_side(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = TuningSettings.parallelism,
) -> list[Result]:
    """Map ``func`` over ``items`` on up to ``parallelism`` threads, preserving input order.

    Threads inherit job groups and tags, so cancelling the caller's jobs also cancels these.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in input order."""
    return side_by_side(spark, lambda func: func(), funcs, len(funcs))
