"""Run a job's independent steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tenderfx.sources.tables import write_table


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run each step in its own thread, so that small steps can use otherwise idle cores.

    Returns the results in order, or raises the first error once all steps have finished.
    """
    # Each thread needs its own copy of the caller's job group and scratch scope.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and return the written tables."""
    steps = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *steps)))
