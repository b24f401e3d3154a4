"""SparkSession configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and verbosity, never results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default config, extended or overridden by ``settings``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("aislestats").config(map=config).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads and return results in input order.

    The final stages of a report are small, so a single report leaves most executors idle. On
    failure, pending items are cancelled and the exception is propagated.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
