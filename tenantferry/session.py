"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied only to keys that are not set in the cluster configuration.
SQL_DEFAULTS = {
    # Adaptive query execution (AQE) splits skewed partitions and broadcasts join sides found to be small at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Key sets are narrow, so a shuffled hash join can be used to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams and graph traversals rerun the same query plans, and one job exceeds the default of 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in a cloned session, which would otherwise get its own class loader and recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The query plan description is regenerated for the event log on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(app_name: str = "tenantferry") -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, using library defaults for unset options."""
    context = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    )
    conf = context.getConf()
    defaults = {
        key: value for key, value in SQL_DEFAULTS.items() if not conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for a small number of items, so straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and tags. If one fails, its exception is raised after all have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized wrapper for ``compute``. Concurrent callers block until the first call finishes."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result
