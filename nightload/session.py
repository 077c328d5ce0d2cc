"""SparkSession configuration for the jobs, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("nightload").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression slows plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A sync generates more classes than the default codegen cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # No job adds custom classes, so executors can share generated code between
            # sessions and skip remote lookups of unknown class names when compiling it.
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's performance defaults without overriding user settings."""
    defaults = {
        # Split join partitions skewed by a hot service or key, even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Write a small table with many partition directories in several tasks instead of one.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Run partition discovery with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small tables don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
