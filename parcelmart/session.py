"""SparkSession setup for the command line jobs, and general session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The data is mostly random ids, which zstd compresses much better than the default codec at the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # With thousands of partitions, Spark only detects a skewed shuffle block if its size is recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition fits this size, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark 4.1.2 can skip a required shuffle after a union of co-partitioned inputs, which splits groups.
    "spark.sql.unionOutputPartitioning": "false",
    # The streaming queries keep state for every pickup, which does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A backfill reuses the same few hundred generated classes for every run date.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job runs in its own application, so per-session class loaders only slow down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "parcelmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster configures master, memory, shuffle partitions and `spark.checkpoint.dir`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to independent items in parallel threads, so that small tables do not wait for large ones.

    Waits for all calls to finish, then returns the results by item or raises the first failure.
    """
    items, make_inheritable = list(items), inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(copy_context().run, make_inheritable(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the callables with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def report_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow makes it a local relation that needs no Python worker."""
    if not rows:
        return empty_frame(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    ).hint("rebalance")
