"""Spark session setup and session-level helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each expression dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # Rows are expensive to process relative to their size, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile longer methods, so wider stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries keep state per address or fetch, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("linksieve").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    If blocks that set the same value overlap, only the one that changed the setting restores it.
    """
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, num_rows: int, rows_per_task: range, cores: int | None = None
) -> int:
    """Return a task count of one per core, adjusted up or down to keep task sizes within ``rows_per_task``."""
    target_tasks = min(
        math.ceil(num_rows / rows_per_task.start),
        cores or spark.sparkContext.defaultParallelism,
    )
    return max(target_tasks, math.ceil(num_rows / rows_per_task.stop), 1)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], workers: int = 16
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
