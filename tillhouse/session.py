"""Spark session helpers.

The library runs on any session: no result depends on its time zone or on ANSI mode.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A run compiles several hundred codegen stages, many of which are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed partitions whose keys fall below the salting threshold.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use concurrent writers to avoid a sort when a task writes to only a few partitions.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Use the JVM's case mappings; ICU's take seconds to initialize on each new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` and the cluster config override `SQL_DEFAULTS`."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("tillhouse").config(map=conf).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone, isolating them from other jobs."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        clone.conf.set(name, value)
    return clone


def with_cloned_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a session created by `clone_session`."""
    spark = df.sparkSession
    view = f"rows_{uuid4().hex}"
    df.createTempView(view)
    try:
        return clone_session(spark, settings).table(view)
    finally:
        spark.catalog.dropTempView(view)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns their results in order, or raises the first error once all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
