"""Helpers for creating a Spark session and temporarily overriding its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_TASK_ROWS = 75_000
MAX_TASK_ROWS = 4_000_000
# Config key and default value for the maximum partition count in loops and streams.
MAX_PARTITIONS_SETTING = "spark.tallymill.maxPartitions"
MAX_PARTITIONS = 200_000


def build_session(
    app_name: str = "tallymill",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit.

    Settings are session-scoped, so threads that run jobs concurrently each need ``spark.newSession()``.
    """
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


def choose_partition_count(
    spark: SparkSession, n_rows: int, max_task_rows: int | None = None
) -> int:
    """Choose a partition count for loops and stateful streams, where adaptive query execution cannot.

    Use as many cores as possible while giving each task about ``MIN_TASK_ROWS`` or more. For larger inputs, scale
    the count up to the configured limit so that no task exceeds ``max_task_rows`` (default ``MAX_TASK_ROWS``).
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / MIN_TASK_ROWS)
    )
    max_partitions = int(spark.conf.get(MAX_PARTITIONS_SETTING, str(MAX_PARTITIONS)))
    return min(
        max(1, usable_cores, ceil(n_rows / (max_task_rows or MAX_TASK_ROWS))),
        max_partitions,
    )
