"""Helpers for creating and configuring a SparkSession and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and cleanup. Results are the same in any session,
# regardless of its time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that the default of 4 MB gives one task a million rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Cap file listing parallelism; otherwise a stream runs one task per file in each micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A refresh generates several hundred classes and reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but the feed's rows are 20-50 times larger in memory.
_TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("smogmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block.

    The overrides are visible to other threads, so only use settings that do not affect results.
    """
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value != settings[name]:
                spark.conf.set(name, value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input size per task within a `with` block, preserving any lower session limits."""
    return temporary_settings(spark, _get_task_limits(spark))


def read_in_small_tasks(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a Parquet table whose scan always uses the `small_tasks` partition size limits.

    A task that writes to more than 200 shuffle partitions buffers all of its input. Lazy results
    are often evaluated after a `with` block has exited, but a scan is partitioned by the settings
    of the session that created it. The table is therefore read in a dedicated session, leaving the
    caller's settings unchanged.
    """
    reader_session = spark.newSession()
    for name, value in (spark.conf.getAll | _get_task_limits(spark)).items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            reader_session.conf.set(name, value)
    df = reader_session.read.schema(schema).parquet(path)
    # Bind the result to the caller's session: a union uses the session of its left side, which is
    # empty here and is optimised away.
    return spark.createDataFrame([], schema).limit(0).union(df)


def _get_task_limits(spark: SparkSession) -> dict[str, str]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        name: min(max_bytes, parse_bytes(spark.conf.get(name)))
        for name, max_bytes in _TASK_BYTE_LIMITS.items()
    }
    return {name: str(limit) for name, limit in limits.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
