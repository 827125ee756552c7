"""Configuration and concurrency helpers for the caller's Spark session."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime.folder import generate_unique_name

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def override_conf(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``4m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, not per path, for readers created in the block."""
    return override_conf(
        spark,
        {
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": spark.sparkContext.defaultParallelism
        },
    )


def get_file_listing_conf(spark: SparkSession, locations: Iterable[str]) -> dict:
    """Return the listing config for reading many individual files at or under the given locations.

    Remote files are listed with one task per core. Files on a mounted file system are listed on
    the driver, because the overhead of a Spark job would exceed the cost of the listing itself.
    """
    if all(location.startswith("file:") for location in locations):
        return {f"{_PARTITION_DISCOVERY_PREFIX}.threshold": 2**31 - 1}
    return {
        f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": spark.sparkContext.defaultParallelism
    }


def read_stream_with_conf(
    spark: SparkSession, values: dict, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create a streaming DataFrame in this session with config overrides scoped to its source.

    A file source reads the config of the session that created it on every micro-batch, long after
    an :func:`override_conf` block has exited. The source is therefore created in a copy of the
    session and exposed through a global temporary view.
    """
    source_session = spark.newSession()
    view_name = generate_unique_name("source")
    for key, value in (
        dict(spark.conf.getAll.items() - source_session.conf.getAll.items()) | values
    ).items():
        source_session.conf.set(key, value)
    read_fn(source_session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return their results.

    This keeps the cluster busy while one job waits on straggler tasks. Exceptions are raised only
    after all jobs have finished, so none is left running.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
