"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime.folder import ManagedFolder, escape_glob
from forecourt.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack] = ContextVar("scratch_cleanup")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used as the root for intermediate results.

    The setting is optional only in local mode, where a temporary directory is enough because no
    other machine needs access.
    """
    location = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return location
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the block's scratch folders on exit, invalidating any DataFrames that read them."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


def register_scratch_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing :func:`temporary_scratch`, if any, exits."""
    if stack := _cleanup_stack.get(None):
        stack.callback(callback)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder on shared storage and register it for cleanup."""
    folder = ManagedFolder(spark, get_scratch_root(spark), prefix)
    register_scratch_cleanup(lambda: folder.remove(folder.location))
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage like ``checkpoint()``, but executes the plan only once, gives the
    optimizer accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    location = create_scratch_folder(spark, "step").location
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the block exits. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
