"""A log of job runs, one small JSON file per run, used by the health and freshness reports."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime.folder import Folder, escape_glob
from forecourt.schemas import PUBLISH_RUNS


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used in the run log."""
    return datetime.now(UTC).replace(tzinfo=None)


def _utc_now_iso() -> str:
    return utc_now().isoformat(timespec="milliseconds")


class RunLog:
    """The run history of a single job. Runs must not overlap, and timestamps are in UTC."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def read(self) -> DataFrame:
        """Read all runs. A run whose process was killed keeps the status ``RUNNING``."""
        self.folder.make()
        return self.spark.read.schema(PUBLISH_RUNS).json(
            escape_glob(self.folder.location)
        )

    @contextmanager
    def record(self, run_name: str) -> Iterator[int]:
        """Start a run, yield its ID, and mark it ``SUCCEEDED`` or ``FAILED`` on exit."""
        run_id = 1 + max(
            (int(name.partition(".")[0]) for name in self.folder.names()), default=0
        )
        file_name = f"{run_id:08d}.json"
        run = {"run_id": run_id, "run_name": run_name, "started_at": _utc_now_iso()}
        self.folder.publish_json(file_name, run | {"status": "RUNNING"})
        status = "FAILED"
        try:
            yield run_id
            status = "SUCCEEDED"
        finally:
            self.folder.write_json(
                file_name, run | {"status": status, "stopped_at": _utc_now_iso()}
            )
