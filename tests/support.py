"""Test helpers for building small DataFrames and comparing results."""

import datetime as dt
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt import schemas

START = dt.datetime(2024, 3, 1, 12)
HEADER = "Year,Month,Make,Quantity,Pct\n"

SNAPSHOT_TABLES = {
    "landed_files": schemas.LANDED_FILES,
    "feed_rows": schemas.FEED,
    "bronze_rows": schemas.SALES,
    "quarantine_rows": schemas.REJECTS,
    "serving_rows": schemas.SERVING,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "publish_runs": schemas.PUBLISH_RUNS,
    "featured_brands": schemas.BRAND_LIST,
    "audited_loads": schemas.AUDITED_LOADS,
}


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def make_arrow_table(schema, records) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(spark, schema, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_sale_row(year, month, make, quantity, pct=None, hours=0) -> tuple:
    return (year, month, make, quantity, pct, at(hours), f"{at(hours):%Y%m%d}")


def make_sales_df(spark, records) -> DataFrame:
    """Build a sales DataFrame from (year, month, make, quantity[, pct[, hours after START]])."""
    return table(spark, schemas.SALES, [make_sale_row(*record) for record in records])


def feed(spark, lines, load_id=1, hours=0) -> DataFrame:
    """Build a raw feed DataFrame for a single load from tuples of five raw values."""
    records = [
        (load_id, line_no, at(hours), *line) for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, schemas.FEED, records)


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def write_landing_file(folder, load_id: int, content: str, hours=0) -> Path:
    """Write a CSV file to a landing directory, with the load timestamp and ID in its name."""
    path = to_local_path(str(folder)) / f"{at(hours):%Y%m%dT%H%M%S%f}_{load_id}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def write_external_bronze_file(
    location: str, date: str, name: str, quantity: int
) -> None:
    """Write a one-row bronze file, simulating an external writer that omits load timestamps."""
    partition_dir = to_local_path(location) / f"ingestion_date={date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    row = {"Year": 2020, "Month": 1, "Make": "A", "Quantity": quantity, "Pct": 1.0}
    pq.write_table(pa.Table.from_pylist([row]), partition_dir / f"{name}.parquet")


def get_data_file_mtimes(store) -> dict[str, int]:
    """Map each data file visible to Parquet readers in a store to its modification time."""
    root = to_local_path(store.folder.location)
    data_files = root.glob("ingestion_date=*/[!._]*.parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in data_files}


def _row_sort_key(row) -> tuple:
    def round_if_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return tuple(
        (value is not None, 0 if value is None else round_if_float(value))
        for value in row
    )


def sorted_rows(records) -> list[tuple]:
    return sorted(map(tuple, records), key=_row_sort_key)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted_rows((frame.select(*columns) if columns else frame).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-9) if both_doubles else a == b, (
                actual_row,
                expected_row,
            )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        actual = [row.asDict(recursive=True).values() for row in result.collect()]
        assert_same_rows(actual, expected.fetchall())


def get_executed_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@contextmanager
def collect_task_metrics(spark):
    """Yield a Counter that is populated with Spark task metrics when the block exits.

    ``tasks`` and ``rows_read`` are counts; ``shuffled``, ``read`` and ``fetched`` are in bytes.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(),
                rows_read=stage.inputRecords(),
                shuffled=stage.shuffleWriteBytes(),
                read=stage.inputBytes(),
                fetched=stage.resultSize(),
            )


class Stop(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def inject_failure(target, method: str, after_calls: int = 0):
    """Patch a method to fail after ``after_calls`` calls and assert that the error propagates."""
    original = getattr(target, method)
    remaining_calls = iter(range(after_calls))

    def call_or_fail(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise Stop("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(target, method, call_or_fail):
        with pytest.raises((Stop, StreamingQueryException), match="stopped on purpose"):
            yield
