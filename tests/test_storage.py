"""Tests for lake table guarantees: atomic commits, idempotent writes and concurrency control."""

import math
import time
from types import SimpleNamespace

import pytest

from forecourt import schemas
from forecourt.operators.figures import to_serving_schema
from forecourt.runtime import scratch
from forecourt.runtime.folder import ManagedFolder
from forecourt.sources.dated_store import DatePartitionedStore
from forecourt.sources.versioned_table import ConcurrentWriteError, VersionedTable
from tests.support import (
    get_data_file_mtimes,
    get_executed_plan,
    to_local_path,
    rows,
    make_sales_df,
    inject_failure,
    table,
    collect_task_metrics,
)

THREE_DAY_RECORDS = [(2020, 1, "A", day, None, 24 * day) for day in range(3)]


@pytest.fixture
def years(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "odd [name] %20"), schemas.SALES, "year"
    )


def test_named_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    store = DatePartitionedStore(spark, str(tmp_path), schemas.BRONZE)
    for name in ("one", "one", "two"):
        store.append(name, make_sales_df(spark, THREE_DAY_RECORDS))
    assert store.dates() == ["20240301", "20240302", "20240303"]
    assert store.read().schema == schemas.BRONZE
    assert store.read().count() == spark.read.parquet(str(tmp_path)).count() == 6


def test_staged_rows_are_not_visible_before_commit(spark, lake):
    lake.bronze.stage("never-committed", make_sales_df(spark, THREE_DAY_RECORDS))
    assert lake.bronze.read().count() == 0 and not get_data_file_mtimes(lake.bronze)


@pytest.mark.parametrize("moves", [0, 2, 3])
def test_interrupted_append_is_recovered_on_next_read(spark, lake, moves):
    with inject_failure(lake.bronze.folder, "move", after_calls=moves):
        lake.bronze.append("one", make_sales_df(spark, THREE_DAY_RECORDS))
    reopened_store = DatePartitionedStore(
        spark, lake.location("bronze"), schemas.BRONZE
    )
    assert rows(reopened_store.read(), "quantity") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "a.part-b"])
def test_append_rejects_unsafe_run_names(spark, lake, name):
    with pytest.raises(ValueError):
        lake.bronze.append(name, make_sales_df(spark, THREE_DAY_RECORDS))


def test_reads_have_snapshot_isolation(spark, years):
    assert (
        years.read().count() == 0
        and years.read().dtypes == make_sales_df(spark, []).dtypes
    )
    years.replace(make_sales_df(spark, [(2019, 1, "Old", 1), (2020, 1, "Old", 1)]))
    snapshot_df = years.read()
    years.replace(make_sales_df(spark, [(2020, 1, "New", 1)]))
    assert rows(snapshot_df, "year", "make") == [(2019, "Old"), (2020, "Old")]
    assert rows(years.read(), "year", "make") == [(2020, "New")]


def test_merge_rewrites_only_changed_partitions(spark, years):
    v1 = years.replace(
        make_sales_df(spark, [(2019, 1, "A", 1), (2020, 1, "A", 1)]), {"kept": 1}
    )
    v2 = years.merge(
        make_sales_df(spark, [(2020, 1, "B", 1)]), lambda old, new: old.union(new)
    )
    assert rows(years.read(), "year", "make") == [(2019, "A"), (2020, "A"), (2020, "B")]
    assert v2.partitions["2019"] == v1.partitions["2019"] and v2.marks == {"kept": 1}
    assert years.unused_locations() == []
    assert years.unused_locations(keep_versions=1) == [
        years.folder.path(v1.partitions["2020"])
    ]


def test_write_from_stale_version_is_rejected(spark, years):
    base_version = years.current()
    years.replace(make_sales_df(spark, [(2020, 1, "Winner", 1)]))
    with pytest.raises(ConcurrentWriteError):
        years.replace(make_sales_df(spark, [(2020, 1, "Loser", 1)]), base=base_version)
    assert rows(years.read(), "make") == [("Winner",)]


def test_serving_put_upserts_by_key_and_rewrites_only_affected_partition(spark, lake):
    serving_rows = [(f"Brand {i}", f"{2019 + i % 2}-01", 50, 5.0) for i in range(40)]
    lake.serving.restore(table(spark, schemas.SERVING, serving_rows))

    def upsert_and_read(put_fn, quantity, hours):
        put_fn(
            to_serving_schema(
                make_sales_df(spark, [(2020, 1, "Brand 7", quantity, None, hours)])
            )
        )
        assert lake.serving.read().count() == 40
        return rows(lake.serving.read(["Brand 7"]), "quantity", "market_share_pct")

    partitions_before = lake.serving.versions.current().partitions
    assert upsert_and_read(lake.serving.put_if_newer, 1, hours=5) == [(1, None)]
    assert upsert_and_read(lake.serving.put_if_newer, 2, hours=4) == [(1, None)]
    partitions_after = lake.serving.versions.current().partitions
    assert [
        year
        for year in partitions_after
        if partitions_after[year] != partitions_before[year]
    ] == ["2020"]
    assert "Exchange" not in get_executed_plan(lake.serving.read())
    assert upsert_and_read(lake.serving.put_if_newer, 9, hours=6) == [(9, None)]
    assert upsert_and_read(lake.serving.put, 3, hours=3) == [(3, None)]


def test_withdraw_handles_nulls_duplicates_nan_and_signed_zero(spark, lake):
    bad_records = [
        (2020, 1, None, 9, None, 1),
        (2020, None, "No Month", 9, None, 1),
        (2020, 1, "Gone", 9, math.nan),
        (2020, 1, "Gone", 9, math.nan),
        (2020, 1, "Zero", 9, 0.0),
        (2020, 1, "Zero", 9, -0.0),
        (2020, 1, "Equal", 3),
        (2020, 1, "Outdated", 9, None, -1),
    ]
    remaining = [
        (2020, 1, None, 1),
        (2020, None, "No Month", 2),
        (2020, 1, "Equal", 3),
        (2020, 1, "Outdated", 4),
        (2020, 1, "Other", 5),
    ]
    lake.serving.put(to_serving_schema(make_sales_df(spark, bad_records + remaining)))
    for withdrawn in (bad_records, []):
        lake.serving.withdraw(
            *(
                to_serving_schema(make_sales_df(spark, records))
                for records in (withdrawn, remaining)
            )
        )
        expected = rows(
            to_serving_schema(make_sales_df(spark, remaining)), *schemas.SERVING.names
        )
        assert rows(lake.serving.read()) == expected


def test_withdraw_joins_with_serving_rows_only_once(spark, lake):
    remaining_df = to_serving_schema(make_sales_df(spark, [(2020, 1, "A", 1)]))
    withdrawn_df = spark.range(50_000).selectExpr(
        "if(id = 0, 'B', 'A') AS manufacturer",
        "'2020-01' AS year_month",
        "xxhash64(id) AS quantity",
        "sin(id) AS market_share_pct",
        "TIMESTAMP_NTZ '2024-02-01' AS ingested_at",
    )
    lake.serving.put(remaining_df.union(withdrawn_df))
    with collect_task_metrics(spark) as single_shuffle_metrics:
        scratch.materialize(withdrawn_df.repartition(8, "quantity"))
    with collect_task_metrics(spark) as metrics:
        lake.serving.withdraw(withdrawn_df, remaining_df)
    # The withdrawn rows are shuffled twice: once to deduplicate and once for the join.
    assert metrics["shuffled"] < 2.5 * single_shuffle_metrics["shuffled"]
    assert rows(lake.serving.read()) == [("A", "2020-01", 1, None)]


def test_managed_folder_rejects_deletes_outside_its_root(spark, tmp_path):
    folder = ManagedFolder(spark, str(tmp_path), "mine")
    folder.make("inner")
    for outside_path in (str(tmp_path), folder.path(".."), folder.location + "x"):
        with pytest.raises(ValueError):
            folder.remove(outside_path)
    folder.remove(folder.path("inner"))
    assert folder.exists() and not folder.exists("inner")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_scratch_removes_only_files_materialized_inside_it(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch():
        temp_files = scratch.materialize(outer_df).inputFiles()
    assert (
        outer_df.count() == 3
        and temp_files
        and not any(to_local_path(file).exists() for file in temp_files)
    )
